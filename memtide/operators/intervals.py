"""Aggregate the intervals that cover each requested second."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from memtide.functions.arithmetic import floor_to
from memtide.operators.ordered import Measure, measure_values, merge_measures
from memtide.session import checkpointed

# Blocks of level n are 16**n seconds long and start at a multiple of their length.
_FAN_OUT = 16
_TOP_LEVEL = 11

# Blocks of this level (4,096 seconds each) are the chunks into which all longer blocks are pre-aggregated.
_CHUNK_LEVEL = 3

# Sentinel end time for intervals that are still open; later than any timestamp.
END_OF_TIME = _FAN_OUT**_TOP_LEVEL


def aggregate_covering(
    seconds: DataFrame, intervals: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """For each distinct ``sec``, aggregate the measures of the intervals with ``start_sec <= sec < end_sec``.

    To avoid a range join, every interval is decomposed into a few aligned blocks. The measures are
    aggregated per block, and each second merges the one block that contains it on each level.
    Long blocks are shared by all seconds, so they are pre-aggregated once per chunk to prevent skew: no
    join key matches more seconds than a chunk holds. Seconds that no interval covers are omitted.
    """
    merge_aggs = merge_measures(measures)
    sec = col("sec")
    level = col("level")
    interval_values = intervals.select(
        "start_sec", "end_sec", *measure_values(measures)
    )
    blocks = checkpointed(
        _decompose_intervals(interval_values).groupBy("level", "block").agg(*merge_aggs)
    )

    def merge_blocks(
        points: DataFrame, min_level: int, max_level: int, candidates: DataFrame
    ) -> DataFrame:
        exploded = points.select(
            sec, explode(sequence(lit(min_level), lit(max_level))).alias("level")
        )
        matched = exploded.withColumn("block", _block_id(sec)).join(
            candidates, ["level", "block"]
        )
        return matched.groupBy(sec).agg(*merge_aggs)

    chunks = seconds.select(
        floor_to(sec, _FAN_OUT**_CHUNK_LEVEL).alias("sec")
    ).distinct()
    per_chunk = merge_blocks(chunks, _CHUNK_LEVEL, _TOP_LEVEL, blocks).withColumn(
        "level", lit(_CHUNK_LEVEL)
    )
    chunk_blocks = per_chunk.withColumn("block", _block_id(sec)).drop(sec)
    short_blocks = blocks.filter(level < _CHUNK_LEVEL).unionByName(chunk_blocks)
    return merge_blocks(seconds, 0, _CHUNK_LEVEL, short_blocks)


def _block_id(second: Column) -> Column:
    return call_function("shiftright", second, 4 * col("level"))


def _decompose_intervals(intervals: DataFrame) -> DataFrame:
    """Return one row per ``level`` and ``block`` that is inside the interval while its parent block is not."""

    def block_range(first: Column, stop: Column) -> Column:
        return when(first < stop, sequence(first, stop - 1)).otherwise(array())

    start, end = col("start_sec"), col("end_sec")
    inside_from = col("inside_from")
    inside_to = col("inside_to")
    parents_from = least(inside_to, inside_from + pmod(-inside_from, _FAN_OUT))
    parents_to = greatest(parents_from, inside_to - pmod(inside_to, _FAN_OUT))
    boundary_blocks = concat(
        block_range(inside_from, parents_from), block_range(parents_to, inside_to)
    )
    top_level = length(F.hex(end - start)) - 1
    return (
        intervals.filter(start < end)
        .withColumn("level", explode(sequence(lit(0), top_level)))
        .withColumns({"inside_from": -_block_id(-start), "inside_to": _block_id(end)})
        .withColumn("block", explode(boundary_blocks))
    )
