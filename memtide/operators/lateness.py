"""Reconstruct from a captured topic which records came after their second had closed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rank, row_number

from memtide.functions.records import POSITION_COLUMNS
from memtide.operators.ordered import (
    CHUNK_OFFSETS,
    Measure,
    chunk_index,
    repartition_by_chunk,
    with_preceding,
)
from memtide.operators.readings import TIMED_RECORDS_SQL, filter_timed_records

# How many seconds a record may trail the newest one before the monitor drops it.
ALLOWED_LATENESS_S = 1


def measure_lateness(records: DataFrame) -> DataFrame:
    """The position, host and second of each distinct record, and how far event time had come by then.

    ``newest_sec`` is the greatest ``sec`` at a lower offset of the partition, and ``behind_s`` the
    record's distance from it. Both are null for a partition's first record.
    """
    arrivals = filter_timed_records(records, required=()).select(
        *POSITION_COLUMNS, "host", "sec"
    )
    return _with_max_event_second(arrivals, merge_copies=True)


def is_late(allowance_s: int = ALLOWED_LATENESS_S) -> Column:
    """Whether a row of ``measure_lateness`` came too late. Never null."""
    return coalesce(col("behind_s") > allowance_s, lit(False))


def filter_on_time(
    records: DataFrame,
    wanted: Column,
    columns: Sequence[str],
    allowance_s: int = ALLOWED_LATENESS_S,
) -> DataFrame:
    """The position and ``columns`` of each distinct ``wanted`` record that was not late.

    The other records only move event time on, and only the first of a second can do that. So all that is
    shuffled for them is one tick per second and chunk, at the offset where that second first occurs.
    """
    arrivals = filter_timed_records(records, required=())
    offset = col("msg_offset")
    ticks = (
        arrivals.groupBy("msg_partition", chunk_index(offset, CHUNK_OFFSETS), "sec")
        .agg(F.min(offset).alias("msg_offset"))
        .select(*POSITION_COLUMNS, "sec")
    )
    fields = dict.fromkeys([*POSITION_COLUMNS, "sec", *columns])
    chosen = arrivals.filter(wanted).select(lit(True).alias("_wanted"), *fields)
    both = chosen.unionByName(ticks, allowMissingColumns=True)
    chunks = _deduplicate_records(
        repartition_by_chunk(both, ["msg_partition"], offset, CHUNK_OFFSETS)
    )
    punctual = _with_max_event_second(chunks, outline=ticks).filter(
        ~is_late(allowance_s)
    )
    return punctual.filter("_wanted").select(*POSITION_COLUMNS, *columns)


def _deduplicate_records(chunks: DataFrame) -> DataFrame:
    """Keep the first of equal rows. Unlike ``distinct``, this shares the sort by offset that follows."""
    in_order = Window.partitionBy("msg_partition", "_chunk").orderBy(
        "msg_offset", *chunks.columns
    )
    is_first = row_number().over(in_order) == rank().over(in_order)
    return chunks.withColumn("_first", is_first).filter("_first").drop("_first")


def _with_max_event_second(
    arrivals: DataFrame, merge_copies: bool = False, outline: DataFrame | None = None
) -> DataFrame:
    newest = {"newest_sec": Measure.max(col("sec"))}
    offset = col("msg_offset")
    seen = with_preceding(
        arrivals,
        ["msg_partition"],
        offset,
        newest,
        CHUNK_OFFSETS,
        merge_copies=merge_copies,
        outline=outline,
    )
    return seen.withColumn("behind_s", col("newest_sec") - col("sec"))


# What follows states the same results in plain DuckDB SQL, for the tests to compare with.

RECORD_LATENESS_SQL = f"""
SELECT *, max(sec) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_sec,
    coalesce(newest_sec - sec, 0) AS behind_s
FROM (SELECT DISTINCT * FROM ({TIMED_RECORDS_SQL}))
"""
