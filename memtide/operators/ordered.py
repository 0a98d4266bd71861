"""Order-dependent operators that avoid processing an entire key in one task.

A window partitioned by host or by topic partition sorts all rows of that key in one task. These
operators split each key's rows into chunks of ``span`` consecutive positions, process the chunks in
parallel, and exchange only partial aggregates or boundary rows between chunks. The results do
not depend on ``span``.

Keys must not be null, and positions must be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from memtide.functions.arithmetic import floor_div
from memtide.session import get_shuffle_partitions

CHUNK_SECONDS = 4096
CHUNK_OFFSETS = 16384

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate of ``value`` that can be computed by merging partial aggregates.

    Attributes:
        value: The per-row input expression.
        aggregate: The aggregate function, applied to both input rows and partial results.
        combine: Merges two partial results, where null represents an empty input.
    """

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]

    @classmethod
    def sum(cls, value: Column) -> "Measure":
        """Return a measure for the sum of ``value``."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def count(cls) -> "Measure":
        """Return a measure for the row count."""
        return cls.sum(lit(1))

    @classmethod
    def min(cls, value: Column) -> "Measure":
        """Return a measure for the minimum non-null ``value``."""
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> "Measure":
        """Return a measure for the maximum non-null ``value``."""
        return cls(value, F.max, greatest)


class RangeAggregate(NamedTuple):
    """An ``aggregate`` over the range frame from ``sec + first`` to ``sec + last``."""

    aggregate: Column
    first: int
    last: int


def measure_values(measures: Mapping[str, Measure]) -> list[Column]:
    """Return each measure's input expression, aliased to the measure's name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def merge_measures(measures: Mapping[str, Measure]) -> list[Column]:
    """Return expressions that aggregate the ``measure_values`` columns or their partial aggregates."""
    return [measure.aggregate(name).alias(name) for name, measure in measures.items()]


def chunk_index(position: Column, span: int) -> Column:
    """Return the index of the chunk that contains ``position``."""
    # Make the column non-nullable so that a join on it adds no null filter to just one side. Both
    # sides then have the same plan, and Spark computes it once.
    return coalesce(floor_div(position, span), lit(0))


def repartition_by_chunk(
    df: DataFrame, keys: Sequence[str], position: Column, span: int = CHUNK_SECONDS
) -> DataFrame:
    """Add ``_chunk`` and repartition by the keys and ``_chunk``, so later steps on them need no shuffle."""
    # Chunks compress well, so partitions coalesced by size would have too many rows to sort.
    chunked = df.withColumn("_chunk", chunk_index(position, span))
    return chunked.repartition(get_shuffle_partitions(df.sparkSession), *keys, "_chunk")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Mapping[str, Measure],
    span: int = CHUNK_SECONDS,
    totals: Mapping[str, str] | None = None,
    merge_copies: bool = False,
    outline: DataFrame | None = None,
    reach: int | None = None,
) -> DataFrame:
    """Add each measure as a running aggregate over rows with the same key and a lower ``position``.

    For a key's first row, sums are 0 and min/max are null. ``totals`` maps extra output columns to
    measures to aggregate over all rows of the key. ``merge_copies`` deduplicates identical rows
    without an extra shuffle.

    ``df`` may come from ``repartition_by_chunk`` with the same position and span. To avoid scanning it
    twice, pass an ``outline``: a smaller DataFrame that yields the same per-chunk aggregates.
    With ``reach``, a measure may omit rows beyond that lookback distance, so per-chunk aggregates
    use only rows near chunk boundaries.
    """
    totals = totals or {}
    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(position)
        .rowsBetween(*PRECEDING_ROWS)
    )
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    local_cols = []
    chunk_aggs = []
    carry_cols = []
    merged_cols = []
    for name, measure in measures.items():
        aggregate = measure.aggregate(measure.value)
        local_cols.append(aggregate.over(chunk_window).alias(f"_local_{name}"))
        chunk_aggs.append(aggregate.alias(name))
        preceding_agg = measure.aggregate(name).over(
            key_window.rowsBetween(*PRECEDING_ROWS)
        )
        carry_cols.append(preceding_agg.alias(f"_carry_{name}"))
        merged_cols.append(
            measure.combine(f"_carry_{name}", f"_local_{name}").alias(name)
        )
    for total_col, name in totals.items():
        carry_cols.append(
            measures[name]
            .aggregate(name)
            .over(key_window.rowsBetween(*_ALL_ROWS))
            .alias(total_col)
        )

    chunk = chunk_index(position, span)
    chunked = df if "_chunk" in df.columns else df.withColumn("_chunk", chunk)
    if merge_copies:
        row = struct(*(column for column in df.columns if column not in keys))
        distinct_rows = chunked.groupBy(*keys, "_chunk").agg(
            collect_set(row).alias("_rows")
        )
        chunked = distinct_rows.select(*keys, "_chunk", inline("_rows"))
    agg_input = chunked if outline is None else outline.withColumn("_chunk", chunk)
    if reach is not None:
        agg_input = agg_input.filter(
            chunk_index(position - reach, span) != chunk_index(position + reach, span)
        )
    carry_by_chunk = (
        agg_input.groupBy(*keys, "_chunk")
        .agg(*chunk_aggs)
        .select(*keys, "_chunk", *carry_cols)
    )
    # The window leaves the rows partitioned and sorted by chunk, so a sort-merge join does not reshuffle them.
    return (
        chunked.select("*", *local_cols)
        .join(
            carry_by_chunk.hint("merge"),
            [*keys, "_chunk"],
            "inner" if reach is None else "left",
        )
        .select(*df.columns, *merged_cols, *totals)
    )


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the cumulative and total ``frequency`` of the integer ``value_col``, for use by ``percentile``."""
    measures = {"below": Measure.sum(col("frequency"))}
    return with_preceding(
        histogram, keys, col(value_col), measures, totals={"population": "below"}
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_ranks`` output to the nearest-rank percentile, at rank ceil(n * percent / 100)."""
    reaches_rank = (col("below") + col("frequency")) * 100 >= col(
        "population"
    ) * percent
    return F.min(when(reaches_rank, col(value_col)))


def with_previous(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], span: int = CHUNK_SECONDS
) -> DataFrame:
    """Add ``previous``: a struct of ``sec`` and ``fields`` from the key's preceding row."""
    return with_preceding(
        df, keys, col("sec"), {"previous": Measure.max(struct("sec", *fields))}, span
    )


def with_next_second(
    df: DataFrame, keys: Sequence[str], span: int = CHUNK_SECONDS
) -> DataFrame:
    """Add ``next_sec``: the ``sec`` of the key's next row, or null for its last row."""
    return with_preceding(
        df, keys, -col("sec"), {"next_sec": Measure.min(col("sec"))}, span
    )


def with_range_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    range_aggs: Mapping[str, RangeAggregate],
    span: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add sliding-window aggregates per key, with frame bounds given in seconds.

    Rows near a chunk boundary are replicated into every chunk whose window frames include them.
    """
    sec = col("sec")
    lookback = max(0, *(-range_agg.first for range_agg in range_aggs.values()))
    lookahead = max(0, *(range_agg.last for range_agg in range_aggs.values()))
    target_chunks = sequence(
        chunk_index(sec - lookahead, span), chunk_index(sec + lookback, span)
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(sec)
    aggregates = [
        aggregate.over(chunk_window.rangeBetween(first, last)).alias(name)
        for name, (aggregate, first, last) in range_aggs.items()
    ]
    return (
        df.withColumn("_chunk", explode(target_chunks))
        .select("*", *aggregates)
        .filter(col("_chunk") == chunk_index(sec, span))
        .drop("_chunk")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    measures: Mapping[str, Measure],
    max_gap: int | None = None,
    span: int = CHUNK_SECONDS,
) -> DataFrame:
    """Collapse consecutive rows with the same ``label_col`` value into one row per run (gaps and islands).

    A run also ends where adjacent rows are more than ``max_gap`` seconds apart. Each output row contains
    the keys, the label, ``start_sec``, ``end_sec`` and the measures of the run.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("start_sec")
    is_same_run = col(label_col).eqNullSafe(lag(label_col).over(chunk_window))
    if max_gap is not None:
        is_same_run &= col("start_sec") - lag("end_sec").over(chunk_window) <= max_gap
    run_aggs = [
        F.min("start_sec").alias("start_sec"),
        F.max("end_sec").alias("end_sec"),
        *merge_measures(measures),
        bool_or("_first").alias("_first"),
        bool_or("_last").alias("_last"),
    ]

    def merge_segments(segments: DataFrame, continues_run: Column) -> DataFrame:
        running_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments.withColumn("_opens", when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(running_window))
            .groupBy(*keys, "_chunk", "_run", label_col)
            .agg(*run_aggs)
        )

    row_segments = df.select(
        *keys,
        label_col,
        chunk_index(col("sec"), span).alias("_chunk"),
        col("sec").alias("start_sec"),
        col("sec").alias("end_sec"),
        *measure_values(measures),
    ).select(
        "*",
        lag("start_sec").over(chunk_window).isNull().alias("_first"),
        lead("start_sec").over(chunk_window).isNull().alias("_last"),
    )
    segments = merge_segments(row_segments, is_same_run)
    # Only a chunk's first and last segments can continue in another chunk. Null their _chunk to merge them.
    is_interior = ~(col("_first") | col("_last"))
    regrouped = segments.withColumn("_chunk", when(is_interior, col("_chunk")))
    return merge_segments(regrouped, col("_first") & is_same_run).drop(
        "_chunk", "_run", "_first", "_last"
    )
