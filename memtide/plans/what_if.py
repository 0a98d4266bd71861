"""What-if analyses that simulate the controller on alternative inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    lit,
    try_add,
    when,
)

from memtide.functions.control_law import ControlLaw
from memtide.functions.records import CONTROLLER_READINGS, is_complete, supplies
from memtide.operators.controller import (
    SEQUENTIAL_SIZES_SQL,
    STANDARD_INPUTS_SQL,
    STANDARD_PARAMETERS_SQL,
    issue_orders,
    size_shrank,
    trace_sizes,
)
from memtide.operators.readings import TIMED_RECORDS_SQL, per_second
from memtide.plans.memory import READINGS_GAP_FILLED_SQL, forward_fill_gaps
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_records
from memtide.sources.schemas import ORDER_FIELDS


def compute_gap_filled_orders(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Compute orders from forward-filled readings, each with the age of its older reading."""
    orders = issue_orders(forward_fill_gaps(records), ControlLaw.of(settings))
    return orders.select(
        *ORDER_FIELDS, greatest("free_age_s", "df_used_age_s").alias("reading_age_s")
    )


def compare_with_cache_as_free(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Compare shrink counts and mean store size per host, with and without counting page cache as free.

    The kernel reclaims cached pages automatically, so evictions caused by them may be
    unnecessary. A missing or non-positive cache reading is treated as zero.
    """
    reading_columns = ("cached_bytes", *CONTROLLER_READINGS)
    reclaimable = when(col("with_cache"), greatest("cached_bytes", lit(0))).otherwise(0)
    scenarios = (
        per_second(records.filter(supplies(*reading_columns)), reading_columns)
        .filter(is_complete())
        .withColumn("with_cache", explode(lit([False, True])))
        .withColumn("free_bytes", try_add("free_bytes", reclaimable))
        .drop("cached_bytes")
    )
    aggregates = [count_if("with_cache").alias("complete_seconds")]
    for suffix, in_scenario in (
        ("", ~col("with_cache")),
        ("_with_cache", col("with_cache")),
    ):
        aggregates.append(
            count_if(in_scenario & size_shrank()).alias(f"shrinks{suffix}")
        )
        aggregates.append(
            avg(when(in_scenario, col("next_bytes"))).alias(f"mean_size_bytes{suffix}")
        )
    return (
        trace_sizes(scenarios, ControlLaw.of(settings), ("host", "with_cache"))
        .groupBy("host")
        .agg(*aggregates)
    )


def eviction_signals_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eviction orders as if hosts with missing or infrequent readings were controlled every second."""
    return compute_gap_filled_orders(read_records(spark, data_dir))


def reclaimable_cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the store capacity each host loses because the controller counts page cache as used memory."""
    return compare_with_cache_as_free(read_records(spark, data_dir))


# Equivalent DuckDB queries, used as reference implementations in the tests.

EVICTION_SIGNALS_GAP_FILLED_SQL = f"""
WITH inputs AS MATERIALIZED (SELECT *, {STANDARD_PARAMETERS_SQL} FROM ({READINGS_GAP_FILLED_SQL}))
SELECT host, sec, next_bytes, evict_bytes, greatest(free_age_s, df_used_age_s) AS reading_age_s
FROM ({SEQUENTIAL_SIZES_SQL}) JOIN inputs USING (host, sec) WHERE changed
"""

RECLAIMABLE_CACHE_AUDIT_SQL = f"""
WITH records AS ({TIMED_RECORDS_SQL}), inputs AS MATERIALIZED (
    SELECT * REPLACE (k AS run, free_bytes + k * greatest(cached_bytes, 0) AS free_bytes)
    FROM (SELECT *, unnest([0, 1]) AS k FROM ({STANDARD_INPUTS_SQL}))
    WHERE free_bytes != -1 AND df_used_bytes != -1
), seconds AS (
    SELECT i.host, i.run, coalesce(next_bytes, i.quota) AS size,
        s.sec = i.sec AND next_bytes < prev_bytes AS shrank
    FROM inputs i ASOF LEFT JOIN ({SEQUENTIAL_SIZES_SQL}) s
        ON i.run = s.run AND i.host = s.host AND i.sec >= s.sec
)
SELECT host, count(*) FILTER (run = 0) AS complete_seconds,
    count(*) FILTER (run = 0 AND shrank) AS shrinks, avg(size) FILTER (run = 0) AS mean_size_bytes,
    count(*) FILTER (run = 1 AND shrank) AS shrinks_with_cache,
    avg(size) FILTER (run = 1) AS mean_size_bytes_with_cache
FROM seconds GROUP BY host
"""
