"""Controller reports: gate outcomes, stability and the effect of eviction orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, try_subtract, when

from memtide.functions.control_law import ControlLaw
from memtide.functions.records import is_complete, is_usable
from memtide.operators.controller import (
    RECORDED_ORDERS_SQL,
    RECORDED_SIZES_SQL,
    orders_from_records,
    size_changed,
    size_shrank,
    trace_sizes,
)
from memtide.operators.ordered import (
    Measure,
    RangeAggregate,
    collapse_runs,
    merge_measures,
    with_range_aggregates,
)
from memtide.operators.readings import (
    RECORDED_SECONDS_SQL,
    get_controller_readings,
    per_second,
    filter_timed_records,
)
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_records


def count_gate_outcomes(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Count each host's seconds by outcome: an order, or the first reason none was issued."""
    law = ControlLaw.of(settings)
    outcomes = {
        "no_free": ~is_usable("free_bytes"),
        "no_df_used": is_usable("free_bytes") & ~is_usable("df_used_bytes"),
        "in_dead_band": is_complete() & ~col("acts"),
        "unchanged": col("acts") & ~size_changed(),
        "signalled": size_changed(),
    }
    counts = [
        count_if(condition).alias(outcome) for outcome, condition in outcomes.items()
    ]
    sizes = trace_sizes(per_second(records), law).withColumn("acts", law.acts())
    return sizes.groupBy("host").agg(count("*").alias("seconds_seen"), *counts)


def measure_stability(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Measure each store's direction reversals, total absolute size change and time spent empty."""
    prev_bytes = col("prev_bytes")
    next_bytes = col("next_bytes")
    # Sum the empty intervals' durations by adding each end time and subtracting each start time.
    boundary_sign = (prev_bytes == 0).cast("int") - (next_bytes == 0).cast("int")
    measures = {
        "signals": Measure.count(),
        "moved_bytes": Measure.sum(F.abs(next_bytes - prev_bytes)),
        "refills": Measure.sum(boundary_sign),
        "empty_seconds": Measure.sum(col("sec") * boundary_sign),
    }
    orders = orders_from_records(records, settings).withColumn("down", size_shrank())
    shrinks_in_run = when(col("down"), col("signals")).otherwise(0)
    host_stats = (
        collapse_runs(orders, ["host"], "down", measures)
        .groupBy("host")
        .agg(
            *merge_measures(measures),
            F.sum(shrinks_in_run).alias("shrinks"),
            (count("*") - 1).alias("reversals"),
            F.max(shrinks_in_run).alias("longest_shrink_run"),
        )
    )
    end_times = (
        filter_timed_records(records)
        .groupBy("host")
        .agg((F.max("sec") + 1).alias("end_sec"))
    )
    open_interval_end = when(col("refills") < 0, col("end_sec")).otherwise(0)
    return host_stats.join(end_times, "host", "left").select(
        "host",
        "signals",
        "shrinks",
        "reversals",
        "longest_shrink_run",
        "moved_bytes",
        (col("empty_seconds") + open_interval_end).alias("empty_seconds"),
    )


def measure_response(
    records: DataFrame, max_wait_s: int = 60, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Measure the time and store bytes released from each shrink order until memory pressure ends."""

    def first_at_recovery(column: str) -> RangeAggregate:
        value_if_recovered = when(
            col("free_bytes") > settings.pressure_bytes, col(column)
        )
        return RangeAggregate(
            first(value_if_recovered, ignorenulls=True), 1, max_wait_s
        )

    recovery_aggs = {
        "recovery_sec": first_at_recovery("sec"),
        "recovery_df_used_bytes": first_at_recovery("df_used_bytes"),
    }
    readings = with_range_aggregates(
        get_controller_readings(records).filter(is_complete()), ["host"], recovery_aggs
    )
    return (
        trace_sizes(readings, ControlLaw.of(settings))
        .filter(size_shrank())
        .select(
            "host",
            "sec",
            "evict_bytes",
            (col("recovery_sec") - col("sec")).alias("wait_s"),
            try_subtract("df_used_bytes", "recovery_df_used_bytes").alias(
                "released_bytes"
            ),
        )
    )


def gate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each host's seconds by the reason they did or did not produce an eviction order."""
    return count_gate_outcomes(read_records(spark, data_dir))


def controller_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report controller oscillation and how long the store was empty on each host."""
    return measure_stability(read_records(spark, data_dir))


def eviction_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report memory recovery time after each shrink order, looking ahead up to one minute."""
    return measure_response(read_records(spark, data_dir))


# Equivalent DuckDB queries, used as reference implementations in the tests.

GATE_OUTCOMES_SQL = f"""
SELECT host, count(*) AS seconds_seen,
    count(*) FILTER (coalesce(free_bytes, -1) = -1) AS no_free,
    count(*) FILTER (free_bytes != -1 AND coalesce(r.df_used_bytes, -1) = -1) AS no_df_used,
    count(*) FILTER (free_bytes != -1 AND r.df_used_bytes != -1 AND changed IS NULL) AS in_dead_band,
    count(*) FILTER (NOT changed) AS unchanged, count(*) FILTER (changed) AS signalled
FROM ({RECORDED_SECONDS_SQL}) r LEFT JOIN ({RECORDED_SIZES_SQL}) USING (host, sec)
GROUP BY host
"""

CONTROLLER_STABILITY_SQL = f"""
WITH ends AS (SELECT host, max(sec) + 1 AS end_sec FROM ({RECORDED_SECONDS_SQL}) GROUP BY host),
orders AS (
    SELECT *, next_bytes < prev_bytes AS down,
        coalesce((next_bytes < prev_bytes) != lag(next_bytes < prev_bytes) OVER w, false) AS turns,
        coalesce(lead(sec) OVER w, end_sec) - sec AS held_s
    FROM ({RECORDED_ORDERS_SQL}) JOIN ends USING (host)
    WINDOW w AS (PARTITION BY host ORDER BY sec)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY host, stretch) AS run_length
    FROM (SELECT *, sum(turns::INT) OVER (PARTITION BY host ORDER BY sec) AS stretch FROM orders)
)
SELECT host, count(*) AS signals, count(*) FILTER (down) AS shrinks,
    count(*) FILTER (turns) AS reversals, max(IF(down, run_length, 0)) AS longest_shrink_run,
    sum(abs(next_bytes - prev_bytes))::BIGINT AS moved_bytes,
    sum(IF(next_bytes = 0, held_s, 0))::BIGINT AS empty_seconds
FROM runs GROUP BY host
"""

EVICTION_RESPONSE_SQL = f"""
SELECT o.host, o.sec, o.evict_bytes, min(r.sec) - o.sec AS wait_s,
    o.df_used_bytes - arg_min(r.df_used_bytes, r.sec) AS released_bytes
FROM ({RECORDED_ORDERS_SQL}) o LEFT JOIN (
    SELECT * FROM ({RECORDED_SECONDS_SQL}) WHERE free_bytes > 5686245888 AND df_used_bytes != -1
) r ON r.host = o.host AND r.sec BETWEEN o.sec + 1 AND o.sec + 60
WHERE next_bytes < prev_bytes
GROUP BY o.host, o.sec, o.evict_bytes, o.df_used_bytes
"""
