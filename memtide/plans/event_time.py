"""Event time versus arrival time analysis: late records, watermarks and host clock offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from memtide.functions.bitsets import bitmask_agg, word_index
from memtide.functions.times import arrival_second
from memtide.operators.intervals import END_OF_TIME, aggregate_covering
from memtide.operators.lateness import (
    ALLOWED_LATENESS_S,
    RECORD_LATENESS_SQL,
    is_late,
    measure_lateness,
)
from memtide.operators.ordered import Measure, percentile, with_preceding, with_ranks
from memtide.operators.readings import TIMED_RECORDS_SQL, filter_timed_records
from memtide.session import checkpointed
from memtide.sources.dataset import read_records

ALLOWANCES_S = (0, 1, 2, 5, 10, 30, 60, 300)


def find_late_records(
    records: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return records that lag an earlier record in their partition by more than the allowed lateness."""
    return measure_lateness(records).filter(is_late(allowed_lateness_s))


def sweep_allowances(
    records: DataFrame, thresholds_s: Sequence[int] = ALLOWANCES_S
) -> DataFrame:
    """Count late records and affected hosts per partition for each allowed lateness threshold."""
    late_counts = [
        struct(
            lit(threshold_s).alias("allowance_s"),
            count_if(is_late(threshold_s)).alias("late"),
        )
        for threshold_s in thresholds_s
    ]
    return (
        measure_lateness(records)
        .groupBy("msg_partition", "host")
        .agg(count("*").alias("records"), array(*late_counts).alias("losses"))
        .select("*", inline("losses"))
        .groupBy("msg_partition", "allowance_s")
        .agg(
            F.sum("records").alias("records"),
            F.sum("late").alias("late_records"),
            count_if((col("late") > 0) & isnotnull("host")).alias("late_hosts"),
        )
    )


def trace_watermarks(
    records: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return the lowest and highest partition watermark for each second in which a record arrived.

    A partition's watermark is constant between arrivals. Representing it as validity intervals
    avoids generating rows for the seconds in which the partition is idle.
    """
    arrivals = checkpointed(
        filter_timed_records(records, required=())
        .groupBy("msg_partition", arrival_second().alias("arrival_sec"))
        .agg((F.max("sec") - allowed_lateness_s).alias("mark"))
    )
    running_measures = {
        "start_sec": Measure.max(col("arrival_sec")),
        "watermark": Measure.max(col("mark")),
    }
    closed_intervals = with_preceding(
        arrivals, ["msg_partition"], col("arrival_sec"), running_measures
    ).select("msg_partition", *running_measures, col("arrival_sec").alias("end_sec"))
    open_intervals = arrivals.groupBy("msg_partition").agg(
        F.max("arrival_sec").alias("start_sec"),
        F.max("mark").alias("watermark"),
        lit(END_OF_TIME).alias("end_sec"),
    )
    measures = {
        "partitions_seen": Measure.count(),
        "slowest": Measure.min(struct("watermark", "msg_partition")),
        "high_watermark_sec": Measure.max(col("watermark")),
    }
    arrival_seconds = arrivals.select(col("arrival_sec").alias("sec")).distinct()
    return aggregate_covering(
        arrival_seconds, closed_intervals.unionByName(open_intervals), measures
    ).select(
        col("sec").alias("arrival_sec"),
        "partitions_seen",
        col("slowest.watermark").alias("low_watermark_sec"),
        "high_watermark_sec",
        col("slowest.msg_partition").alias("slowest_partition"),
    )


def measure_clock_offsets(records: DataFrame) -> DataFrame:
    """Compute the exact distribution of lag (broker time minus event time) per host."""
    lag = col("lag_s")
    frequency = col("frequency")
    lag_histogram = (
        filter_timed_records(records)
        .withColumn("lag_s", arrival_second() - col("sec"))
        .groupBy("host", "lag_s", "msg_partition", word_index("msg_offset"))
        .agg(bit_count(bitmask_agg("msg_offset")).alias("records"))
        .groupBy("host", "lag_s")
        .agg(F.sum("records").alias("frequency"))
    )
    return (
        with_ranks(lag_histogram, ["host"], "lag_s")
        .groupBy("host")
        .agg(
            F.sum(frequency).alias("records"),
            F.min(lag).alias("min_lag_s"),
            percentile("lag_s", 50).alias("median_lag_s"),
            percentile("lag_s", 99).alias("p99_lag_s"),
            F.max(lag).alias("max_lag_s"),
            F.sum(when(lag > ALLOWED_LATENESS_S, frequency).otherwise(0)).alias(
                "behind_records"
            ),
            F.sum(when(lag < -ALLOWED_LATENESS_S, frequency).otherwise(0)).alias(
                "ahead_records"
            ),
        )
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that arrived after the monitor closed their one-second window."""
    return find_late_records(read_records(spark, data_dir))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each partition would drop at different allowed lateness thresholds."""
    return sweep_allowances(read_records(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watermark progress over arrival time and identify the slowest partition."""
    return trace_watermarks(read_records(spark, data_dir))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose records arrive late or close other hosts' windows early."""
    return measure_clock_offsets(read_records(spark, data_dir))


# Equivalent DuckDB reference queries, used by the tests to verify the Spark results.

LATE_RECORDS_SQL = f"""
SELECT msg_partition, msg_offset, host, sec, newest_sec, behind_s
FROM ({RECORD_LATENESS_SQL}) WHERE behind_s >= 2
"""

LATENESS_ALLOWANCE_SWEEP_SQL = f"""
SELECT msg_partition, allowance_s, count(*) AS records,
    count(*) FILTER (behind_s > allowance_s) AS late_records,
    count(DISTINCT host) FILTER (behind_s > allowance_s) AS late_hosts
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS allowance_s FROM ({RECORD_LATENESS_SQL}))
GROUP BY ALL
"""

WATERMARK_PROGRESS_SQL = f"""
WITH arrivals AS (
    SELECT msg_partition, floor(epoch(msg_time))::BIGINT AS arrival_sec, max(sec) - 1 AS mark
    FROM ({TIMED_RECORDS_SQL}) GROUP BY ALL
), spells AS (
    SELECT msg_partition, arrival_sec AS since, max(mark) OVER w AS watermark,
        coalesce(lead(arrival_sec) OVER w, 1::BIGINT << 62) AS till
    FROM arrivals WINDOW w AS (PARTITION BY msg_partition ORDER BY arrival_sec)
)
SELECT arrival_sec, count(*) AS partitions_seen, min(watermark) AS low_watermark_sec,
    max(watermark) AS high_watermark_sec,
    arg_min(msg_partition, (watermark, msg_partition)) AS slowest_partition
FROM (SELECT DISTINCT arrival_sec FROM arrivals)
JOIN spells ON since <= arrival_sec AND arrival_sec < till
GROUP BY arrival_sec
"""

CLOCK_OFFSETS_SQL = f"""
WITH hosts AS (
    SELECT host, count(*) AS n, list(lag_s ORDER BY lag_s) AS lags,
        count(*) FILTER (lag_s >= 2) AS behind_records,
        count(*) FILTER (lag_s <= -2) AS ahead_records
    FROM (
        SELECT DISTINCT msg_partition, msg_offset, host,
            floor(epoch(msg_time))::BIGINT - sec AS lag_s
        FROM ({TIMED_RECORDS_SQL}) WHERE host IS NOT NULL
    ) GROUP BY host
)
SELECT host, n AS records, lags[1] AS min_lag_s, lags[(n + 1) // 2] AS median_lag_s,
    lags[(99 * n + 99) // 100] AS p99_lag_s, lags[n] AS max_lag_s, behind_records, ahead_records
FROM hosts
"""
