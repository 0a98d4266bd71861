"""Windowed aggregations over a stream of typed records. Each row is appended once, when its window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, unix_seconds, window, window_time

from memtide.functions.records import ALL_READINGS, or_absent, memory_utilisation
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.operators.readings import FREE_MEMORY_SQL, RECORDED_SECONDS_SQL
from memtide.session import new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import stream_table
from memtide.streaming.runner import drain_to_table
from memtide.streaming.seconds import (
    EVENT_TIME_SHIFT_S,
    aggregate_closed_free_memory,
    aggregate_closed_seconds,
    repartition_by_host_chunk,
)


def close_windows(
    records: DataFrame, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return the record count and latest readings for each host's closed one-second windows."""
    seconds = aggregate_closed_seconds(records, ALL_READINGS, lateness_s)
    return seconds.select("host", "sec", "records", *map(or_absent, ALL_READINGS))


def slide_utilisation(
    records: DataFrame,
    length_s: int = 60,
    every_s: int = 10,
    settings: ControlSettings = STANDARD,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> DataFrame:
    """Compute each host's mean and peak memory utilisation over sliding windows of per-second readings."""
    offset_s = EVENT_TIME_SHIFT_S % every_s
    sliding_window = window(
        "window", f"{length_s} seconds", f"{every_s} seconds", f"{offset_s} seconds"
    )
    utilisation = memory_utilisation(settings.total_bytes)
    return (
        repartition_by_host_chunk(aggregate_closed_free_memory(records, lateness_s))
        .groupBy("host", sliding_window)
        .agg(
            count("*").alias("readings"),
            avg(utilisation).alias("mean_utilisation"),
            F.max(utilisation).alias("peak_utilisation"),
        )
        .withColumn("start_sec", unix_seconds("window.start") - EVENT_TIME_SHIFT_S)
        .select("host", "start_sec", "readings", "mean_utilisation", "peak_utilisation")
    )


def detect_silences(
    records: DataFrame, patience_s: int = 30, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Emit a host's session window once it has been inactive for over ``patience_s`` in event time.

    Other hosts' records advance the watermark, so a session closes even if its host never reports again.
    """
    session_window = F.session_window("second_end", f"{patience_s} seconds")
    return (
        repartition_by_host_chunk(
            aggregate_closed_seconds(records, lateness_s=lateness_s)
        )
        .select("host", "sec", window_time("window").alias("second_end"))
        .groupBy("host", session_window)
        .agg(
            F.min("sec").alias("first_sec"),
            F.max("sec").alias("last_sec"),
            count("*").alias("seconds_seen"),
        )
        .drop("session_window")
    )


def sliding_utilisation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each host's memory utilisation over a one-minute window that slides every ten seconds."""
    windows = slide_utilisation(stream_table(spark, data_dir, "metric_records"))
    return drain_to_table(windows, new_work_folder(spark, "utilisation"))


def silent_hosts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts that stop sending metrics, since the controller no longer resizes their stores."""
    sessions = detect_silences(stream_table(spark, data_dir, "metric_records"))
    return drain_to_table(sessions, new_work_folder(spark, "silences"))


# DuckDB reference queries that the tests compare the Spark results against.

SLIDING_UTILISATION_STREAM_SQL = f"""
SELECT host, start_sec, count(*) AS readings, avg(share) AS mean_utilisation,
    max(share) AS peak_utilisation
FROM (
    SELECT host, (135199723520 - free_bytes) / 135199723520 AS share,
        floor(sec / 10)::BIGINT * 10 - unnest(range(0, 60, 10)) AS start_sec
    FROM ({FREE_MEMORY_SQL})
)
WHERE start_sec + 61 <= (SELECT max(sec) FROM ({RECORDED_SECONDS_SQL})) GROUP BY host, start_sec
"""

SILENT_HOSTS_STREAM_SQL = f"""
WITH seconds AS MATERIALIZED (
    SELECT host, sec, coalesce(sec - lag(sec) OVER (PARTITION BY host ORDER BY sec) > 30, true) AS opens
    FROM ({RECORDED_SECONDS_SQL})
)
SELECT host, min(sec) AS first_sec, max(sec) AS last_sec, count(*) AS seconds_seen
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY sec) AS stretch FROM seconds)
GROUP BY host, stretch HAVING last_sec + 32 <= (SELECT max(sec) FROM seconds)
"""
