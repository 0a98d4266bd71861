"""Aggregate metric records to one row per host and second.

This is the first step of nearly every job. Partial aggregation runs before the shuffle, so a hostname
shared by many machines produces no more rows than any other host that reports every second.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from memtide.functions.records import (
    CONTROLLER_READINGS,
    SERIES_COLUMNS,
    all_not_null,
    is_usable,
    latest_readings,
    supplies,
)
from memtide.functions.times import event_second


def filter_timed_records(
    records: DataFrame, required: Sequence[str] = ("host",)
) -> DataFrame:
    """Keep records whose event time and ``required`` labels are non-null, and add ``sec``."""
    return records.filter(all_not_null(["time_ms", *required])).withColumn(
        "sec", event_second()
    )


def filter_series_records(records: DataFrame) -> DataFrame:
    """Keep records with an event time and a complete series key, and add ``sec``."""
    return filter_timed_records(records, SERIES_COLUMNS)


def per_second(
    records: DataFrame, readings: Sequence[str] = CONTROLLER_READINGS
) -> DataFrame:
    """Return the latest ``readings`` for each host and second with any record, or null where missing."""
    # The aggregate sorts its input, and seconds compare much faster than hostnames with common prefixes.
    return (
        filter_timed_records(records)
        .groupBy("sec", "host")
        .agg(*latest_readings(readings))
    )


def get_controller_readings(records: DataFrame) -> DataFrame:
    """Return ``free_bytes`` and ``df_used_bytes`` for each host and second that has at least one of them."""
    return per_second(records.filter(supplies(*CONTROLLER_READINGS)))


def get_free_memory_readings(records: DataFrame) -> DataFrame:
    """Return ``free_bytes`` for each host and second whose latest free-memory reading did not fail."""
    readings = per_second(records.filter(supplies("free_bytes")), ["free_bytes"])
    return readings.filter(is_usable("free_bytes"))


# Equivalent DuckDB queries, used as reference implementations in the tests.

TIMED_RECORDS_SQL = """
SELECT *, time_ms // 1000 - (time_ms % 1000 < 0)::INT AS sec,
    (msg_time, msg_partition, msg_offset) AS arrival
FROM metric_records WHERE time_ms IS NOT NULL
"""

SERIES_RECORDS_SQL = f"""
SELECT * FROM ({TIMED_RECORDS_SQL})
WHERE {" AND ".join(f"{label} IS NOT NULL" for label in SERIES_COLUMNS)}
"""

# Expects a relation named records.
LAST_READINGS_SQL = """
SELECT host, sec,
    arg_max(metric_value, arrival) FILTER (plugin = 'memory' AND type_instance = 'free') AS free_bytes,
    arg_max(metric_value, arrival) FILTER (plugin = 'memory' AND type_instance = 'cached') AS cached_bytes,
    arg_max(metric_value, arrival) FILTER (plugin = 'df' AND type_instance = 'free') AS df_free_bytes,
    arg_max(metric_value, arrival) FILTER (plugin = 'df' AND type_instance = 'used') AS df_used_bytes,
    count(*) AS records
FROM records WHERE host IS NOT NULL GROUP BY host, sec
"""

RECORDED_SECONDS_SQL = f"WITH records AS ({TIMED_RECORDS_SQL}) {LAST_READINGS_SQL}"

FREE_MEMORY_SQL = f"""
SELECT host, sec, free_bytes FROM ({RECORDED_SECONDS_SQL}) WHERE free_bytes != -1
"""

STORE_SECONDS_SQL = f"""
WITH records AS (
    SELECT * FROM ({TIMED_RECORDS_SQL})
    WHERE plugin = 'memory' AND metric_type = 'memory'
        OR plugin = 'df' AND metric_type = 'df_complex' AND plugin_instance = 'ramdisk'
) {LAST_READINGS_SQL}
"""
