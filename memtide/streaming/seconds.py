"""Aggregate records into watermarked one-second event-time windows per host."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window

from memtide.functions.arithmetic import clamp
from memtide.functions.records import is_usable, latest_readings, supplies
from memtide.functions.times import DAY
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.operators.ordered import CHUNK_SECONDS, chunk_index
from memtide.operators.readings import filter_timed_records

# Spark's watermark starts at the Unix epoch, so records from a host with an unset clock would be late
# immediately. To avoid this, event time is shifted forward by exactly 2,000 calendar years inside the
# streams. The watermarks in query progress reports include this shift.
EVENT_TIME_SHIFT_S = 730_485 * DAY

# Just below the maximum epoch second that a timestamp can represent.
_MAX_EVENT_SECOND = 9 * 10**12


def aggregate_closed_seconds(
    records: DataFrame,
    readings: Sequence[str] = (),
    lateness_s: int = ALLOWED_LATENESS_S,
    only: Column | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Emit one row per host and second, once the watermark has passed that second.

    Args:
        records: A stream of typed records. Any record with a host and a time can advance the watermark.
        readings: The readings whose latest value each row should include.
        lateness_s: The watermark delay: how far a record may lag the latest one without being dropped.
        only: A filter on the records to aggregate. Excluded records still advance the watermark.
        aggregates: Additional aggregate expressions.

    Returns:
        ``host``, ``sec``, the event-time ``window``, the number of ``records`` and the readings.
    """
    event_time = timestamp_seconds(
        clamp(col("sec") + EVENT_TIME_SHIFT_S, 0, _MAX_EVENT_SECOND)
    )
    with_event_time = filter_timed_records(records).withColumn("event_time", event_time)
    watermarked = with_event_time.withWatermark("event_time", f"{lateness_s} seconds")
    if only is not None:
        # The always-false event-time condition prevents predicate pushdown. Without it, the filter
        # would run before the watermark, and excluded records would no longer advance it.
        watermarked = watermarked.filter(only | (unix_seconds("event_time") < 0))
    return watermarked.groupBy("sec", "host", window("event_time", "1 second")).agg(
        count("*").alias("records"), *latest_readings(readings), *aggregates
    )


def aggregate_closed_free_memory(
    records: DataFrame, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return the rows of ``aggregate_closed_seconds`` whose latest free memory reading is valid."""
    seconds = aggregate_closed_seconds(
        records, ["free_bytes"], lateness_s, only=supplies("free_bytes")
    )
    return seconds.filter(is_usable("free_bytes"))


def repartition_by_host_chunk(seconds: DataFrame) -> DataFrame:
    """Repartition by host and time chunk so that longer windows benefit from partial aggregation."""
    return seconds.repartition("host", chunk_index(col("sec"), CHUNK_SECONDS))
