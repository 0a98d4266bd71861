"""Replay a capture in batches to test window finalization, late data handling and restart recovery."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from memtide.functions.arithmetic import floor_div
from memtide.functions.times import arrival_second, event_second
from memtide.operators.decode import MESSAGE_RECORDS_SQL, is_valid, validate_messages
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.operators.readings import (
    LAST_READINGS_SQL,
    TIMED_RECORDS_SQL,
    filter_timed_records,
)
from memtide.session import defaults_applied, new_work_folder
from memtide.sources.dataset import read_records, read_table, ensure_min_parallelism
from memtide.sources.folders import Folder
from memtide.sources.schemas import MESSAGE_FIELDS
from memtide.sources.tables import write_partitioned
from memtide.streaming.monitor import MONITOR_STREAM_SQL, drain_monitor
from memtide.streaming.runner import StreamOptions
from memtide.streaming.windows import close_windows

logger = logging.getLogger(__name__)

_LEAST_ROWS_PER_FILE = 50_000
_MOST_ROWS_PER_FILE = 500_000


class ReplaySource:
    """A streaming file source that replays a capture in numbered batches.

    The capture is partitioned by batch in one pass and staged in a new subdirectory of ``work_dir``.
    """

    def __init__(self, capture: DataFrame, work_dir: str, rows_per_batch: int):
        """Stage ``capture``, whose ``delivery`` column identifies batches of about ``rows_per_batch`` rows."""
        self._spark = capture.sparkSession
        self._schema = capture.drop("delivery").schema
        self._waiting = f"{work_dir}/waiting"
        self._delivered = f"{work_dir}/delivered"
        # Write one file per core so that every batch uses all cores. Large batches get more files,
        # because each task sorts all of its input rows by window.
        rows_per_core = rows_per_batch // self._spark.sparkContext.defaultParallelism
        rows_per_file = min(
            max(rows_per_core, _LEAST_ROWS_PER_FILE), _MOST_ROWS_PER_FILE
        )
        write_partitioned(
            capture, self._waiting, "delivery", maxRecordsPerFile=rows_per_file
        )
        Folder(self._spark, self._delivered).create()

    def read_stream(self) -> DataFrame:
        """Return a streaming DataFrame of all past and future deliveries."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._delivered)

    def task_per_file(self) -> AbstractContextManager[None]:
        """Use one task per file for micro-batches that run inside the ``with`` block.

        Otherwise Spark bin-packs files by compressed size, assigning many millions of rows to one task.
        """
        max_partition_bytes = self._spark.conf.get("spark.sql.files.maxPartitionBytes")
        return defaults_applied(
            self._spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        )

    def deliver(self, number: int) -> None:
        """Make all rows of batch ``number`` visible to the stream at once."""
        if Folder(self._spark, self._waiting).holds(f"delivery={number}"):
            partition_dir = Folder(self._spark, f"{self._waiting}/delivery={number}")
            partition_dir.move_to(Folder(self._spark, f"{self._delivered}/{number}"))


def replay_windows(
    records: DataFrame, work_dir: str, deliveries: int = 8
) -> tuple[DataFrame, int]:
    """Replay captured records through the window aggregation, batched by equal arrival-time intervals.

    Returns:
        The table of closed windows, and the number of records that were dropped as late.
    """
    row_count, first_sec, last_sec = _get_capture_stats(records)
    delivery = floor_div(
        deliveries * (arrival_second() - first_sec), last_sec - first_sec + 1
    )
    source = ReplaySource(
        records.withColumn("delivery", delivery), work_dir, row_count // deliveries
    )
    windows = close_windows(source.read_stream())
    output_path = f"{work_dir}/windows"
    options = StreamOptions(f"{work_dir}/checkpoint", interval_ms=0)
    with source.task_per_file(), options.start(windows, output_path) as job:
        for number in range(deliveries):
            source.deliver(number)
            job.catch_up()
    closed_windows = records.sparkSession.read.schema(windows.schema).parquet(
        output_path
    )
    dropped_count = _count_dropped(records, closed_windows)
    if dropped_count:
        logger.warning(
            "The replay dropped %d of %d records as late", dropped_count, row_count
        )
    return closed_windows, dropped_count


def simulate_restart(messages: DataFrame, work_dir: str) -> DataFrame:
    """Run the monitor on the first half of a capture, then restart it from its checkpoint on the rest.

    The capture is split by event time, so the restart does not make any record late. Returns the
    published orders with the ``run_no`` that wrote each.
    """
    row_count, first_sec, last_sec = _get_capture_stats(messages)
    in_second_half = is_valid() & (event_second() >= (first_sec + last_sec) // 2)
    validated = validate_messages(ensure_min_parallelism(messages), keep_payloads=True)
    batched = validated.select(
        *MESSAGE_FIELDS, _run_number(in_second_half).alias("delivery")
    )
    source = ReplaySource(batched, work_dir, row_count // 2)

    source.deliver(1)
    with source.task_per_file():
        first_run_orders = drain_monitor(source.read_stream(), work_dir)
    (last_batch_id,) = first_run_orders.agg(
        coalesce(F.max("batch_id"), lit(-1))
    ).first()

    source.deliver(2)
    with source.task_per_file():
        published = drain_monitor(source.read_stream(), work_dir)
    return published.withColumn(
        "run_no", _run_number(col("batch_id") > last_batch_id)
    ).drop("batch_id")


def window_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records in eight batches into closed one-second windows, dropping late records."""
    windows, _ = replay_windows(
        read_records(spark, data_dir), new_work_folder(spark, "windows")
    )
    return windows


def monitor_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the streaming monitor midway without losing or duplicating orders."""
    messages = read_table(spark, data_dir, "metric_messages")
    return simulate_restart(messages, new_work_folder(spark, "monitor-restart"))


def _get_capture_stats(capture: DataFrame) -> tuple[int, int, int]:
    """Return the row count and the first and last arrival second."""
    row_count, first_sec, last_sec = capture.agg(
        count("*"), F.min(arrival_second()), F.max(arrival_second())
    ).first()
    return row_count, first_sec or 0, last_sec or 0


def _count_dropped(records: DataFrame, closed_windows: DataFrame) -> int:
    """Count the records whose second has closed but that are missing from ``closed_windows``."""
    counts = filter_timed_records(records).groupBy("sec").count()
    expected_counts = counts.filter(
        col("sec") + ALLOWED_LATENESS_S < counts.agg(F.max("sec")).scalar()
    )
    signed_counts = expected_counts.select("count").union(
        closed_windows.select(-col("records"))
    )
    return signed_counts.agg(F.sum("count")).first()[0] or 0


def _run_number(is_after_restart: Column) -> Column:
    return when(is_after_restart, 2).otherwise(1)


# DuckDB reference queries that the tests compare the Spark results against.

WINDOW_READINGS_STREAM_SQL = f"""
WITH span AS (
    SELECT floor(epoch(min(msg_time)))::BIGINT AS a, floor(epoch(max(msg_time)))::BIGINT AS z
    FROM metric_records
), delivered AS MATERIALIZED (
    SELECT *, 8 * (floor(epoch(msg_time))::BIGINT - (SELECT a FROM span))
        // (SELECT z - a + 1 FROM span) AS delivery
    FROM ({TIMED_RECORDS_SQL}) WHERE host IS NOT NULL
), progress AS (
    SELECT delivery, max(max(sec)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM delivered GROUP BY delivery
), records AS (
    SELECT * FROM delivered JOIN progress USING (delivery)
    WHERE newest_before IS NULL OR sec + 2 > newest_before
)
SELECT host, sec, records, coalesce(free_bytes, -1) AS free_bytes,
    coalesce(cached_bytes, -1) AS cached_bytes, coalesce(df_free_bytes, 0) AS df_free_bytes,
    coalesce(df_used_bytes, -1) AS df_used_bytes
FROM ({LAST_READINGS_SQL}) WHERE sec + 2 <= (SELECT max(sec) FROM delivered)
"""

MONITOR_STREAM_RESTART_SQL = f"""
SELECT *, IF(sec + 2 <= (
    SELECT max(sec) FROM ({MESSAGE_RECORDS_SQL}) WHERE sec < (
        SELECT floor((floor(epoch(min(msg_time))) + floor(epoch(max(msg_time)))) / 2)
        FROM metric_messages)
), 1, 2) AS run_no
FROM ({MONITOR_STREAM_SQL})
"""
