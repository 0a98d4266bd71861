"""Batch monitor jobs over raw messages: full backfills and scheduled incremental runs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from memtide.functions.arithmetic import int64
from memtide.functions.control_law import ControlLaw
from memtide.functions.records import CONTROLLER_READINGS, latest_readings
from memtide.functions.times import event_second
from memtide.operators.controller import (
    SEQUENTIAL_SIZES_SQL,
    STANDARD_INPUTS_SQL,
    STANDARD_SIZES_SQL,
    issue_orders,
)
from memtide.operators.decode import (
    MESSAGE_RECORDS_SQL,
    decode,
    is_valid,
    validate_messages,
)
from memtide.operators.lookup import join_by_host
from memtide.operators.readings import per_second
from memtide.session import checkpointed, new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_messages, read_table
from memtide.sources.host_state import HostState
from memtide.sources.outputs import Quarantine, by_day, get_affected_days, orders_table
from memtide.sources.schemas import MESSAGE_FIELDS, ORDER, TABLE_SCHEMAS
from memtide.sources.tables import Table

# Per-host state, plus the signal count and upsert outcome of the latest run.
_SIZES_SCHEMA = f"{TABLE_SCHEMAS['saved_sizes']}, signals BIGINT, outcome STRING"


def backfill(
    messages: DataFrame,
    output_dir: str,
    days: Collection[date] = (),
    strict: bool = False,
    settings: ControlSettings = STANDARD,
) -> DataFrame:
    """Recompute eviction orders from archived messages and return the orders table.

    Args:
        messages: Raw metric messages. Each host's store size starts at its quota.
        output_dir: Directory for the ``orders`` (partitioned by day) and ``quarantine`` tables.
        days: UTC dates to overwrite. Defaults to every date with a valid message.
        strict: Fail on an invalid message instead of quarantining it.
        settings: Controller parameters.
    """
    if strict:
        readings = checkpointed(per_second(decode(messages, strict=True)))
    else:
        readings = _quarantine_and_aggregate(
            messages, Quarantine(f"{output_dir}/quarantine")
        )
    orders = by_day(issue_orders(readings, ControlLaw.of(settings)), "signal_date")
    if days:
        orders = orders.filter(col("signal_date").isin(*days))
    table = orders_table(f"{output_dir}/orders")
    table.replace(
        orders,
        [table.partition(day) for day in days] or get_affected_days(table, readings),
    )
    return table.read(messages.sparkSession)


def run_orders_table(output_dir: str) -> Table:
    """Return the eviction orders table written by ``continue_monitor``, partitioned by run ID."""
    return Table(
        f"{output_dir}/orders", f"{ORDER}, run_id BIGINT", ("host", "sec"), ["run_id"]
    )


def continue_monitor(
    messages: DataFrame,
    output_dir: str,
    initial_sizes: DataFrame | None = None,
    settings: ControlSettings = STANDARD,
) -> DataFrame:
    """Run the controller incrementally, resuming from the host state in ``output_dir``.

    Orders are written before the state. If a run fails between the two writes, the retry reuses
    its run ID and overwrites the orders from the failed attempt.

    Args:
        messages: Raw metric messages. Seconds up to a host's saved ``last_sec`` are skipped.
        output_dir: Directory for the ``orders``, ``sizes`` and ``quarantine`` tables.
        initial_sizes: Initial ``host``, ``size_bytes`` and ``last_sec``, used if no state exists.
        settings: Controller parameters.

    Returns:
        The state of every host, with its ``signals`` count for this run and its upsert outcome
        (inserted, updated or kept).
    """
    spark = messages.sparkSession
    host_state = HostState(spark, f"{output_dir}/sizes", _SIZES_SCHEMA)
    if host_state.version is None and initial_sizes is not None:
        host_state.write(
            initial_sizes.withColumns({"signals": int64(0), "outcome": lit("kept")}),
            version=0,
        )
    saved_sizes = host_state.read()
    run_id = (host_state.version or 0) + 1

    readings = _quarantine_and_aggregate(
        messages, Quarantine(f"{output_dir}/quarantine")
    )
    new_readings = (
        join_by_host(readings, saved_sizes.select("host", "last_sec"))
        .filter(isnull("last_sec") | (col("sec") > col("last_sec")))
        .drop("last_sec")
    )
    orders = issue_orders(
        new_readings, ControlLaw.of(settings), saved_sizes=saved_sizes
    )
    table = run_orders_table(output_dir)
    run_partitions = [table.partition(run_id)]
    table.replace(orders.withColumn("run_id", int64(run_id)), run_partitions)

    host_state.write(
        _merge_state(
            saved_sizes, new_readings, table.read(spark, run_partitions), settings
        ),
        run_id,
    )
    return host_state.read()


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all eviction orders from the raw messages and write them partitioned by day."""
    return backfill(read_messages(spark, data_dir), new_work_folder(spark, "backfill"))


def monitor_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incrementally from a working copy of the saved sizes and return the merged state."""
    return continue_monitor(
        read_messages(spark, data_dir),
        new_work_folder(spark, "incremental"),
        initial_sizes=read_table(spark, data_dir, "saved_sizes"),
    )


def _quarantine_and_aggregate(messages: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Quarantine invalid messages and aggregate valid ones to one row per host and second.

    Invalid messages go through the same aggregation as separate groups, so payloads are parsed
    once and only the much smaller aggregate has to be checkpointed for downstream use.
    """
    rejected = when(~is_valid(), struct(*MESSAGE_FIELDS, "reason"))
    aggregated = checkpointed(
        validate_messages(messages)
        .groupBy(event_second().alias("sec"), "host", rejected.alias("rejected"))
        .agg(*latest_readings(CONTROLLER_READINGS))
    )
    quarantine.add(aggregated.select("rejected.*"))
    return aggregated.filter(isnull("rejected")).drop("rejected")


def _merge_state(
    saved_sizes: DataFrame,
    new_readings: DataFrame,
    orders: DataFrame,
    settings: ControlSettings,
) -> DataFrame:
    """Return the merged state of every host with a saved size or new readings."""
    combined = (
        saved_sizes.select("host", "size_bytes", "last_sec")
        .unionByName(new_readings.select("host", "sec"), allowMissingColumns=True)
        .unionByName(
            orders.select("host", "sec", "next_bytes"), allowMissingColumns=True
        )
    )
    latest_order_size = max_by("next_bytes", when(isnotnull("next_bytes"), col("sec")))
    outcome = when(count("size_bytes") == 0, "inserted").when(count("sec") == 0, "kept")
    return combined.groupBy("host").agg(
        coalesce(
            latest_order_size, F.max("size_bytes"), lit(settings.quota_bytes)
        ).alias("size_bytes"),
        coalesce(F.max("sec"), F.max("last_sec")).alias("last_sec"),
        count("next_bytes").alias("signals"),
        outcome.otherwise("updated").alias("outcome"),
    )


# Equivalent DuckDB queries, used as reference implementations in the tests.

MONITOR_BACKFILL_SQL = f"""
WITH records AS ({MESSAGE_RECORDS_SQL})
SELECT DATE '1970-01-01' + floor(sec / 86400)::INT AS signal_date, host, sec, next_bytes, evict_bytes
FROM ({STANDARD_SIZES_SQL}) WHERE changed
"""

MONITOR_INCREMENTAL_UPSERT_SQL = f"""
WITH records AS (
    SELECT m.* FROM ({MESSAGE_RECORDS_SQL}) m LEFT JOIN saved_sizes s ON m.host = s.host
    WHERE last_sec IS NULL OR sec > last_sec
), inputs AS (
    SELECT i.* REPLACE (coalesce(size_bytes, quota) AS start_bytes)
    FROM ({STANDARD_INPUTS_SQL}) i LEFT JOIN saved_sizes s ON i.host = s.host
), acted AS (
    SELECT host, arg_max(next_bytes, sec) AS final_bytes, count(*) FILTER (changed) AS changes
    FROM ({SEQUENTIAL_SIZES_SQL}) GROUP BY host
), seen AS (SELECT host, max(sec) AS newest_sec FROM records GROUP BY host)
SELECT host, coalesce(final_bytes, s.size_bytes, 64424509440) AS size_bytes,
    coalesce(newest_sec, s.last_sec) AS last_sec, coalesce(changes, 0) AS signals,
    CASE WHEN s.size_bytes IS NULL THEN 'inserted' WHEN newest_sec IS NULL THEN 'kept'
         ELSE 'updated' END AS outcome
FROM seen LEFT JOIN acted USING (host) FULL JOIN saved_sizes s USING (host)
"""
