"""Compute eviction orders from on-time records and reconcile them with late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, when

from memtide.functions.records import CONTROLLER_READINGS, READING_FIELDS, supplies
from memtide.functions.times import utc_date
from memtide.operators.controller import (
    RECORDED_ORDERS_SQL,
    STANDARD_SIZES_SQL,
    orders_from_records,
)
from memtide.operators.lateness import RECORD_LATENESS_SQL, filter_on_time
from memtide.session import checkpointed, new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_records
from memtide.sources.outputs import by_day, orders_table
from memtide.sources.schemas import ORDER_FIELDS


def compute_on_time_orders(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Compute eviction orders using only records that arrived before their one-second window closed."""
    on_time_records = filter_on_time(
        records, supplies(*CONTROLLER_READINGS), ["msg_time", *READING_FIELDS]
    )
    return orders_from_records(on_time_records, settings).select(*ORDER_FIELDS)


def find_corrections(stored_orders: DataFrame, expected_orders: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``stored_orders`` into ``expected_orders``."""
    rename_map = {"next_bytes": "old_next_bytes", "evict_bytes": "old_evict_bytes"}
    same_size, same_eviction = (equal_null(new, old) for new, old in rename_map.items())
    change_type = (
        when(isnull("old_next_bytes"), "insert")
        .when(isnull("next_bytes"), "delete")
        .otherwise("update")
    )
    return (
        stored_orders.withColumnsRenamed(rename_map)
        .join(expected_orders, ["host", "sec"], "full")
        .filter(~(same_size & same_eviction))
        .select(
            "host",
            "sec",
            change_type.alias("correction"),
            *rename_map.values(),
            *rename_map,
        )
    )


def correct_orders(
    records: DataFrame, path: str, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Reconcile the orders table at ``path`` with ``records`` and return the corrections.

    ``records`` must cover the table's full history, since each size depends on the previous one.
    Only date partitions with corrections are rewritten.
    """
    table = orders_table(path)
    stored_orders = table.read(records.sparkSession)
    corrections = checkpointed(
        find_corrections(stored_orders, orders_from_records(records, settings))
    )
    dated_corrections = corrections.withColumn("signal_date", utc_date(col("sec")))
    table.merge(dated_corrections, delete_if=col("correction") == "delete")
    return corrections


def eviction_signals_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live monitor's behaviour, dropping late records."""
    return compute_on_time_orders(read_records(spark, data_dir))


def signal_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the on-time orders, reconcile them with late records and return the corrections."""
    records = read_records(spark, data_dir)
    path = new_work_folder(spark, "orders")
    orders_table(path).replace(by_day(compute_on_time_orders(records), "signal_date"))
    return correct_orders(records, path)


# Equivalent DuckDB queries, used as reference implementations in the tests.

EVICTION_SIGNALS_ON_TIME_SQL = f"""
WITH records AS (SELECT * FROM ({RECORD_LATENESS_SQL}) WHERE behind_s < 2)
SELECT host, sec, next_bytes, evict_bytes FROM ({STANDARD_SIZES_SQL}) WHERE changed
"""

SIGNAL_LATE_CORRECTIONS_SQL = f"""
SELECT host, sec,
    CASE WHEN stored.next_bytes IS NULL THEN 'insert' WHEN exact.next_bytes IS NULL THEN 'delete'
         ELSE 'update' END AS correction,
    stored.next_bytes AS old_next_bytes, stored.evict_bytes AS old_evict_bytes,
    exact.next_bytes, exact.evict_bytes
FROM ({EVICTION_SIGNALS_ON_TIME_SQL}) stored FULL JOIN ({RECORDED_ORDERS_SQL}) exact USING (host, sec)
WHERE stored.next_bytes IS DISTINCT FROM exact.next_bytes
    OR stored.evict_bytes IS DISTINCT FROM exact.evict_bytes
"""
