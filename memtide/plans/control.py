"""Monitor pipeline stages over typed records: readings, control steps, sizes and eviction orders."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    isnull,
    lit,
    try_subtract,
    when,
)

from memtide.functions.arithmetic import floor_to, int64, positive_or
from memtide.functions.control_law import ControlLaw
from memtide.functions.records import (
    ALL_READINGS,
    CONTROLLER_READINGS,
    STORE_MOUNT,
    is_store_metric,
    is_complete,
    latest_readings,
    or_absent,
    supplies,
)
from memtide.functions.wire import format_order
from memtide.operators.controller import (
    CORRECTIONS_SQL,
    RECORDED_ORDERS_SQL,
    RECORDED_SIZES_SQL,
    SEQUENTIAL_SIZES_SQL,
    STANDARD_INPUTS_SQL,
    STANDARD_SIZES_SQL,
    issue_orders,
    orders_from_records,
    size_changed,
    trace_sizes,
)
from memtide.operators.lookup import join_by_host
from memtide.operators.readings import (
    RECORDED_SECONDS_SQL,
    TIMED_RECORDS_SQL,
    get_controller_readings,
    per_second,
    filter_timed_records,
)
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_profiles, read_records
from memtide.sources.schemas import ORDER_FIELDS


def aggregate_window_readings(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Return the latest memory and filesystem readings for each host and second that has records."""
    total = int64(settings.total_bytes)
    used = when(isnull("free_bytes"), 0).otherwise(try_subtract(total, "free_bytes"))
    return per_second(records, ALL_READINGS).select(
        "host",
        "sec",
        or_absent("free_bytes"),
        used.alias("used_bytes"),
        or_absent("cached_bytes"),
        or_absent("df_free_bytes"),
        or_absent("df_used_bytes"),
    )


def compute_control_steps(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Evaluate the control law for every second with complete readings, even within the dead band."""
    law = ControlLaw.of(settings)
    free = col("free_bytes")
    return (
        get_controller_readings(records)
        .filter(is_complete())
        .withColumn("delta_bytes", law.delta_bytes(free))
        .select(
            "host",
            "sec",
            *CONTROLLER_READINGS,
            law.utilisation(free).alias("utilisation"),
            "delta_bytes",
            law.step_blocks(col("delta_bytes")).alias("step_blocks"),
            law.passes_gate(free).alias("passes_gate"),
            law.under_pressure(free).alias("under_pressure"),
        )
    )


def trace_store_sizes(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Return the store size before and after each second in which the controller is active."""
    law = ControlLaw.of(settings)
    sizes = trace_sizes(get_controller_readings(records).filter(law.acts()), law)
    return sizes.select(
        "host", "sec", "prev_bytes", "next_bytes", size_changed().alias("changed")
    )


def compute_orders_with_host_limits(
    records: DataFrame, profiles: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Compute eviction orders using per-host total memory and quota.

    Quotas are rounded down to whole blocks. Limits fall back to ``settings`` when the host is
    missing from the inventory or its value is null or non-positive.
    """
    total = col("total_bytes")
    quota = col("quota_bytes")
    limits = {
        "total_bytes": positive_or(total, settings.total_bytes),
        "quota_bytes": floor_to(
            positive_or(quota, settings.quota_bytes), settings.block_bytes
        ),
    }
    enriched_readings = join_by_host(
        get_controller_readings(records), profiles.select("host", *limits)
    )
    law = replace(ControlLaw.of(settings), total_bytes=total, quota_bytes=quota)
    orders = issue_orders(
        enriched_readings.withColumns(limits), law, keys=("host", *limits)
    )
    return orders.select("host", "sec", "quota_bytes", "next_bytes", "evict_bytes")


def compare_with_store_mount(
    records: DataFrame, mount: str = STORE_MOUNT, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Return the orders that differ when input is filtered to memory and store-mount byte metrics."""
    variants = when(is_store_metric(mount), lit(["plain", "filtered"])).otherwise(
        lit(["plain"])
    )
    readings = (
        filter_timed_records(records.filter(supplies(*CONTROLLER_READINGS)))
        .withColumn("run", explode(variants))
        .groupBy("sec", "host", "run")
        .agg(*latest_readings(CONTROLLER_READINGS))
    )
    value_columns = ("next_bytes", "evict_bytes")
    pivot_exprs = [
        F.max(when(col("run") == variant, col(column))).alias(f"{variant}_{column}")
        for variant in ("plain", "filtered")
        for column in value_columns
    ]
    same_size, same_eviction = (
        equal_null(f"plain_{column}", f"filtered_{column}") for column in value_columns
    )
    orders = issue_orders(readings, ControlLaw.of(settings), keys=("host", "run"))
    return (
        orders.groupBy("host", "sec")
        .agg(*pivot_exprs)
        .filter(~(same_size & same_eviction))
    )


def window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per host and second with the latest memory and filesystem readings."""
    return aggregate_window_readings(read_records(spark, data_dir))


def control_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return utilisation, dead-band check, correction and step for seconds with complete readings."""
    return compute_control_steps(read_records(spark, data_dir))


def size_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's size for every second the controller is active, even if unchanged."""
    return trace_store_sizes(read_records(spark, data_dir))


def eviction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an eviction order for every change in a host's store size."""
    orders = orders_from_records(read_records(spark, data_dir))
    return orders.select(*ORDER_FIELDS, format_order().alias("message"))


def eviction_signals_host_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eviction orders for a heterogeneous fleet, using memory and quota from the inventory."""
    return compute_orders_with_host_limits(
        read_records(spark, data_dir), read_profiles(spark, data_dir)
    )


def mount_mixup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect orders caused by treating other mounts, inodes or percentages as store metrics."""
    return compare_with_store_mount(read_records(spark, data_dir))


# Equivalent DuckDB queries, used as reference implementations in the tests.

WINDOW_READINGS_SQL = f"""
SELECT host, sec, coalesce(r.free_bytes, -1) AS free_bytes,
    coalesce(135199723520 - r.free_bytes, 0) AS used_bytes,
    coalesce(cached_bytes, -1) AS cached_bytes, coalesce(df_free_bytes, 0) AS df_free_bytes,
    coalesce(df_used_bytes, -1) AS df_used_bytes
FROM ({RECORDED_SECONDS_SQL}) r
"""

CONTROL_STEPS_SQL = f"""
WITH records AS ({TIMED_RECORDS_SQL}), inputs AS ({STANDARD_INPUTS_SQL})
SELECT host, sec, free_bytes, df_used_bytes, ratio AS utilisation, delta AS delta_bytes,
    (-delta >> 29) + 1 AS step_blocks, passes_gate, under_pressure
FROM ({CORRECTIONS_SQL})
"""

SIZE_TRACE_SQL = (
    f"SELECT host, sec, prev_bytes, next_bytes, changed FROM ({RECORDED_SIZES_SQL})"
)

EVICTION_SIGNALS_SQL = f"""
SELECT host, sec, next_bytes, evict_bytes, host || chr(9) || evict_bytes AS message
FROM ({RECORDED_ORDERS_SQL})
"""

EVICTION_SIGNALS_HOST_LIMITS_SQL = f"""
WITH records AS ({TIMED_RECORDS_SQL}), inputs AS (
    SELECT s.* REPLACE (
        IF(total_bytes > 0, total_bytes, s.total) AS total,
        IF(quota_bytes > 0, quota_bytes // block * block, s.quota) AS quota,
        IF(quota_bytes > 0, quota_bytes // block * block, s.quota) AS start_bytes)
    FROM ({STANDARD_INPUTS_SQL}) s LEFT JOIN host_profiles p ON s.host = p.host
)
SELECT host, sec, quota AS quota_bytes, next_bytes, evict_bytes
FROM ({SEQUENTIAL_SIZES_SQL}) WHERE changed
"""

MOUNT_MIXUP_AUDIT_SQL = f"""
WITH plain AS ({RECORDED_ORDERS_SQL}), filtered AS (
    WITH records AS (
        SELECT * FROM ({TIMED_RECORDS_SQL})
        WHERE plugin = 'memory' AND metric_type = 'memory'
            OR plugin = 'df' AND metric_type = 'df_complex' AND plugin_instance = 'ramdisk'
    )
    SELECT * FROM ({STANDARD_SIZES_SQL}) WHERE changed
)
SELECT host, sec, p.next_bytes AS plain_next_bytes, p.evict_bytes AS plain_evict_bytes,
    f.next_bytes AS filtered_next_bytes, f.evict_bytes AS filtered_evict_bytes
FROM plain p FULL JOIN filtered f USING (host, sec)
WHERE p.next_bytes IS DISTINCT FROM f.next_bytes OR p.evict_bytes IS DISTINCT FROM f.evict_bytes
"""
