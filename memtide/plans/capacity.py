"""In-memory store capacity per host and rack, and how the controller changes it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_add,
    when,
)

from memtide.functions.control_law import ControlLaw
from memtide.functions.records import STORE_MOUNT, is_store_metric, is_usable, supplies
from memtide.functions.times import HOUR, MINUTE, period_start
from memtide.operators.controller import (
    RECORDED_ORDERS_SQL,
    orders_from_records,
    size_shrank,
    trace_sizes,
)
from memtide.operators.lookup import with_rack
from memtide.operators.ordered import with_next_second
from memtide.operators.readings import (
    LAST_READINGS_SQL,
    RECORDED_SECONDS_SQL,
    TIMED_RECORDS_SQL,
    per_second,
    filter_timed_records,
)
from memtide.session import new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_profiles, read_records
from memtide.sources.outputs import by_day, get_affected_days
from memtide.sources.tables import Table

_HISTORY_SCHEMA = "host STRING, valid_from_sec BIGINT, valid_to_sec BIGINT, size_bytes BIGINT, valid_from_date DATE"


def build_size_history(
    records: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Build a contiguous SCD Type 2 history of each host's store size, starting at its first record."""
    orders = orders_from_records(records, settings).select("host", "sec", "next_bytes")
    first_seen = (
        filter_timed_records(records).groupBy("host").agg(F.min("sec").alias("sec"))
    )
    changes = (
        orders.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("host", "sec")
        .agg(
            coalesce(F.max("next_bytes"), lit(settings.quota_bytes)).alias("size_bytes")
        )
    )
    return with_next_second(changes, ["host"]).select(
        "host",
        col("sec").alias("valid_from_sec"),
        col("next_sec").alias("valid_to_sec"),
        "size_bytes",
    )


def write_size_history(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the intervals starting on dates covered by ``records`` and return the table."""
    table = Table(
        path, _HISTORY_SCHEMA, ("host", "valid_from_sec"), ["valid_from_date"]
    )
    intervals = by_day(build_size_history(records), "valid_from_date", "valid_from_sec")
    table.replace(intervals, get_affected_days(table, filter_timed_records(records)))
    return table.read(records.sparkSession).drop("valid_from_date")


def rank_shrinking_hosts(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top hosts per hour by total store size reduction, breaking ties by ascending name.

    Each task keeps only its local ``top_n`` before the shuffle, so no task ranks the whole fleet.
    """
    rank_window = Window.partitionBy("hour_sec").orderBy(desc("cut_bytes"), "host")
    return (
        orders.filter(size_shrank())
        .groupBy(period_start("sec", HOUR).alias("hour_sec"), "host")
        .agg(
            F.sum(col("prev_bytes") - col("next_bytes")).alias("cut_bytes"),
            count("*").alias("cuts"),
            F.max("evict_bytes").alias("peak_evict_bytes"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("hour_sec", "place", "host", "cut_bytes", "cuts", "peak_evict_bytes")
    )


def sum_rack_capacity(
    records: DataFrame, profiles: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Sum the end-of-minute store sizes of active hosts per rack and minute."""
    minute_sizes = (
        trace_sizes(per_second(records), ControlLaw.of(settings))
        .groupBy("host", period_start("sec", MINUTE).alias("minute_sec"))
        .agg(max_by("next_bytes", "sec").alias("size"))
    )
    return (
        with_rack(minute_sizes, profiles, "minute_sec")
        .groupBy("rack", "minute_sec")
        .agg(
            count("*").alias("hosts"),
            F.sum("size").alias("size_bytes"),
            count_if(col("size") < settings.quota_bytes).alias("shrunk_hosts"),
            count_if(col("size") == 0).alias("empty_hosts"),
        )
    )


def check_store_quotas(
    records: DataFrame,
    profiles: DataFrame,
    mount: str = STORE_MOUNT,
    settings: ControlSettings = STANDARD,
) -> DataFrame:
    """Compare each store's capacity (the mode of free + used) with the inventory and default quotas."""
    capacity_columns = ("df_free_bytes", "df_used_bytes")
    capacity_counts = (
        per_second(
            records.filter(supplies(*capacity_columns) & is_store_metric(mount)),
            capacity_columns,
        )
        .filter(is_usable("df_free_bytes") & is_usable("df_used_bytes"))
        .groupBy("host", try_add(*capacity_columns).alias("capacity"))
        .agg(count("*").alias("seconds"))
    )
    host_capacities = capacity_counts.groupBy("host").agg(
        F.sum("seconds").alias("seconds_seen"),
        min_by("capacity", struct(-col("seconds"), "capacity")).alias("observed_bytes"),
        F.max("seconds").alias("agreeing_seconds"),
    )
    quota = col("quota_bytes")
    observed = col("observed_bytes")
    status = (
        when(quota.isNull(), "unknown")
        .when(quota == observed, "match")
        .otherwise("mismatch")
    )
    return host_capacities.join(
        profiles.select("host", "quota_bytes"), "host", "left"
    ).withColumns({"verdict": status, "fits_default": observed == settings.quota_bytes})


def size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table for point-in-time lookups of each host's store size."""
    return write_size_history(
        read_records(spark, data_dir), new_work_folder(spark, "size-history")
    )


def top_shrinking_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hosts with the largest total store size reduction in each hour."""
    return rank_shrinking_hosts(orders_from_records(read_records(spark, data_dir)))


def rack_store_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-memory store capacity allocated by the controller per rack and minute."""
    return sum_rack_capacity(
        read_records(spark, data_dir), read_profiles(spark, data_dir)
    )


def store_quota_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each store's observed capacity against the inventory and the controller's fixed quota."""
    return check_store_quotas(
        read_records(spark, data_dir), read_profiles(spark, data_dir)
    )


# Equivalent DuckDB queries, used as reference implementations in the tests.

SIZE_HISTORY_SQL = f"""
WITH orders AS (SELECT host, sec, next_bytes FROM ({RECORDED_ORDERS_SQL})),
beginnings AS (SELECT host, min(sec) AS sec FROM ({RECORDED_SECONDS_SQL}) GROUP BY host)
SELECT host, sec AS valid_from_sec, lead(sec) OVER (PARTITION BY host ORDER BY sec) AS valid_to_sec,
    coalesce(next_bytes, 64424509440) AS size_bytes
FROM orders FULL JOIN beginnings USING (host, sec)
"""

TOP_SHRINKING_HOSTS_SQL = f"""
WITH cuts AS (
    SELECT floor(sec / 3600)::BIGINT * 3600 AS hour_sec, host,
        sum(prev_bytes - next_bytes)::BIGINT AS cut_bytes, count(*) AS cuts,
        max(evict_bytes) AS peak_evict_bytes
    FROM ({RECORDED_ORDERS_SQL}) WHERE next_bytes < prev_bytes GROUP BY ALL
)
SELECT hour_sec,
    (row_number() OVER (PARTITION BY hour_sec ORDER BY cut_bytes DESC, host))::INT AS place,
    host, cut_bytes, cuts, peak_evict_bytes
FROM cuts QUALIFY place <= 10
"""

RACK_STORE_CAPACITY_SQL = f"""
WITH minutes AS (
    SELECT DISTINCT host, floor(sec / 60)::BIGINT * 60 AS minute_sec FROM ({RECORDED_SECONDS_SQL})
), sized AS (
    SELECT m.host, minute_sec, coalesce(next_bytes, 64424509440) AS size
    FROM minutes m ASOF LEFT JOIN ({RECORDED_ORDERS_SQL}) o
        ON m.host = o.host AND m.minute_sec + 59 >= o.sec
)
SELECT coalesce(p.rack, 'unknown') AS rack, minute_sec, count(*) AS hosts,
    sum(size)::BIGINT AS size_bytes, count(*) FILTER (size < 64424509440) AS shrunk_hosts,
    count(*) FILTER (size = 0) AS empty_hosts
FROM sized LEFT JOIN host_profiles p USING (host) GROUP BY 1, 2
"""

STORE_QUOTA_CHECK_SQL = f"""
WITH records AS (
    SELECT * FROM ({TIMED_RECORDS_SQL})
    WHERE plugin_instance = 'ramdisk' AND metric_type = 'df_complex'
), capacities AS (
    SELECT host, df_free_bytes + df_used_bytes AS capacity, count(*) AS seconds
    FROM ({LAST_READINGS_SQL}) WHERE df_free_bytes != -1 AND df_used_bytes != -1 GROUP BY ALL
)
SELECT host, (sum(seconds) OVER (PARTITION BY host))::BIGINT AS seconds_seen,
    capacity AS observed_bytes, seconds AS agreeing_seconds, quota_bytes,
    CASE WHEN quota_bytes IS NULL THEN 'unknown' WHEN quota_bytes = capacity THEN 'match'
         ELSE 'mismatch' END AS verdict,
    capacity = 64424509440 AS fits_default
FROM capacities LEFT JOIN host_profiles USING (host)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY seconds DESC, capacity) = 1
"""
