"""Monitor the order and metric streams to check whether each store complied with its eviction order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
    window,
)

from memtide.functions.records import (
    POSITION_COLUMNS,
    is_store_metric,
    is_usable,
    supplies,
)
from memtide.functions.times import arrival_second
from memtide.operators.decode import VALID_ORDERS_SQL, validate_orders
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.operators.readings import STORE_SECONDS_SQL, TIMED_RECORDS_SQL
from memtide.plans.trial import TRIAL_TABLES_SQL
from memtide.session import new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import stream_table
from memtide.sources.topics import FolderTopic, Topic
from memtide.streaming.carry import start_routed_stream
from memtide.streaming.runner import StreamJob, StreamOptions
from memtide.streaming.seconds import (
    EVENT_TIME_SHIFT_S,
    aggregate_closed_seconds,
    repartition_by_host_chunk,
)

# Store readings count toward compliance for this many seconds after an order.
ORDER_TIMEOUT_S = 10

VERDICT_SCHEMA = (
    "msg_partition INT, msg_offset BIGINT, host STRING, order_sec BIGINT, evict_bytes BIGINT, "
    "first_bytes BIGINT, least_bytes BIGINT, verdict STRING"
)


def check_order_compliance(
    signals: DataFrame,
    records: DataFrame,
    settings: ControlSettings = STANDARD,
    timeout_s: int = ORDER_TIMEOUT_S,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> DataFrame:
    """Emit one verdict per distinct order with positive ``evict_bytes``, once its timeout expires.

    The verdict is ``met`` if store usage fell to the quota minus ``evict_bytes``. Otherwise it is
    ``shrinking`` if usage decreased, ``ignored`` if not, or ``unobserved`` without a valid reading.

    The streams are unioned because a join would pair all of a busy host's orders and readings in one
    task. They share a watermark and a sliding window, so either stream advances event time for both.
    """
    orders = validate_orders(signals).filter("evict_bytes > 0")
    order_records = orders.select(
        "host",
        (arrival_second() * 1000).alias("time_ms"),
        struct(*POSITION_COLUMNS, "evict_bytes").alias("order"),
    )
    seconds = aggregate_closed_seconds(
        records.unionByName(order_records, allowMissingColumns=True),
        ["df_used_bytes"],
        lateness_s,
        only=isnotnull("order") | (supplies("df_used_bytes") & is_store_metric()),
        aggregates=[collect_set("order").alias("orders")],
    )

    has_reading = is_usable("df_used_bytes")
    min_used = col("least_bytes")
    verdict = (
        when(min_used.isNull(), "unobserved")
        .when(
            min_used <= greatest(settings.quota_bytes - col("evict_bytes"), lit(0)),
            "met",
        )
        .when(min_used < col("first_bytes"), "shrinking")
        .otherwise("ignored")
    )
    return (
        repartition_by_host_chunk(seconds)
        .groupBy("host", window("window", f"{timeout_s + 1} seconds", "1 second"))
        .agg(
            F.min("sec").alias("order_sec"),
            min_by("orders", "sec").alias("orders"),
            min_by("df_used_bytes", when(has_reading, col("sec"))).alias("first_bytes"),
            F.min(when(has_reading, col("df_used_bytes"))).alias("least_bytes"),
        )
        .filter(col("order_sec") == unix_seconds("window.start") - EVENT_TIME_SHIFT_S)
        .select("*", inline("orders"))
        .select(
            *POSITION_COLUMNS,
            "host",
            "order_sec",
            "evict_bytes",
            "first_bytes",
            min_used,
            verdict.alias("verdict"),
        )
    )


def start_watchdog(
    verdicts: DataFrame, topic: Topic, options: StreamOptions
) -> StreamJob:
    """Publish the rows of ``check_order_compliance`` as tab-separated host, second, size and verdict."""
    message = concat_ws("\t", "host", "order_sec", "evict_bytes", "verdict")
    return start_routed_stream(
        options, verdicts.withColumn("message", message), {"message": topic.publish}
    )


def order_watchdog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both trial topics and return the compliance verdict for each order."""
    work_dir = new_work_folder(spark, "watchdog")
    signals, records = (
        stream_table(spark, data_dir, name)
        for name in ("trial_signals", "trial_records")
    )
    topic = FolderTopic(f"{work_dir}/verdicts")
    options = StreamOptions(f"{work_dir}/checkpoint", drain=True)
    start_watchdog(check_order_compliance(signals, records), topic, options).wait()
    return topic.published(spark, VERDICT_SCHEMA).drop("message", "batch_id")


# DuckDB reference query that the tests compare the Spark results against.

ORDER_WATCHDOG_STREAM_SQL = f"""
WITH {TRIAL_TABLES_SQL}, orders AS (
    SELECT *, floor(epoch(msg_time))::BIGINT AS order_sec FROM ({VALID_ORDERS_SQL}) WHERE evict_bytes > 0
), clock AS (
    SELECT order_sec AS sec FROM orders UNION ALL SELECT sec FROM ({TIMED_RECORDS_SQL}) WHERE host IS NOT NULL
), observed AS (
    SELECT msg_partition, msg_offset, o.host, order_sec, evict_bytes,
        arg_min(df_used_bytes, sec) AS first_bytes, min(df_used_bytes) AS least_bytes
    FROM orders o LEFT JOIN (SELECT * FROM ({STORE_SECONDS_SQL}) WHERE df_used_bytes != -1) s
        ON s.host = o.host AND sec BETWEEN order_sec AND order_sec + 10
    WHERE order_sec + 12 <= (SELECT max(sec) FROM clock)
    GROUP BY ALL
)
SELECT *, CASE WHEN least_bytes IS NULL THEN 'unobserved'
               WHEN least_bytes <= greatest(0, 64424509440 - evict_bytes) THEN 'met'
               WHEN least_bytes < first_bytes THEN 'shrinking' ELSE 'ignored' END AS verdict
FROM observed
"""
