"""Evaluate a closed-loop trial from its two topics: order delivery and the benefit over a fixed-size store."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from memtide.functions.arithmetic import clamp, floor_div
from memtide.functions.records import ARRIVAL_COLUMNS, is_store_metric, is_complete
from memtide.functions.times import arrival_second
from memtide.operators.decode import VALID_ORDERS_SQL, is_valid, validate_orders
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.operators.ordered import (
    CHUNK_OFFSETS,
    Measure,
    repartition_by_chunk,
    with_preceding,
)
from memtide.operators.readings import STORE_SECONDS_SQL, get_controller_readings
from memtide.plans.corrections import (
    EVICTION_SIGNALS_ON_TIME_SQL,
    compute_on_time_orders,
)
from memtide.session import checkpointed
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_table

# Minimum delay from the start of an order's second to its publication, since that window must close first.
_MIN_DELAY_S = ALLOWED_LATENESS_S + 1

_ORDER_COLUMNS = ("host", "sec", "evict_bytes")

# The order fields included in a published message.
_PAYLOAD_COLUMNS = ("host", "evict_bytes")


def audit_deliveries(
    orders: DataFrame, signals: DataFrame, max_delay_s: int = 60
) -> DataFrame:
    """Report whether each of ``orders`` was lost, duplicated or reordered in the ``signals`` topic.

    Messages do not include their order's second, so each is matched to the latest order with the same
    payload within the allowed delay. Unmatched messages are reported as ``unexpected`` orders.
    """
    sec = col("sec")
    deliveries = col("deliveries")
    expected = orders.select(
        *_ORDER_COLUMNS, sec.alias("order_sec"), lit(0).alias("deliveries")
    )
    events = checkpointed(
        _count_messages(signals).unionByName(expected, allowMissingColumns=True)
    )
    matched = checkpointed(
        _match_messages_to_orders(
            events.dropna(subset=_PAYLOAD_COLUMNS), max_delay_s - _MIN_DELAY_S
        )
    )

    # Sorting latest first lets one shuffle and one sort both merge partial aggregates and find later orders.
    is_expected = isnotnull("order_sec")
    age = col("age")
    partials = matched.filter(is_expected).withColumn("age", -sec)
    merged = (
        repartition_by_chunk(partials, ["host"], age)
        .groupBy("host", "_chunk", age, "evict_bytes")
        .agg(*_delivery_aggregates())
    )
    measures = {"first_successor": Measure.min(col("arrival"))}
    with_successors = with_preceding(merged, ["host"], age, measures, outline=partials)
    with_successors = with_successors.withColumns({"sec": -age, "order_sec": -age})
    status = (
        when(~is_expected, "unexpected")
        .when(deliveries == 0, "lost")
        .when(deliveries > 1, "doubled")
    )
    return with_successors.unionByName(
        matched.filter(~is_expected), allowMissingColumns=True
    ).select(
        *_ORDER_COLUMNS,
        status.otherwise("delivered").alias("status"),
        deliveries,
        (unix_seconds("arrival.msg_time") - col("sec")).alias("delay_s"),
        coalesce(col("first_successor") < col("arrival"), lit(False)).alias(
            "reordered"
        ),
    )


def compare_with_fixed_stores(
    records: DataFrame, percent: int = 99, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Compare each host's controlled store with the largest fixed size that fits ``percent`` of the time.

    Each second is bucketed by the maximum block count that fits and the minimum that causes memory
    pressure. This reduces a host's full history to a histogram of a few hundred rows.
    """
    block_bytes = settings.block_bytes
    max_blocks = settings.quota_bytes // settings.block_bytes
    available_bytes = col("free_bytes").cast("decimal(20)") + col("df_used_bytes")
    capacity_blocks = clamp(
        floor_div(available_bytes - settings.target_free_bytes, block_bytes),
        0,
        max_blocks,
    )
    pressure_blocks = clamp(
        -floor_div(settings.pressure_bytes - available_bytes, block_bytes),
        0,
        max_blocks + 1,
    )
    histogram = (
        get_controller_readings(records.filter(is_store_metric()))
        .filter(is_complete())
        .groupBy(
            "host", capacity_blocks.alias("fitting"), pressure_blocks.alias("pressing")
        )
        .agg(
            count("*").alias("seconds"),
            F.sum(col("df_used_bytes").cast("decimal(20)")).alias("stored"),
            count_if(col("free_bytes") <= settings.pressure_bytes).alias("pressed"),
        )
    )
    host_window = Window.partitionBy("host")
    seconds = F.sum("seconds")
    meets_percent = 100 * seconds.over(
        host_window.orderBy(desc("fitting"))
    ) >= percent * seconds.over(host_window)
    return (
        histogram.withColumn("candidate", when(meets_percent, col("fitting")))
        .withColumn("fixed", F.max("candidate").over(host_window))
        .groupBy("host")
        .agg(
            seconds.alias("complete_seconds"),
            (F.max("fixed") * block_bytes).alias("fixed_bytes"),
            (F.sum("stored").cast("double") / seconds).alias("mean_stored_bytes"),
            F.sum("pressed").alias("pressure_seconds"),
            F.sum(expr("IF(fixed >= pressing, seconds, 0)")).alias(
                "fixed_pressure_seconds"
            ),
        )
    )


def signal_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders published in the trial with those expected from its metrics."""
    orders = compute_on_time_orders(read_table(spark, data_dir, "trial_records"))
    return audit_deliveries(orders, read_table(spark, data_dir, "trial_signals"))


def fixed_store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the controller's benefit over a fixed-size store for each host in the trial."""
    return compare_with_fixed_stores(read_table(spark, data_dir, "trial_records"))


def _count_messages(signals: DataFrame) -> DataFrame:
    """Compute ``deliveries`` and the first ``arrival`` per payload and latest possible order ``sec``.

    Aggregating per offset chunk co-locates duplicates while keeping a hot key spread across tasks.
    """
    valid = (
        validate_orders(signals)
        .filter(is_valid())
        .select(*_PAYLOAD_COLUMNS, *ARRIVAL_COLUMNS)
    )
    return (
        repartition_by_chunk(valid, ["msg_partition"], col("msg_offset"), CHUNK_OFFSETS)
        .withColumns(
            {
                "sec": arrival_second() - _MIN_DELAY_S,
                "arrival": struct(*ARRIVAL_COLUMNS),
            }
        )
        .groupBy("msg_partition", "_chunk", *_ORDER_COLUMNS)
        .agg(
            count_distinct("arrival").alias("deliveries"),
            F.min("arrival").alias("arrival"),
        )
        .drop("msg_partition", "_chunk")
    )


def _match_messages_to_orders(events: DataFrame, lookback_s: int) -> DataFrame:
    """Assign message counts to the latest order with the same payload within ``lookback_s``, if any.

    An order whose messages span several time chunks yields one partial aggregate per chunk.
    """
    sec = col("sec")
    keys = [*_PAYLOAD_COLUMNS, "_chunk", "sec"]
    aggregates = [F.max("order_sec").alias("order_sec"), *_delivery_aggregates()]
    per_second = (
        repartition_by_chunk(events, _PAYLOAD_COLUMNS, sec)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    measures = {"earlier_sec": Measure.max(col("order_sec"))}
    matched_sec = when(sec - col("earlier_sec") <= lookback_s, col("earlier_sec"))
    return (
        with_preceding(
            per_second,
            _PAYLOAD_COLUMNS,
            sec,
            measures,
            outline=events,
            reach=lookback_s,
        )
        .withColumn("order_sec", coalesce("order_sec", matched_sec))
        .withColumn("sec", coalesce("order_sec", sec))
        .groupBy(*keys)
        .agg(*aggregates)
        .drop("_chunk")
    )


def _delivery_aggregates() -> list[Column]:
    return [F.sum("deliveries").alias("deliveries"), F.min("arrival").alias("arrival")]


# Equivalent DuckDB queries, used as reference implementations in the tests.

TRIAL_TABLES_SQL = (
    "metric_records AS (FROM trial_records), signal_messages AS (FROM trial_signals)"
)

SIGNAL_DELIVERY_AUDIT_SQL = f"""
WITH {TRIAL_TABLES_SQL}, expected AS ({EVICTION_SIGNALS_ON_TIME_SQL}), messages AS (
    SELECT *, floor(epoch(msg_time))::BIGINT AS t, (msg_time, msg_partition, msg_offset) AS arrival
    FROM ({VALID_ORDERS_SQL})
), assigned AS (
    SELECT *, coalesce((
        SELECT max(sec) FROM expected e
        WHERE e.host = m.host AND e.evict_bytes = m.evict_bytes AND sec BETWEEN t - 60 AND t - 2
    ), t - 2) AS sec
    FROM messages m
), arrived AS (
    SELECT host, sec, evict_bytes, count(*) AS n, min(t) - sec AS delay_s, min(arrival) AS arrival
    FROM assigned GROUP BY host, sec, evict_bytes
), orders AS (
    SELECT *, next_bytes IS NOT NULL AS is_expected
    FROM expected FULL JOIN arrived USING (host, sec, evict_bytes)
)
SELECT host, sec, evict_bytes,
    CASE WHEN NOT is_expected THEN 'unexpected' WHEN n IS NULL THEN 'lost' WHEN n = 1 THEN 'delivered'
         ELSE 'doubled' END AS status,
    coalesce(n, 0) AS deliveries, delay_s,
    is_expected AND EXISTS (
        FROM orders l WHERE l.is_expected AND l.host = o.host AND l.sec > o.sec AND l.arrival < o.arrival
    ) AS reordered
FROM orders o
"""

FIXED_STORE_COMPARISON_SQL = f"""
WITH {TRIAL_TABLES_SQL}, seconds AS (
    SELECT *, free_bytes + df_used_bytes AS spare FROM ({STORE_SECONDS_SQL})
    WHERE free_bytes != -1 AND df_used_bytes != -1
), fitting AS (
    SELECT host, size FROM seconds, range(0, 64424509441, 536870912) sizes(size)
    GROUP BY ALL HAVING size = 0 OR 100 * count_if(size <= spare - 6759987712) >= 99 * count(*)
), fixed AS (
    SELECT host, max(size) AS fixed_bytes FROM fitting GROUP BY host
)
SELECT host, count(*) AS complete_seconds, fixed_bytes, avg(df_used_bytes) AS mean_stored_bytes,
    count_if(free_bytes <= 5686245888)::BIGINT AS pressure_seconds,
    count_if(spare - fixed_bytes <= 5686245888)::BIGINT AS fixed_pressure_seconds
FROM seconds JOIN fixed USING (host) GROUP BY host, fixed_bytes
"""
