"""Audits of captured topics: message loss, duplicates, reordering and high-volume senders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from memtide.functions.records import POSITION_COLUMNS
from memtide.functions.times import HOUR, arrival_second, period_start
from memtide.functions.wire import decode_utf8, parse_probe_number
from memtide.operators.decode import VALID_ORDERS_SQL, is_valid, validate_orders
from memtide.operators.ordered import (
    CHUNK_OFFSETS,
    Measure,
    chunk_index,
    with_preceding,
)
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_table


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, duplicate rows and resent payloads per partition."""
    offset = col("msg_offset")
    is_blank = zeroifnull(length("msg_value")) == 0
    next_offsets = F.slice("offsets", 2, size("offsets"))
    gap_sizes = zip_with(
        "offsets", next_offsets, lambda current, following: following - current - 1
    )
    chunk_stats = (
        messages.groupBy("msg_partition", chunk_index(offset, CHUNK_OFFSETS))
        .agg(
            count("*").alias("captured"),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
            sort_array(collect_set(offset)).alias("offsets"),
            size(collect_set(when(is_blank, offset))).alias("blank"),
        )
        .withColumn("holes", F.filter(gap_sizes, lambda gap: gap > 0))
        .withColumn("messages", size("offsets"))
        .withColumns({"gaps": size("holes"), "longest": array_max("holes")})
    )
    prev_chunk_end = lag("highest").over(
        Window.partitionBy("msg_partition").orderBy("lowest")
    )
    partition_stats = (
        chunk_stats.withColumn("gap_before", col("lowest") - prev_chunk_end - 1)
        .groupBy("msg_partition")
        .agg(
            F.sum("captured").alias("captured_rows"),
            F.sum("messages").alias("messages"),
            F.min("lowest").alias("first_offset"),
            F.max("highest").alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap_before") > 0)).alias("gaps"),
            (F.max("highest") - F.min("lowest") - F.sum("messages") + 1).alias(
                "missing_offsets"
            ),
            F.max(greatest("longest", "gap_before", lit(0))).alias("longest_gap"),
            F.sum("blank").alias("blank"),
        )
    )
    digest_count = count_distinct(unhex(sha2("msg_value", 256)))
    payload_counts = (
        messages.filter(~is_blank)
        .groupBy("msg_partition")
        .agg(digest_count.alias("payloads"))
    )
    return (
        partition_stats.join(payload_counts, "msg_partition", "left")
        .withColumn(
            "resent_messages", col("messages") - col("blank") - zeroifnull("payloads")
        )
        .drop("blank", "payloads")
    )


def audit_probes(messages: DataFrame, chunk_size: int = CHUNK_OFFSETS) -> DataFrame:
    """Count lost, duplicate and out-of-order probes per partition and producer run (numbered from 0)."""
    offset = col("msg_offset")
    number = col("number")
    probes = (
        messages.select(
            *POSITION_COLUMNS, parse_probe_number(decode_utf8()).alias("number")
        )
        .dropna()
        .distinct()
    )

    zero_offset = when(number == 0, offset)
    probe_measures = {
        "previous": Measure.max(struct(offset, number)),
        "earlier_zero": Measure.max(zero_offset),
    }
    is_run_start = isnull("previous") | ((number == 0) & (col("previous.number") != 0))
    marked = with_preceding(
        probes, ["msg_partition"], offset, probe_measures, chunk_size
    ).select(
        *probes.columns,
        when(is_run_start, offset).alias("opens"),
        # The struct sorts by the latest zero's offset first, so its running max needs no reset between runs.
        struct(coalesce(zero_offset, "earlier_zero").alias("zero"), number).alias(
            "progress"
        ),
    )

    run_measures = {
        "opened": Measure.max(col("opens")),
        "reached": Measure.max(col("progress")),
    }
    return (
        with_preceding(marked, ["msg_partition"], offset, run_measures, chunk_size)
        .groupBy("msg_partition", coalesce("opens", "opened").alias("first_offset"))
        .agg(
            count("*").alias("messages"),
            F.max(number).alias("max_number"),
            (F.max(number) + 1 - count_distinct(number)).alias("lost"),
            (count("*") - count_distinct(number)).alias("repeats"),
            count_if(col("progress") < col("reached")).alias("out_of_order"),
        )
    )


def audit_orders(
    messages: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Count published orders per host and UTC hour, breaking out zero, negative and over-quota sizes."""
    evict_bytes = col("evict_bytes")
    return (
        validate_orders(messages)
        .filter(is_valid())
        .select(
            *POSITION_COLUMNS,
            "host",
            evict_bytes,
            arrival_second().alias("arrival_sec"),
        )
        .distinct()
        .groupBy("host", period_start("arrival_sec", HOUR).alias("hour_sec"))
        .agg(
            count("*").alias("signals"),
            count_if(evict_bytes == 0).alias("zero_signals"),
            count_if(evict_bytes < 0).alias("negative_signals"),
            count_if(evict_bytes > settings.quota_bytes).alias("over_quota_signals"),
            F.max(evict_bytes).alias("max_evict_bytes"),
        )
    )


def find_heavy_senders(messages: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` of all keyed rows.

    Exact counts are cheap because only the key column is read and it is pre-aggregated before the shuffle.
    """
    key_counts = (
        messages.filter(isnotnull("msg_key"))
        .groupBy("msg_key")
        .agg(count("*").alias("est_rows"))
    )
    with_total = key_counts.withColumn(
        "total_rows", key_counts.agg(F.sum("est_rows")).scalar()
    )
    return with_total.filter(100 * col("est_rows") >= min_percent * col("total_rows"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the metric topic for offset gaps, duplicate rows and resent payloads."""
    return audit_offsets(read_table(spark, data_dir, "metric_messages"))


def probe_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the numbered probe messages for loss, duplicates and reordering."""
    return audit_probes(read_table(spark, data_dir, "probe_messages"))


def signal_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the published eviction orders per host and hour."""
    return audit_orders(read_table(spark, data_dir, "signal_messages"))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume senders on the metric topic, such as many machines sharing one hostname."""
    return find_heavy_senders(read_table(spark, data_dir, "metric_messages"))


# Equivalent DuckDB queries, used as reference implementations in the tests.

TOPIC_OFFSET_AUDIT_SQL = """
WITH offsets AS (
    SELECT msg_partition, msg_offset, nullif(msg_value, ''::BLOB) AS payload, count(*) AS copies,
        coalesce(
            msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1, 0
        ) AS gap
    FROM metric_messages GROUP BY msg_partition, msg_offset, msg_value
)
SELECT msg_partition, sum(copies)::BIGINT AS captured_rows, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
    count(payload) - count(DISTINCT payload) AS resent_messages
FROM offsets GROUP BY msg_partition
"""

PROBE_DELIVERY_AUDIT_SQL = """
WITH probes AS (
    SELECT DISTINCT msg_partition, msg_offset, decode(msg_value)[11:]::BIGINT AS number
    FROM probe_messages WHERE regexp_full_match(decode(msg_value, 'replace'), 'Element - [0-9]{1,18}')
), marked AS (
    SELECT *, lag(number) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS before FROM probes
), runs AS (
    SELECT *, max(msg_offset) FILTER (before IS NULL OR number = 0 AND before != 0)
        OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS first_offset
    FROM marked
), ranked AS (
    SELECT *, max(number) OVER (PARTITION BY msg_partition, first_offset ORDER BY msg_offset) AS peak
    FROM runs
)
SELECT msg_partition, first_offset, count(*) AS messages, max(number) AS max_number,
    max(number) + 1 - count(DISTINCT number) AS lost, count(*) - count(DISTINCT number) AS repeats,
    count(*) FILTER (number < peak) AS out_of_order
FROM ranked GROUP BY ALL
"""

SIGNAL_LOG_AUDIT_SQL = f"""
SELECT host, floor(epoch(msg_time) / 3600)::BIGINT * 3600 AS hour_sec, count(*) AS signals,
    count(*) FILTER (evict_bytes = 0) AS zero_signals,
    count(*) FILTER (evict_bytes < 0) AS negative_signals,
    count(*) FILTER (evict_bytes > 64424509440) AS over_quota_signals,
    max(evict_bytes) AS max_evict_bytes
FROM ({VALID_ORDERS_SQL}) GROUP BY 1, 2
"""

HEAVY_SENDERS_SQL = """
SELECT msg_key, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM metric_messages WHERE msg_key IS NOT NULL GROUP BY msg_key QUALIFY 50 * est_rows >= total_rows
"""
