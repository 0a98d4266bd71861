"""Decode a captured metric topic, and quarantine and report invalid messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, length, size, when

from memtide.functions.arithmetic import int64
from memtide.functions.records import POSITION_COLUMNS
from memtide.functions.wire import PAYLOAD_TEXT_SQL
from memtide.operators.decode import (
    JUDGED_MESSAGES_SQL,
    decode,
    decode_every_value,
    is_valid,
    validate_messages,
)
from memtide.operators.ordered import CHUNK_OFFSETS, chunk_index
from memtide.session import checkpointed, estimate_task_count, new_work_folder
from memtide.sources.dataset import read_messages, read_table
from memtide.sources.outputs import Quarantine
from memtide.sources.schemas import ENVELOPE_FIELDS


def find_first_invalid(messages: DataFrame) -> DataFrame:
    """Count invalid messages per partition and find the offset where strict decoding would fail."""
    invalid_offset = when(~is_valid(), col("msg_offset"))
    first_invalid = col("first_invalid")
    chunks = (
        validate_messages(messages)
        .groupBy(
            "msg_partition",
            chunk_index(col("msg_offset"), CHUNK_OFFSETS).alias("chunk"),
        )
        .agg(
            collect_set("msg_offset").alias("offsets"),
            size(collect_set(invalid_offset)).alias("invalid"),
            F.min(invalid_offset).alias("first_invalid"),
        )
        .withColumn("messages", size("offsets"))
        .withColumn(
            "readable",
            size(
                F.filter(
                    "offsets",
                    lambda offset: first_invalid.isNull() | (offset < first_invalid),
                )
            ),
        )
    )
    first_invalid_chunk = F.min(when(first_invalid.isNotNull(), col("chunk"))).over(
        Window.partitionBy("msg_partition")
    )
    return (
        chunks.withColumn(
            "reached",
            when(col("chunk") > first_invalid_chunk, 0).otherwise(col("readable")),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("invalid").alias("invalid_messages"),
            F.min(first_invalid).alias("first_invalid_offset"),
            F.sum("reached").alias("readable_messages"),
        )
    )


def quarantine_invalid(messages: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Quarantine invalid messages and return all quarantined rows with sender, size and reason."""
    quarantine.add(checkpointed(validate_messages(messages).filter(~is_valid())))
    payload_bytes = int64(length("msg_value")).alias("payload_bytes")
    return quarantine.read(messages.sparkSession).select(
        *ENVELOPE_FIELDS, "msg_key", payload_bytes, "reason"
    )


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return distinct (partition, offset, payload) rows, scaling the task count to the data volume.

    Repartition first: deduplicating before the shuffle would make each task hold every payload it reads.
    """
    payloads = messages.select(*POSITION_COLUMNS, "msg_value")
    row_count, payload_bytes = payloads.agg(
        count("*"), F.sum(length("msg_value"))
    ).first()
    num_partitions = estimate_task_count(
        messages.sparkSession, row_count, payload_bytes or 0
    )
    return payloads.repartition(num_partitions, *POSITION_COLUMNS).distinct()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid message into a typed ten-field record, keeping duplicates."""
    return decode(read_messages(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each with its sender and rejection reason."""
    return quarantine_invalid(
        read_messages(spark, data_dir), Quarantine(new_work_folder(spark, "quarantine"))
    )


def strict_decode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset in each partition where an invalid message would stop the fail-fast monitor."""
    return find_first_invalid(read_messages(spark, data_dir))


def decode_batched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all readings in each distinct message; the monitor itself uses only the first."""
    messages = read_table(spark, data_dir, "metric_messages")
    return decode_every_value(deduplicate_payloads(messages))


# Equivalent DuckDB queries, used as reference implementations in the tests.

DECODE_MESSAGES_SQL = f"""
SELECT * EXCLUDE (msg_key, msg_value, valid) FROM ({JUDGED_MESSAGES_SQL}) WHERE valid
"""

# Omits the rejection reason because its wording is specific to the decoder.
INVALID_MESSAGES_SQL = f"""
SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_key,
    octet_length(msg_value) AS payload_bytes
FROM ({JUDGED_MESSAGES_SQL}) WHERE NOT valid
"""

STRICT_DECODE_CHECK_SQL = f"""
WITH messages AS (
    SELECT *, min(msg_offset) FILTER (NOT valid) OVER (PARTITION BY msg_partition) AS stop
    FROM (SELECT DISTINCT msg_partition, msg_offset, valid FROM ({JUDGED_MESSAGES_SQL}))
)
SELECT msg_partition, count(*) AS messages, count(*) FILTER (NOT valid) AS invalid_messages,
    min(stop) AS first_invalid_offset,
    count(*) FILTER (stop IS NULL OR msg_offset < stop) AS readable_messages
FROM messages GROUP BY msg_partition
"""

DECODE_BATCHED_MESSAGES_SQL = f"""
WITH texts AS (
    SELECT DISTINCT msg_partition, msg_offset, {PAYLOAD_TEXT_SQL} AS text
    FROM metric_messages
), documents AS (
    SELECT *, json_extract(CASE WHEN json_valid(text) THEN text END, '$[*]') AS elements FROM texts
), objects AS (
    SELECT msg_partition, msg_offset, generate_subscripts(elements, 1) - 1 AS object_index,
        unnest(elements) AS j
    FROM documents
), entries AS (
    SELECT *, unnest(range(json_array_length(j, '$.values')::INT)) AS i FROM objects
    WHERE json_type(j, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(j, '$.interval') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), readings AS (
    SELECT msg_partition, msg_offset, object_index::INT AS object_index, i::INT AS value_index,
        trunc(try_cast(j ->> '$.time' AS DOUBLE))::BIGINT * 1000 AS time_ms,
        j ->> '$.host' AS host, j ->> '$.plugin' AS plugin,
        j ->> '$.plugin_instance' AS plugin_instance, j ->> '$.type' AS metric_type,
        j ->> '$.type_instance' AS type_instance,
        j ->> format('$.dstypes[{{}}]', i) AS dstype, j ->> format('$.dsnames[{{}}]', i) AS dsname,
        try_cast(j ->> format('$.values[{{}}]', i) AS DOUBLE) AS reading
    FROM entries WHERE json_type(j, format('$.values[{{}}]', i)) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT * FROM readings WHERE COLUMNS(*) IS NOT NULL
"""
