"""Publish numbered probe messages at a fixed rate to test the delivery path for eviction orders."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from memtide.functions.wire import parse_probe_number, format_probe
from memtide.session import new_work_folder
from memtide.sources.dataset import read_table
from memtide.sources.topics import FolderTopic, Topic
from memtide.streaming.runner import StreamJob, StreamOptions

PAUSE_MS = 500

# Minimum trigger interval. Messages scheduled more often than this share a micro-batch.
_MIN_INTERVAL_MS = 500
_UNTHROTTLED_BATCH_SIZE = 1_000_000
_POLL_S = 0.05


def start_probe(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    count: int | None = None,
    pause_ms: int = PAUSE_MS,
) -> StreamJob:
    """Start publishing ``count`` probes numbered from 0, or an unbounded sequence if ``count`` is ``None``.

    A ``pause_ms`` of 0 disables throttling and, if ``count`` is set, sends all probes in one micro-batch.
    Restarting with the same checkpoint, count and pause resumes the sequence. Changing the count or
    pause starts a new run at 0, since the micro-batch boundaries would no longer match.
    """
    batch_size = _messages_per_batch(count, pause_ms)
    reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", batch_size
    )
    if pause_ms:
        reader = reader.option("numPartitions", 1)
    sequence_df = (
        reader.load() if count is None else reader.load().filter(col("value") < count)
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < _count_batches(count, pause_ms):
            topic.publish(batch_df, batch_id)

    run_checkpoint = (
        f"{checkpoint}/{'endless' if count is None else count}-every-{pause_ms}ms"
    )
    options = StreamOptions(
        run_checkpoint, batch_size * pause_ms, drain=count is not None and not pause_ms
    )
    return options.start(
        sequence_df.select(format_probe(col("value")).alias("message")), publish_batch
    )


def run_probe(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    count: int | None = None,
    pause_ms: int = PAUSE_MS,
) -> None:
    """Publish ``count`` messages and return. Without a count, run until cancelled."""
    with start_probe(spark, topic, checkpoint, count, pause_ms) as job:
        while not job.query.awaitTermination(_POLL_S):
            progress = job.query.lastProgress
            if progress is not None and progress.batchId + 1 >= _count_batches(
                count, pause_ms
            ):
                return


def probe_generator_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one probe per row of ``probe_messages`` without throttling, and read them back."""
    work_dir = new_work_folder(spark, "probe")
    topic = FolderTopic(f"{work_dir}/probes")
    count = read_table(spark, data_dir, "probe_messages").count()
    run_probe(spark, topic, f"{work_dir}/checkpoint", count, pause_ms=0)
    probes_df = topic.published(spark).select(
        parse_probe_number(col("message")).alias("seq"), "message"
    )
    return probes_df.withColumn("due_ms", col("seq") * PAUSE_MS)


def _messages_per_batch(count: int | None, pause_ms: int) -> int:
    if pause_ms < 0 or (count or 0) < 0:
        raise ValueError("the pause and the count must not be negative")
    return (
        math.ceil(_MIN_INTERVAL_MS / pause_ms)
        if pause_ms
        else count or _UNTHROTTLED_BATCH_SIZE
    )


def _count_batches(count: int | None, pause_ms: int) -> float:
    return (
        math.inf
        if count is None
        else math.ceil(count / _messages_per_batch(count, pause_ms))
    )


# DuckDB reference SQL, used by the tests to verify the Spark results.

PROBE_GENERATOR_STREAM_SQL = """
SELECT row_number() OVER () - 1 AS seq, 'Element - ' || seq AS message, 500 * seq AS due_ms
FROM probe_messages
"""
