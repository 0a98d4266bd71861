"""Topics backed by Kafka or by a directory of Parquet files with the same columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from memtide.functions.wire import decode_utf8
from memtide.session import get_shuffle_partitions
from memtide.sources.dataset import get_max_bytes_per_trigger
from memtide.sources.schemas import MESSAGE_SCHEMA
from memtide.sources.tables import read_if_present, write_partitions

CONNECTOR = "kafka"

# Options handled by Spark's Kafka connector. All others are passed to the Kafka client.
_CONNECTOR_OPTIONS = {
    "startingoffsets",
    "startingoffsetsbytimestamp",
    "startingoffsetsbytimestampstrategy",
    "startingtimestamp",
    "endingoffsets",
    "endingoffsetsbytimestamp",
    "endingtimestamp",
    "failondataloss",
    "fetchoffset.numretries",
    "fetchoffset.retryintervalms",
    "groupidprefix",
    "includeheaders",
    "kafkaconsumer.polltimeoutms",
    "minpartitions",
    "minoffsetspertrigger",
    "maxoffsetspertrigger",
    "maxrecordsperpartition",
    "maxtriggerdelay",
}

# Spark rejects this consumer property and uses its own startingOffsets option instead.
_OFFSET_RESET_PROPERTY = "kafka.auto.offset.reset"

_BATCH_MESSAGES_PER_TASK = 1_000_000

# Group published micro-batches into subdirectories so that no single directory keeps growing every second.
_BATCHES_PER_GROUP = 10_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on the cluster given by ``bootstrap.servers`` in ``options``."""

    name: str
    options: Mapping[str, str] = field(repr=False)

    def spark_options(self) -> dict[str, str]:
        """Return the options for Spark, with client properties prefixed by ``kafka.``."""
        return {
            key: value
            for key, value in self._prefixed().items()
            if key != _OFFSET_RESET_PROPERTY
        }

    def stream_options(self, max_offsets: int | None = None) -> dict[str, str]:
        """Return the streaming read options. User-supplied connector options take precedence."""
        derived = {
            "startingOffsets": self._prefixed().get(_OFFSET_RESET_PROPERTY),
            "maxOffsetsPerTrigger": max_offsets,
        }
        user_keys = {key.lower() for key in self.options}
        defaults = {
            key: str(value)
            for key, value in derived.items()
            if value and key.lower() not in user_keys
        }
        return {**defaults, **self.spark_options()}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        reader = spark.read.format(CONNECTOR).options(
            subscribe=self.name, **self.spark_options()
        )
        return from_kafka_rows(reader.load())

    def read_stream(self, spark: SparkSession, in_portions: bool = False) -> DataFrame:
        """Read the topic as a stream. ``in_portions`` limits the offsets read per trigger."""
        max_offsets = (
            _BATCH_MESSAGES_PER_TASK * get_shuffle_partitions(spark)
            if in_portions
            else None
        )
        reader = spark.readStream.format(CONNECTOR).option("subscribe", self.name)
        return from_kafka_rows(
            reader.options(**self.stream_options(max_offsets)).load()
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Send each ``message`` of a micro-batch as UTF-8 text without a key, at least once."""
        writer = to_kafka_rows(batch_df).write.format(CONNECTOR).mode("append")
        writer.options(topic=self.name, **self.spark_options()).save()

    def _prefixed(self) -> dict[str, str]:
        return {
            (
                key
                if key.lower() in _CONNECTOR_OPTIONS
                else f"kafka.{key.removeprefix('kafka.')}"
            ): value
            for key, value in self.options.items()
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. ``options`` are passed to Spark's file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory's captured messages as a batch."""
        return (
            spark.read.schema(MESSAGE_SCHEMA).options(**self.options).parquet(self.path)
        )

    def read_stream(self, spark: SparkSession, in_portions: bool = False) -> DataFrame:
        """Stream the captured messages, picking up new files. ``in_portions`` limits the micro-batch size."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if in_portions and "maxfilespertrigger" not in map(str.lower, self.options):
            reader.option("maxBytesPerTrigger", get_max_bytes_per_trigger(spark))
        return reader.options(**self.options).parquet(self.path)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each ``message`` of a micro-batch as UTF-8 text in ``msg_value``, exactly once.

        Other columns are preserved. Output is partitioned by stream and micro-batch, so a batch
        replayed after a failure overwrites its previous attempt.
        """
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        output_df = batch_df.withColumns(
            {
                "msg_value": col("message").cast("binary"),
                "stream_id": lit(stream_id).cast("string"),
                "batch_group": lit(batch_id // _BATCHES_PER_GROUP),
                "batch_id": lit(batch_id),
            }
        )
        write_partitions(
            output_df.drop("message"), self.path, "stream_id", "batch_group", "batch_id"
        )

    def published(self, spark: SparkSession, *columns: str) -> DataFrame:
        """Read each published ``message`` with its ``batch_id`` and any extra ``columns``, given as DDL."""
        schema = ", ".join(
            [
                *columns,
                "msg_value BINARY, stream_id STRING, batch_group INT, batch_id BIGINT",
            ]
        )
        df = read_if_present(spark, schema, self.path, "stream_id=*")
        return df.withColumn("message", decode_utf8()).drop(
            "msg_value", "stream_id", "batch_group"
        )


Topic = KafkaTopic | FolderTopic


def open_topic(name: str | None, options: Mapping[str, str] | None = None) -> Topic:
    """Return a ``FolderTopic`` if ``name`` contains a slash (illegal in Kafka topics), else a ``KafkaTopic``."""
    if not name:
        raise ValueError("a topic is required")
    options = dict(options or {})
    if "/" in name:
        return FolderTopic(name, options)
    if not options.keys() & {"bootstrap.servers", "kafka.bootstrap.servers"}:
        raise ValueError(f"topic {name!r} needs the option bootstrap.servers")
    return KafkaTopic(name, options)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema."""
    return kafka_df.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        decode_utf8("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_rows(batch_df: DataFrame) -> DataFrame:
    """Convert the ``message`` column to the Kafka sink schema.

    Payloads have no timestamp, so consumers treat a host's last message as its latest. When ``host``
    and ``sec`` are present, each host's messages are therefore sent in order by a single producer.
    """
    if {"host", "sec"} <= set(batch_df.columns):
        batch_df = batch_df.repartition("host").sortWithinPartitions("sec")
    return batch_df.select(col("message").cast("binary").alias("value"))
