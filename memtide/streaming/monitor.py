"""The live monitor, which consumes raw metric messages and publishes eviction orders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from memtide.functions.control_law import MIN_READING, ControlLaw
from memtide.functions.records import (
    ARRIVAL_COLUMNS,
    CONTROLLER_READINGS,
    READING_FIELDS,
    is_store_metric,
    supplies,
)
from memtide.functions.times import event_second
from memtide.functions.wire import format_order
from memtide.operators.controller import STANDARD_SIZES_SQL, issue_orders
from memtide.operators.decode import (
    MESSAGE_RECORDS_SQL,
    is_valid,
    validate_messages,
    valid_records,
)
from memtide.operators.lateness import ALLOWED_LATENESS_S
from memtide.session import get_shuffle_partitions, new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import stream_messages
from memtide.sources.outputs import Quarantine
from memtide.sources.schemas import MESSAGE_FIELDS, ORDER, ORDER_FIELDS
from memtide.sources.topics import FolderTopic, Topic
from memtide.streaming.carry import HostStateMachine, start_routed_stream
from memtide.streaming.late import LateRecordCounter
from memtide.streaming.runner import StreamJob, StreamOptions
from memtide.streaming.seconds import aggregate_closed_seconds

_WINDOW_FIELDS = ("host", "sec", *CONTROLLER_READINGS)


@dataclass(frozen=True)
class IntakePolicy:
    """Validation and filtering rules for the live monitor's input.

    Attributes:
        lateness_s: How many seconds a record may lag the latest one. Late records are counted and dropped.
        max_ahead_s: Reject records whose event time exceeds the broker timestamp by more than this.
            Without a limit, one skewed clock makes all other records late until real time catches up.
        store_mount: Use file-system readings from this mount only. Defaults to all mounts.
    """

    lateness_s: int = ALLOWED_LATENESS_S
    max_ahead_s: int | None = None
    store_mount: str | None = None

    def judge(self, messages: DataFrame) -> DataFrame:
        """Apply ``validate_messages`` and also reject store sizes for which no order can be generated."""
        validated_df = validate_messages(
            messages, keep_payloads=True, max_ahead_s=self.max_ahead_s
        )
        below_min = supplies("df_used_bytes") & (col("metric_value") < MIN_READING)
        return validated_df.withColumn(
            "reason", coalesce("reason", when(below_min, "the size is impossible"))
        )

    def wants(self) -> Column:
        """Return a predicate matching records that provide a controller reading."""
        is_reading = supplies(*CONTROLLER_READINGS)
        return (
            is_reading
            if self.store_mount is None
            else is_reading & is_store_metric(self.store_mount)
        )


STANDARD_INTAKE_POLICY = IntakePolicy()


def start_monitor(
    messages: DataFrame,
    orders_topic: Topic,
    options: StreamOptions,
    quarantine: Quarantine | None,
    settings: ControlSettings = STANDARD,
    intake: IntakePolicy = STANDARD_INTAKE_POLICY,
) -> StreamJob:
    """Publish an eviction order whenever the size of a host's in-memory store changes.

    Closed windows and invalid messages share a single query and sink, so the topic has one consumer
    and one set of offsets, and each message is fetched and parsed once. Valid records from any plugin
    that arrive after their window has closed are dropped and counted by ``LateRecordCounter``.

    Args:
        messages: A stream of raw metric messages.
        orders_topic: The output topic for eviction orders.
        options: Stream options, including the checkpoint that persists offsets, open windows and store sizes.
        quarantine: The sink for invalid messages. If ``None``, an invalid message fails the query.
        settings: The controller's parameters.
        intake: The input validation and filtering rules.
    """
    law = ControlLaw.of(settings)

    def compute_orders(windows_df: DataFrame, states_df: DataFrame) -> DataFrame:
        sizes_df = states_df.withColumnRenamed("state", "size_bytes")
        orders_df = issue_orders(
            windows_df.select(*_WINDOW_FIELDS), law, saved_sizes=sizes_df
        )
        return orders_df.select(
            *ORDER_FIELDS,
            col("next_bytes").alias("state"),
            format_order().alias("message"),
        )

    routes = {
        "sec": HostStateMachine(
            compute_orders, orders_topic, options.checkpoint
        ).advance
    }
    validated_df = intake.judge(messages)
    if quarantine is None:
        validated_df = valid_records(validated_df, strict=True).withColumn(
            "rejected", lit(None).cast("string")
        )
    else:
        validated_df = validated_df.withColumn(
            "rejected", when(~is_valid(), struct(*MESSAGE_FIELDS, "reason"))
        )
        routes["rejected"] = lambda batch_df, _batch_id: quarantine.append(
            batch_df.select("rejected.*")
        )

    shared_df = _force_exchange_reuse(_project_messages(validated_df, intake))
    # Timestamp-only records have a null host after projection, but need one to advance the watermark.
    records_df = shared_df.select("time_ms", "reading.*").fillna("", "host")
    closed_df = aggregate_closed_seconds(
        records_df, CONTROLLER_READINGS, intake.lateness_s, only=isnotnull("plugin")
    )
    actionable_df = closed_df.filter(law.acts()).select(*_WINDOW_FIELDS)
    unwindowed_df = shared_df.select("rejected", event_second().alias("record_sec"))
    output_df = actionable_df.unionByName(unwindowed_df, allowMissingColumns=True)
    return start_routed_stream(
        options,
        output_df,
        routes,
        LateRecordCounter(messages.sparkSession, options.checkpoint),
    )


def drain_monitor(messages: DataFrame, work_dir: str) -> DataFrame:
    """Run the monitor in ``work_dir`` on all available input, and return all published orders."""
    orders_topic = FolderTopic(f"{work_dir}/orders")
    options = StreamOptions(f"{work_dir}/checkpoint", drain=True)
    start_monitor(
        messages, orders_topic, options, Quarantine(f"{work_dir}/quarantine")
    ).wait()
    return orders_topic.published(messages.sparkSession, ORDER)


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages through the live monitor, and return the orders it publishes."""
    orders_df = drain_monitor(
        stream_messages(spark, data_dir), new_work_folder(spark, "monitor")
    )
    return orders_df.drop("batch_id")


def _project_messages(validated_df: DataFrame, intake: IntakePolicy) -> DataFrame:
    """Select ``time_ms`` for valid messages, ``reading`` for controller inputs and ``rejected`` for invalid ones."""
    is_accepted = isnull("rejected")
    reading = struct(
        *ARRIVAL_COLUMNS, *(field for field in READING_FIELDS if field != "time_ms")
    )
    return validated_df.select(
        when(is_accepted, col("time_ms")).alias("time_ms"),
        when(is_accepted & intake.wants(), reading).alias("reading"),
        "rejected",
    )


def _force_exchange_reuse(stream_df: DataFrame) -> DataFrame:
    """Compute ``stream_df`` once per micro-batch, however many branches of the query read it.

    A stream cannot be cached, but Spark reuses a shuffle exchange shared by several branches. Rows are
    packed into an array for the shuffle so that predicate pushdown from a branch cannot prevent reuse.
    """
    packed_df = stream_df.select(array(struct(*stream_df.columns)).alias("row"))
    shuffled_df = packed_df.repartitionById(
        get_shuffle_partitions(stream_df.sparkSession), spark_partition_id()
    )
    return shuffled_df.select(inline("row"))


# DuckDB reference SQL, used by the tests to verify the Spark results.

MONITOR_STREAM_SQL = f"""
WITH records AS MATERIALIZED ({MESSAGE_RECORDS_SQL})
SELECT host, sec, next_bytes, evict_bytes, host || chr(9) || evict_bytes AS message
FROM ({STANDARD_SIZES_SQL}) WHERE changed AND sec + 2 <= (SELECT max(sec) FROM records)
"""
