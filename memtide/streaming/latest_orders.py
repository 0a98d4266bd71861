"""Consume the eviction topic and maintain a table of each host's latest order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from memtide.functions.records import ARRIVAL_COLUMNS
from memtide.operators.decode import VALID_ORDERS_SQL, is_valid, validate_orders
from memtide.session import cached, new_work_folder
from memtide.sources.dataset import stream_table
from memtide.sources.host_state import HostState
from memtide.sources.outputs import Quarantine
from memtide.streaming.runner import StreamJob, StreamOptions

_SCHEMA = "host STRING, evict_bytes BIGINT, msg_time TIMESTAMP, msg_partition INT, msg_offset BIGINT"


def read_latest_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``start_latest_orders`` maintains at ``path``."""
    return HostState(spark, path, _SCHEMA, ARRIVAL_COLUMNS).read()


def start_latest_orders(
    messages_df: DataFrame, path: str, quarantine: Quarantine, options: StreamOptions
) -> StreamJob:
    """Upsert each host's latest valid order into the table at ``path``.

    Existing and incoming orders are compared by arrival, so duplicates, out-of-order delivery
    and replayed micro-batches cannot overwrite a newer order with an older one.
    """
    table = HostState(messages_df.sparkSession, path, _SCHEMA, ARRIVAL_COLUMNS)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            valid_count, invalid_count = validated_df.agg(
                count_if(is_valid()), count("reason")
            ).first()
            if invalid_count:
                quarantine.append(validated_df)
            if valid_count:
                table.upsert(validated_df.filter(is_valid()), (table.version or 0) + 1)

    return options.start(validate_orders(messages_df), upsert_batch)


def latest_signal_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the eviction topic into a table of each host's latest order, and return its rows."""
    work_dir = new_work_folder(spark, "latest-orders")
    messages_df = stream_table(spark, data_dir, "signal_messages", in_portions=True)
    quarantine = Quarantine(f"{work_dir}/quarantine")
    options = StreamOptions(f"{work_dir}/checkpoint", drain=True)
    start_latest_orders(messages_df, f"{work_dir}/table", quarantine, options).wait()
    return read_latest_orders(spark, f"{work_dir}/table")


# DuckDB reference SQL, used by the tests to verify the Spark results.

LATEST_SIGNAL_UPSERT_STREAM_SQL = f"""
SELECT * FROM ({VALID_ORDERS_SQL}) QUALIFY row_number() OVER (
    PARTITION BY host ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""
