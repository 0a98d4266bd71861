"""Ingest the raw metric topic into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from memtide.functions.arithmetic import floor_to
from memtide.functions.times import HOUR, arrival_second, event_second, utc_date
from memtide.operators.decode import (
    MESSAGE_RECORDS_SQL,
    validate_messages,
    valid_records,
)
from memtide.session import new_work_folder
from memtide.sources.dataset import stream_messages
from memtide.sources.outputs import Quarantine
from memtide.sources.schemas import ENVELOPE_SCHEMA, RECORD_SCHEMA
from memtide.sources.tables import Table, on_disk
from memtide.streaming.runner import StreamJob, StreamOptions


def records_table(path: str) -> Table:
    """Return the typed records table, with one row per message, partitioned by UTC event date.

    Dates are subpartitioned by arrival hour, which duplicates share, to keep deduplication scans small.
    """
    schema = f"{ENVELOPE_SCHEMA}, event_date DATE, {RECORD_SCHEMA}, arrival_hour BIGINT"
    return Table(
        path, schema, ("msg_offset", "msg_partition"), ["event_date", "arrival_hour"]
    )


def start_ingest(
    messages_df: DataFrame, table: Table, quarantine: Quarantine, options: StreamOptions
) -> StreamJob:
    """Deduplicate messages, writing valid ones to ``table`` and invalid ones to ``quarantine``.

    Deduplication runs against the output tables, so there is no streaming state that grows with
    the topic, and duplicates are detected however late they arrive.
    """
    partition_columns = {
        "event_date": utc_date(event_second()),
        "arrival_hour": floor_to(arrival_second(), HOUR),
    }

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with on_disk(batch_df, f"{options.checkpoint}/judged") as validated_df:
            table.append_new(
                valid_records(validated_df).withColumns(partition_columns), "msg_time"
            )
            quarantine.add(validated_df)

    return options.start(validate_messages(messages_df), write_batch)


def ingest_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into a typed, date-partitioned table, and return its rows."""
    work_dir = new_work_folder(spark, "ingest")
    table = records_table(f"{work_dir}/records")
    quarantine = Quarantine(f"{work_dir}/quarantine")
    options = StreamOptions(f"{work_dir}/checkpoint", drain=True)
    start_ingest(
        stream_messages(spark, data_dir, in_portions=True), table, quarantine, options
    ).wait()
    return table.read(spark).drop("arrival_hour")


# DuckDB reference SQL, used by the tests to verify the Spark results.

INGEST_MESSAGES_STREAM_SQL = f"""
SELECT DISTINCT msg_partition, msg_offset, msg_time,
    DATE '1970-01-01' + floor(sec / 86400)::INT AS event_date,
    * EXCLUDE (msg_partition, msg_offset, msg_time, sec, arrival)
FROM ({MESSAGE_RECORDS_SQL})
"""
