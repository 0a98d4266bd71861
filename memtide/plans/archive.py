"""Maintain and export the archive of typed records."""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    create_map,
    lit,
    map_from_entries,
    pmod,
    struct,
    transform,
    unix_date,
    when,
)

from memtide.functions.arithmetic import floor_div, int64
from memtide.functions.records import (
    ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    SERIES_COLUMNS,
    all_not_null,
)
from memtide.functions.times import DAY, event_second, utc_date
from memtide.functions.wire import decode_utf8, format_record_json, format_record_line
from memtide.operators.decode import (
    MESSAGE_RECORDS_SQL,
    is_valid,
    validate_messages,
    valid_records,
)
from memtide.operators.readings import SERIES_RECORDS_SQL, filter_series_records
from memtide.session import (
    checkpointed,
    defaults_applied,
    estimate_task_count,
    new_work_folder,
)
from memtide.sources.dataset import read_messages, read_records
from memtide.sources.outputs import Quarantine
from memtide.sources.schemas import ENVELOPE_SCHEMA, ENVELOPE_FIELDS, TABLE_SCHEMAS
from memtide.sources.tables import Table, partition_name, write_partitioned
from memtide.sources.topics import FolderTopic

_KEY_COLUMNS = ("sec", *SERIES_COLUMNS)
_VALUE_COLUMNS = ("metric_value", "dstypes", "dsnames", "interval_s")
_SCHEMA = (
    f"{', '.join(f'{label} STRING' for label in SERIES_COLUMNS)}, sec BIGINT, metric_value BIGINT, "
    f"dstypes STRING, dsnames STRING, interval_s DOUBLE, outcome STRING, {ENVELOPE_SCHEMA}, event_date DATE"
)

# Sort order of the rows within each data file.
_SORT_COLUMNS = (*SERIES_COLUMNS, "sec")

# Seconds of a host's data kept together in one file: enough to compress well, few enough to avoid skew.
_TIME_BUCKET_S = 32

# Maximum number of days with individual row counts. The counts only affect load balancing.
_COUNTED_DAYS = 10_000

# Sentinel epoch day for timestamps outside the supported date range.
_NULL_EPOCH_DAY = 2**31

# Within a series, times and offsets increase in small steps, which suits Parquet v2 delta encoding.
# The resulting files hold so many rows per byte that input splits should be small.
_COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in ("sec", "msg_time", "msg_offset")
    },
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxPartitionBytes": "16m",
}


class Archive:
    """The current value per series and second, stored under ``path`` and partitioned by day.

    Values from raw messages take precedence over those from typed records, with ties broken by latest
    arrival. Each row stores its precedence fields, so upserts are idempotent and order-independent. Its
    ``outcome`` is ``kept`` if the key appeared only in records, ``inserted`` if only in messages,
    and otherwise ``updated``. A failed upsert loses no stored rows, even during a partition overwrite:
    the next upsert completes it first.
    """

    def __init__(self, path: str):
        self.values = Table(f"{path}/values", _SCHEMA, _KEY_COLUMNS, ["event_date"])
        self.quarantine = Quarantine(f"{path}/quarantine")
        self.unidentified = Quarantine(
            f"{path}/unidentified", TABLE_SCHEMAS["metric_records"]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current value and ``outcome`` for every series and second."""
        return self.values.read(spark).drop("event_date", *ARRIVAL_COLUMNS)

    def import_records(self, records: DataFrame) -> None:
        """Upsert typed records, quarantining those with an incomplete key."""
        has_complete_key = all_not_null(["time_ms", *SERIES_COLUMNS])
        observation = Observation()
        incomplete = _observe_days_and_sizes(
            records, has_complete_key, observation
        ).filter(~has_complete_key)
        reason = lit("a label or the time is null")
        self.unidentified.add(checkpointed(incomplete.withColumn("reason", reason)))
        self._upsert(records.filter(has_complete_key), "kept", **observation.get)

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert the records decoded from raw messages, quarantining invalid messages."""
        spark = messages.sparkSession
        observation = Observation()
        validated = validate_messages(messages).withColumn("valid", is_valid())
        path = new_work_folder(spark, "judged")
        with defaults_applied(spark, _COMPACT_PARQUET_OPTIONS):
            write_partitioned(
                _observe_days_and_sizes(validated, is_valid(), observation),
                path,
                "valid",
            )
        staged = spark.read.schema(validated.schema).parquet(path)
        self.quarantine.add(staged.filter("NOT valid"))
        self._upsert(
            valid_records(staged.filter("valid")), "inserted", **observation.get
        )

    def _upsert(
        self,
        records: DataFrame,
        outcome: str,
        days: Collection[str],
        count: int,
        by_day: Mapping[int, int],
    ) -> None:
        """Upsert ``count`` new ``records``, reading and rewriting only the partitions in ``days``.

        A single shuffle both co-locates rows with the same key and splits each day into evenly sized files.
        """
        spark = records.sparkSession
        derived_cols = {"event_date": utc_date(col("sec")), "outcome": lit(outcome)}
        incoming = (
            filter_series_records(records)
            .withColumns(derived_cols)
            .select(*self.values.columns)
        )

        def merge_with_stored(stored: DataFrame) -> DataFrame:
            stored_count, stored_by_day = stored.agg(
                *_sizes(_epoch_day(col("event_date")))
            ).first()
            num_tasks = estimate_task_count(spark, count + stored_count)
            rows_by_day = Counter(by_day) + Counter(stored_by_day)
            return _resolve_upserts(
                _repartition_by_day(incoming.union(stored), num_tasks, rows_by_day)
            )

        with defaults_applied(spark, _COMPACT_PARQUET_OPTIONS):
            self.values.rewrite(spark, days, merge_with_stored)


def export_lines(records: DataFrame, path: str) -> DataFrame:
    """Write each record as a line of UTF-8 text to a new directory, and return the lines."""
    lines = records.select(*POSITION_COLUMNS, format_record_line().alias("line"))
    lines.select("line").write.text(path)
    return lines


def export_messages(records: DataFrame, path: str) -> DataFrame:
    """Write each record as a raw message to a new topic directory, from which any job can replay it."""
    payload = format_record_json().cast("binary").alias("msg_value")
    records.select(
        *ENVELOPE_FIELDS, col("host").alias("msg_key"), payload
    ).write.parquet(path)
    return FolderTopic(path).read(records.sparkSession)


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw messages into a working copy of the record archive, and return it."""
    archive = Archive(new_work_folder(spark, "archive"))
    archive.import_records(read_records(spark, data_dir))
    archive.merge_messages(read_messages(spark, data_dir))
    return archive.read(spark)


def record_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed records as comma-separated text files."""
    return export_lines(
        read_records(spark, data_dir), new_work_folder(spark, "record-lines")
    )


def record_message_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the typed records as raw messages, to replay history through the live monitor."""
    messages = export_messages(
        read_records(spark, data_dir), new_work_folder(spark, "record-messages")
    )
    return messages.select(*ENVELOPE_FIELDS, "msg_key", decode_utf8().alias("message"))


def _observe_days_and_sizes(
    records: DataFrame, condition: Column, observation: Observation
) -> DataFrame:
    """Attach an observation of the partitions (``days``) and ``_sizes`` of the rows matching ``condition``."""
    days = transform(
        collect_set("_day"),
        lambda day: partition_name("event_date", utc_date(day * DAY)),
    )
    with_day = records.withColumn(
        "_day", when(condition, _epoch_day(utc_date(event_second())))
    )
    return with_day.observe(observation, days.alias("days"), *_sizes(col("_day"))).drop(
        "_day"
    )


def _epoch_day(date: Column) -> Column:
    return coalesce(unix_date(date), int64(_NULL_EPOCH_DAY))


def _sizes(day: Column) -> list[Column]:
    """Return aggregates for the ``count`` of rows with a non-null ``day`` and a ``by_day`` map of row counts."""
    day_counts = call_function(
        "approx_top_k", day, lit(_COUNTED_DAYS), lit(_COUNTED_DAYS)
    )
    by_day = map_from_entries(
        F.filter(day_counts, lambda entry: entry["item"].isNotNull())
    )
    return [F.count(day).alias("count"), by_day.alias("by_day")]


def _repartition_by_day(
    df: DataFrame, num_tasks: int, rows_by_day: Counter[int]
) -> DataFrame:
    """Repartition ``df`` by a computed ``task`` ID, which replaces ``event_date``.

    Each day gets dedicated tasks in proportion to its row count, so each task writes one file. A host's
    time buckets are assigned to them round-robin. Unlike range partitioning, this needs no sampling pass.
    """
    tasks_by_day = {
        day: math.ceil(num_tasks * size / rows_by_day.total())
        for day, size in rows_by_day.most_common()
    }

    def lookup_by_day(values: Iterable[int]) -> Column:
        day_map = create_map(
            *(lit(item) for entry in zip(tasks_by_day, values) for item in entry)
        )
        return day_map.cast("MAP<BIGINT, INT>")[_epoch_day(col("event_date"))]

    first_task = lookup_by_day(accumulate(tasks_by_day.values(), initial=0))
    day_task_count = lookup_by_day(tasks_by_day.values())
    bucket = F.hash("host") + floor_div(col("sec"), _TIME_BUCKET_S)
    # Days without a row count are distributed across all tasks.
    task_id = coalesce(
        first_task + pmod(bucket, day_task_count), pmod(bucket, num_tasks)
    ).cast("int")
    with_task = df.withColumn("task", task_id).drop("event_date")
    return with_task.repartitionById(max(num_tasks, sum(tasks_by_day.values())), "task")


def _resolve_upserts(candidates: DataFrame) -> DataFrame:
    in_messages = col("outcome") != "kept"
    in_records = col("outcome") != "inserted"
    outcome = when(~bool_or(in_messages), "kept").when(~bool_or(in_records), "inserted")
    return (
        candidates.groupBy(*_SORT_COLUMNS, "task")
        .agg(
            F.max(struct(in_messages, *ARRIVAL_COLUMNS, *_VALUE_COLUMNS)).alias(
                "winner"
            ),
            outcome.otherwise("updated").alias("outcome"),
        )
        .select("*", "winner.*", utc_date(col("sec")).alias("event_date"))
    )


# Equivalent DuckDB queries, used as reference implementations in the tests.

ARCHIVE_UPSERT_SQL = f"""
WITH candidates AS (
    SELECT *, false AS is_new FROM ({SERIES_RECORDS_SQL})
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({MESSAGE_RECORDS_SQL})
)
SELECT {", ".join(SERIES_COLUMNS)}, sec, metric_value, dstypes, dsnames, interval_s,
    CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER same THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM candidates WINDOW same AS (PARTITION BY {", ".join(_KEY_COLUMNS)})
QUALIFY row_number() OVER (same ORDER BY is_new DESC, arrival DESC) = 1
"""

RECORD_CSV_EXPORT_SQL = r"""
WITH spelled AS (
    SELECT *, list_filter(
            list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', interval_s)),
            lambda text: text::DOUBLE = interval_s)[1] AS shortest
    FROM metric_records
)
SELECT msg_partition, msg_offset, array_to_string(list_transform([
        metric_value::VARCHAR, dstypes, dsnames, time_ms::VARCHAR,
        CASE WHEN interval_s = 0 OR abs(interval_s) >= 0.001 AND abs(interval_s) < 1e7
             THEN interval_s::VARCHAR ELSE regexp_replace(shortest, 'e\+?(-?)0*', 'E\1') END,
        host, plugin, plugin_instance, metric_type, type_instance
    ], lambda field: coalesce(field, 'null') || ','), '') AS line
FROM spelled
"""
