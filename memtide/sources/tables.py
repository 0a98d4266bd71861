"""Parquet output tables with idempotent writes."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from memtide.session import defaults_applied, estimate_task_count
from memtide.sources.folders import Folder, ManagedFolder

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).to(StructType.fromDDL(schema)).limit(0)


def read_if_present(
    spark: SparkSession, schema: str, path: str, partitions: str
) -> DataFrame:
    """Read the partitions of ``path`` matching a glob, or return an empty DataFrame if none exist."""
    if not Folder(spark, path).holds(partitions):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(f"{path}/{partitions}")
    )


def partition_name(column: str, value: Column) -> Column:
    """Build the Hive-style partition directory name, ``column=value``."""
    return concat(
        lit(f"{column}="), coalesce(value.cast("string"), lit(_NULL_PARTITION))
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    *partition_columns: str,
    mode: str = "error",
    **options: str | int,
) -> None:
    """Write ``rows`` as Parquet, partitioned by ``partition_columns``.

    Uses concurrent file writers so that tasks do not have to buffer and sort all their rows by partition.
    """
    with defaults_applied(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
        rows.write.mode(mode).options(**options).partitionBy(
            *partition_columns
        ).parquet(path)


def write_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving other partitions unchanged."""
    write_partitioned(
        rows,
        path,
        *partition_columns,
        mode="overwrite",
        partitionOverwriteMode="dynamic",
    )


@contextmanager
def on_disk(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory under ``parent`` for the duration of the ``with`` block.

    Unlike a cache, the files are split by size and each action reads only the columns that it needs.
    """
    folder = ManagedFolder(rows.sparkSession, parent, "rows")
    try:
        rows.write.parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table. Each write lists and modifies only the affected partitions.

    A partition is identified by its directory relative to ``path``, such as ``signal_date=2025-03-14``.

    Attributes:
        path: The table's root directory.
        schema: The DDL schema, including partition columns.
        key: The non-null primary key columns.
        partition_by: Date or numeric partition columns determined by the row's identity, such as its day.
    """

    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str]

    @cached_property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    def partition(self, *values: object) -> str:
        """Return the relative partition path for the given values."""
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition paths of ``rows``."""
        return rows.agg(self._partition_names()).first().partitions

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any partition has been written."""
        return Folder(spark, self.path).holds(self.partition("*"))

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        pattern = self.partition("*") if partitions is None else _build_glob(partitions)
        return read_if_present(spark, self.schema, self.path, pattern).select(
            *self.columns
        )

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``partitions``."""
        rows = rows.select(*self.columns)
        if not partitions:
            write_partitions(rows, self.path, *self.partition_by)
            return
        observation = Observation()
        write_partitions(
            rows.observe(observation, self._partition_names()),
            self.path,
            *self.partition_by,
        )
        # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest explicitly.
        for partition in set(partitions) - set(observation.get["partitions"]):
            if Folder(rows.sparkSession, self.path).holds(partition):
                empty_df = create_empty_df(rows.sparkSession, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def rewrite(
        self,
        spark: SparkSession,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their existing rows.

        An overwrite that fails midway loses data, so the full output is staged until it completes.
        The next rewrite resumes any interrupted overwrite from staging before reading the table.
        """
        staging_root = f"{self.path}/_staging"
        for name in ManagedFolder.completed_in(spark, staging_root):
            if not Folder(spark, f"{staging_root}/{name}").holds("_applied"):
                self._apply(spark, f"{staging_root}/{name}")
        if not partitions:
            return
        transformed_df = transform(self.read(spark, partitions)).select(*self.columns)
        if not self.exists(spark):
            self.replace(transformed_df)
            return
        staging_dir = ManagedFolder(spark, staging_root, "rewrite")
        write_partitioned(transformed_df, staging_dir.path, *self.partition_by)
        for partition in partitions:
            Folder(spark, f"{staging_dir.path}/{partition}").create()
        staging_dir.mark_complete()
        self._apply(spark, staging_dir.path)
        staging_dir.remove()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without deduplication."""
        write_partitioned(
            rows.select(*self.columns), self.path, *self.partition_by, mode="append"
        )

    def append_new(self, rows: DataFrame, time_column: str) -> None:
        """Deduplicate ``rows`` and append those whose key is not in the table. Evaluates ``rows`` twice.

        Rows with the same key must be exact duplicates. This lets Parquet statistics skip existing
        rows outside the input's ``time_column`` range.
        """
        spark = rows.sparkSession
        key = list(self.key)
        micros = unix_micros(time_column)
        stats_df = rows.agg(
            self._partition_names(), count("*"), F.min(micros), F.max(micros)
        )
        partitions, row_count, min_us, max_us = stats_df.first()
        if not partitions:
            return
        in_range = col(time_column).between(
            *(timestamp_micros(lit(bound)) for bound in (min_us, max_us))
        )
        existing_df = self.read(spark, partitions).filter(in_range)
        # Deduplicating before the shuffle would force each task to sort its entire input.
        repartitioned_df = rows.repartition(
            estimate_task_count(spark, row_count + existing_df.count()), *key
        )
        self.append(
            repartitioned_df.dropDuplicates(key).join(existing_df, key, "left_anti")
        )

    def merge(self, changes_df: DataFrame, delete_if: Column) -> None:
        """Upsert one row per key, and delete the keys whose change matches ``delete_if``."""
        upserts_df = changes_df.filter(~delete_if).select(*self.columns)
        self.rewrite(
            changes_df.sparkSession,
            self.partitions_of(changes_df),
            lambda existing_df: existing_df.join(
                changes_df, list(self.key), "left_anti"
            ).unionByName(upserts_df),
        )

    def _apply(self, spark: SparkSession, staging_path: str) -> None:
        """Commit the staged partitions to the table. Safe to retry after a failure at any point.

        Spark overwrites each partition with its first staged file. The rest are moved without being read.
        """
        source = Folder(spark, staging_path)
        target = Folder(spark, self.path)
        partitions = source.paths(self.partition(*["*"] * len(self.partition_by)))
        partition_files = [
            names
            for partition in partitions
            if (names := source.paths(f"{partition}/part-*"))
        ]
        # Repeating the overwrite on retry would delete the files that were already moved.
        if not source.holds("_replaced"):
            first_files = _build_glob([names[0] for names in partition_files])
            self.replace(
                read_if_present(spark, self.schema, staging_path, first_files),
                partitions,
            )
            Folder(spark, f"{staging_path}/_replaced").create()
        for names in partition_files:
            for name in names[1:]:
                source.move_file(name, target)
        Folder(spark, f"{staging_path}/_applied").create()

    def _partition_names(self) -> Column:
        segments = [partition_name(column, col(column)) for column in self.partition_by]
        return collect_set(concat_ws("/", *segments)).alias("partitions")


def _build_glob(paths: Collection[str]) -> str:
    return "{" + ",".join(paths) + "}"
