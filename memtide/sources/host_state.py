"""State with one row per host, persisted across runs or micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from memtide.sources.folders import ManagedFolder
from memtide.sources.tables import create_empty_df

# Maximum number of incremental versions (changed hosts only) between full snapshots.
MAX_PARTIAL_VERSIONS = 15


class HostState:
    """A versioned table of per-host state.

    Each version is written to a new folder and becomes visible only once marked complete, so a step
    that fails at any point can be retried from the previous version. An instance deletes only the
    folders it wrote itself, once two later full snapshots have superseded them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order_by: Sequence[str] = (),
        before: int | None = None,
    ):
        """Open the latest version, or the latest one below ``before``.

        Among a host's stored and upserted rows, the one with the highest ``order_by`` values is kept.
        """
        self._spark = spark
        self._path = path
        self._schema = schema
        self._newest_by = order_by
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._written: list[ManagedFolder] = []
        self._open: list[str] = []
        self._writes = 0
        self.version: int | None = None

        # A retried step writes the same version again, and the later write takes precedence.
        versions = {}
        for name in ManagedFolder.completed_in(spark, path):
            write_seq, version, write_type, _ = name.split("-")
            self._writes = int(write_seq)
            if before is None or int(version) < before:
                versions[int(version)] = name, write_type == "full"
        for version, (name, is_full) in sorted(versions.items()):
            self._advance(version, name, is_full)

    def read(self) -> DataFrame:
        """Return the rows of the current version."""
        if not self._open:
            return create_empty_df(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in self._open)
        )
        return self._newest(df) if len(self._open) > 1 else df

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot and make it the current version."""
        superseded = [
            folder for folder in self._written if folder.name not in self._open
        ]
        self._store(df, version, is_full=True)
        for folder in superseded:
            folder.remove()
            self._written.remove(folder)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes`` into a new current version, keeping the latest row for each host."""
        changes = changes.select(*self._columns)
        if 0 < len(self._open) <= MAX_PARTIAL_VERSIONS:
            self._store(self._newest(changes), version, is_full=False)
        else:
            self.write(self._newest(self.read().union(changes)), version)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._columns), struct(*self._newest_by))
        return df.groupBy("host").agg(latest_row.alias("newest")).select("newest.*")

    def _store(self, df: DataFrame, version: int, is_full: bool) -> None:
        self._writes += 1
        label = f"{self._writes:012d}-{version}-{'full' if is_full else 'changes'}"
        folder = ManagedFolder(self._spark, self._path, label)
        df.select(*self._columns).write.parquet(folder.path)
        folder.mark_complete()
        self._written.append(folder)
        self._advance(version, folder.name, is_full)

    def _advance(self, version: int, name: str, is_full: bool) -> None:
        self.version, self._open = version, [name] if is_full else [*self._open, name]
