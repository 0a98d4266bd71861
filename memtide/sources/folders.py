"""File system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a locally mounted file system, rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        return bool(self._files.globStatus(self._new_path(self._path, pattern)))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths in the folder that match a glob pattern."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern))
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or []
        )

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file in the folder."""
        with closing(self._files.open(self._new_path(self._path, name))) as file:
            return bytes(file.readAllBytes()).decode()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder, so that all its files appear at ``target`` together."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")

    def move_file(self, name: str, target: "Folder") -> None:
        """Move the file at the relative path ``name`` to the same relative path under ``target``."""
        if not self._files.rename(
            self._new_path(self._path, name), self._new_path(target._path, name)
        ):
            raise OSError(f"cannot move {name} from {self._path} to {target._path}")


class ManagedFolder(Folder):
    """A uniquely named folder owned by this process. Only managed folders are ever deleted."""

    _COMPLETE = "_complete"

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    @classmethod
    def completed_in(cls, spark: SparkSession, parent: str) -> list[str]:
        """Return the sorted names of the folders in ``parent`` that any process has marked as complete."""
        return [
            marker.split("/")[0]
            for marker in Folder(spark, parent).paths(f"*/{cls._COMPLETE}")
        ]

    def mark_complete(self) -> None:
        """Write the completion marker. A failed commit can leave partial output, but never this marker."""
        self._files.create(self._new_path(self._path, self._COMPLETE)).close()

    def remove(self) -> None:
        """Delete the completion marker first, then the folder."""
        self._files.delete(self._new_path(self._path, self._COMPLETE), False)
        self._files.delete(self._path, True)
