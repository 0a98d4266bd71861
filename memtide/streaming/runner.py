"""Start, await and restart streaming queries."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from memtide.session import defaults_applied, get_shuffle_partitions
from memtide.sources.folders import Folder

logger = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, int], None]

# Applied unless overridden in the session config.
_STREAM_DEFAULTS = {
    # A backlog can create more window state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Micro-batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Parquet keeps statistics only for timestamps that it stores as integers.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# On a mounted filesystem, renames are atomic and Hadoop already writes checksums. Spark's own
# safeguards for both would double the duration of a small micro-batch.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_S = 15
_settings_lock = threading.Lock()


class StreamJob:
    """A running streaming query. When used as a context manager, it stops the query on exit."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self._reported_batch = -1

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.query.stop()

    def wait(self) -> "StreamJob":
        """Block until the query terminates, logging dropped late records. Raise if the query fails."""
        with self:
            while not self.query.awaitTermination(_POLL_S):
                self._report_late_input()
        self._report_late_input()
        return self

    def catch_up(self) -> None:
        """Block until all available input is processed and the windows it closes are written."""
        self.query.processAllAvailable()

    def _report_late_input(self) -> None:
        for progress in self.query.recentProgress:
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count and progress.batchId > self._reported_batch:
                logger.warning(
                    "Dropped late records for %d closed host seconds", dropped_count
                )
                self._reported_batch = progress.batchId


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger options for a streaming job.

    Attributes:
        checkpoint: The shared directory that stores the job's source offsets and state.
        interval_ms: The processing-time trigger interval.
        drain: Process the input available at startup, then stop (``availableNow`` trigger).
    """

    checkpoint: str
    interval_ms: int = 1000
    drain: bool = False

    def start(self, stream: DataFrame, sink: str | BatchSink) -> StreamJob:
        """Start writing ``stream`` to a Parquet directory or a ``foreachBatch`` function."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_ms} milliseconds")
        if callable(sink):
            writer = writer.foreachBatch(sink)
        else:
            writer = writer.format("parquet").option("path", sink)

        spark = stream.sparkSession
        defaults = {
            **_STREAM_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        }
        if Folder(spark, self.checkpoint).is_mounted:
            defaults.update(_MOUNTED_CHECKPOINT_DEFAULTS)
        # A query copies the session config at startup, so the defaults can be reverted right after.
        with _settings_lock, defaults_applied(spark, defaults):
            return StreamJob(writer.start())


def run_with_restarts(
    run: Callable[[], object], restarts: int, delay_s: float = 1.0
) -> None:
    """Call ``run``, retrying up to ``restarts`` times if its streaming query fails."""
    for remaining in range(restarts, -1, -1):
        try:
            run()
            return
        except StreamingQueryException:
            if not remaining:
                raise
            logger.exception("The stream failed and will resume from its checkpoint")
            time.sleep(delay_s)


def drain_to_table(stream: DataFrame, work_dir: str) -> DataFrame:
    """Append all currently available output of ``stream`` to a table in ``work_dir`` and return the table."""
    StreamOptions(f"{work_dir}/checkpoint", drain=True).start(
        stream, f"{work_dir}/table"
    ).wait()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work_dir}/table")
