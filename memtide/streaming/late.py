"""Count late records that a streaming job drops because their one-second window has closed."""

import json
import logging

from pyspark.sql import SparkSession

from memtide.sources.folders import Folder, ManagedFolder
from memtide.streaming.seconds import EVENT_TIME_SHIFT_S

logger = logging.getLogger(__name__)


class LateRecordCounter:
    """Counts late records over the lifetime of a checkpoint, across restarts.

    Spark only counts dropped rows after filtering and partial aggregation. This count compares every
    input record with the same watermark. The running total and last counted batch ID are stored in
    the name of an empty marker directory, so a replayed micro-batch is not counted twice.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark, self._checkpoint = spark, checkpoint
        self._last_written: ManagedFolder | None = None
        markers = ManagedFolder.completed_in(spark, f"{checkpoint}/late")
        self._batch_id, self.total = (
            map(int, markers[-1].split("-")[:2]) if markers else (-1, 0)
        )

    def first_open_second(self, batch_id: int) -> int:
        """Return the earliest event second for which a micro-batch still accepts records.

        Spark drops late input using the previous micro-batch's watermark, which is stored in the offset log.
        """
        if not batch_id:
            return -EVENT_TIME_SHIFT_S
        log_entry = Folder(self._spark, f"{self._checkpoint}/query/offsets").read_text(
            str(batch_id - 1)
        )
        return (
            json.loads(log_entry.splitlines()[1])["batchWatermarkMs"] // 1000
            - EVENT_TIME_SHIFT_S
        )

    def add(self, batch_id: int, late_count: int) -> None:
        """Add ``late_count`` to the total, unless this micro-batch has already been counted."""
        if not late_count or batch_id <= self._batch_id:
            return
        self._batch_id, self.total = batch_id, self.total + late_count
        logger.warning("Dropped %d late records, %d in all", late_count, self.total)
        marker = ManagedFolder(
            self._spark, f"{self._checkpoint}/late", f"{batch_id:012d}-{self.total}"
        )
        marker.mark_complete()
        if self._last_written:
            self._last_written.remove()
        self._last_written = marker
