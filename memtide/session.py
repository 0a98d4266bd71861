"""Spark session setup and shared storage for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

# Approximate in-memory size of a typed record, and the bounds on data size per task.
_ROW_BYTES = 256
_MIN_TASK_BYTES = 4 * 2**20
_MOST_TASK_BYTES = 128 * 2**20

# Per JVM session, the number of active ``defaults_applied`` blocks that use each config key.
_default_ref_counts: dict[object, Counter[str]] = {}
_defaults_lock = threading.Lock()


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a UTC session. Without ``master``, the one given to ``spark-submit`` is used."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset session config keys for the duration of the ``with`` block.

    Threads share the session config, so a default stays set until the last block using it exits.
    """
    jvm_session = spark._jsparkSession
    with _defaults_lock:
        ref_counts = _default_ref_counts.get(jvm_session, Counter())
        acquired_keys = [
            key
            for key in defaults
            if key in ref_counts or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys - ref_counts.keys():
            spark.conf.set(key, defaults[key])
        _default_ref_counts[jvm_session] = ref_counts + Counter(acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            ref_counts = _default_ref_counts.pop(jvm_session, Counter()) - Counter(
                acquired_keys
            )
            if ref_counts:
                _default_ref_counts[jvm_session] = ref_counts
            for key in acquired_keys - ref_counts.keys():
                spark.conf.unset(key)


def get_shared_folder(spark: SparkSession, lasting: bool = False) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    That does not do if the folder must be ``lasting``, so that a later process finds it again.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if lasting and not configured_dir:
        raise ValueError(
            "give a checkpoint or set spark.checkpoint.dir, so that the job can resume"
        )
    folder = configured_dir or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="memtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for one run of ``job_name``."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached for the actions inside the ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``frame`` is within the session's broadcast threshold."""
    size_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode.

    A cluster's core count is unreliable, since its executors may still be starting.
    """
    configured = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions", None)
    if not configured and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, row_count: int, payload_bytes: int = 0
) -> int:
    """Estimate the tasks needed to group ``row_count`` rows in memory; may exceed the shuffle partition count.

    Spark relies on compressed sizes, which underestimate rows with repetitive labels. Raw messages
    can be of any length, so their total ``payload_bytes`` is added separately.
    """
    total_bytes = row_count * _ROW_BYTES + payload_bytes
    useful_parallelism = min(
        get_shuffle_partitions(spark), total_bytes // _MIN_TASK_BYTES
    )
    return max(math.ceil(total_bytes / _MOST_TASK_BYTES), useful_parallelism, 1)


def clear_partitioning(frame: DataFrame) -> DataFrame:
    """Return ``frame`` with its output partitioning hidden from the planner.

    Spark splits a skewed join key only if both sides are shuffled for that join, and it would skip
    the shuffle for a side that was just grouped by the same key.
    """
    return frame.select(inline(array(struct("*"))))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
