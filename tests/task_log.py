"""Collect per-task I/O, memory and shuffle metrics from Spark's event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Metrics for one completed task."""

    rows_scanned: int
    bytes_scanned: int
    rows_received: int
    bytes_received: int
    rows_sent: int
    rows_written: int
    bytes_held: int


@contextmanager
def logged_tasks(spark, parent):
    """Yield a list that is populated on exit with metrics for the tasks run in the ``with`` block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(prefix="events-", dir=parent))
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    tasks = []
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
    tasks.extend(
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    )


def peak_scan_memory(tasks):
    """Return the peak execution memory that any scan task used to sort or aggregate its input."""
    return max(task.bytes_held for task in tasks if task.rows_scanned)


def _parse_task_metrics(metrics):
    return Task(
        metrics["Input Metrics"]["Records Read"],
        metrics["Input Metrics"]["Bytes Read"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        sum(
            metrics["Shuffle Read Metrics"][f"{origin} Bytes Read"]
            for origin in ("Local", "Remote")
        ),
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
    )
