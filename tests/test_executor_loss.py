"""Test that job results are unchanged by repeated simulated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from tests.support import QUERIES, STATEMENTS, assert_same, run_sql

JOBS_BETWEEN_LOSSES = 2


@contextmanager
def losing_executors(spark):
    """Drop all shuffle outputs and cached blocks during every other Spark job. Yield the affected job IDs."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_failures():
        while not stop_event.wait(0.03):
            job_id = max(
                spark.sparkContext.statusTracker().getActiveJobsIds(), default=None
            )
            if job_id is not None and (
                not affected_job_ids
                or job_id >= affected_job_ids[-1] + JOBS_BETWEEN_LOSSES
            ):
                affected_job_ids.append(job_id)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in context.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "monitor_stream_restart",
        "ingest_messages_stream",
        "monitor_incremental_upsert",
        "archive_upsert",
        "co_pressure_groups",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, STATEMENTS[name])
    with losing_executors(spark) as affected_job_ids:
        assert_same(QUERIES[name](spark, awkward_dir), expected)
    assert affected_job_ids
