"""Tests that replays split captured data into batches without buffering it in memory."""

from memtide.streaming import replay
from tests.support import (
    QUERIES,
    STATEMENTS,
    assert_same,
    create_df,
    make_pressure_messages,
    record,
    run_sql,
    to_sorted_tuples,
    write_dataset,
)
from tests.task_log import peak_scan_memory, logged_tasks


def run_replay_copy_tasks(spark, work_dir, name, **tables):
    """Check a replay against its reference SQL and return the tasks that copied one of its two input files."""
    data_dir = write_dataset(work_dir / "data", **tables)
    with logged_tasks(spark, work_dir) as tasks:
        assert_same(QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name]))
    (rows,) = tables.values()
    return [
        task
        for task in tasks
        if task.rows_written == task.rows_scanned == len(rows) // 2
    ]


def test_restart_simulation_splits_payloads_without_buffering(
    spark, tmp_path, configure
):
    # Create enough input splits that the scan is not repartitioned.
    configure("spark.sql.files.maxPartitionBytes", 200)
    messages = make_pressure_messages("a", *range(200))
    tasks = run_replay_copy_tasks(
        spark, tmp_path, "monitor_stream_restart", metric_messages=messages
    )
    assert peak_scan_memory(tasks) == 0


def test_window_replay_splits_records_without_buffering(spark, tmp_path):
    records = [
        record("a", index * 37 % 200, "memory/free", index) for index in range(400)
    ]
    tasks = run_replay_copy_tasks(
        spark, tmp_path, "window_readings_stream", metric_records=records
    )
    assert peak_scan_memory(tasks) == 0


def test_window_replay_sorts_large_batch_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_MOST_ROWS_PER_FILE", 10)
    # The last record's timestamp is far enough ahead that all other records fall into the first batch.
    burst = [record("a", index // 200, "memory/free", index) for index in range(400)]
    records = create_df(
        spark, [*burst, record("b", 1000, "cpu/user", 1)], "metric_records"
    ).coalesce(1)
    with logged_tasks(spark, tmp_path) as tasks:
        windows, dropped_count = replay.replay_windows(records, str(tmp_path))
    assert to_sorted_tuples(windows.select("sec", "records", "free_bytes")) == [
        (0, 200, 199),
        (1, 200, 399),
    ]
    assert dropped_count == 0
    assert max(task.rows_scanned for task in tasks) == 10


def test_restart_simulation_reads_both_halves_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_MOST_ROWS_PER_FILE", 10)
    messages = make_pressure_messages("a", *range(8)) * 40
    with logged_tasks(spark, tmp_path) as tasks:
        orders = replay.simulate_restart(
            create_df(spark, messages, "metric_messages"), str(tmp_path)
        )
    data_dir = write_dataset(tmp_path / "data", metric_messages=messages)
    assert_same(orders, run_sql(data_dir, STATEMENTS["monitor_stream_restart"]))
    assert 0 < max(task.rows_scanned for task in tasks) <= 10
