"""Test batch job outputs, idempotency and failure recovery. Malformed payloads are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from memtide.functions.times import DAY
from memtide.operators.controller import orders_from_records
from memtide.plans.archive import ARCHIVE_UPSERT_SQL, Archive, export_lines
from memtide.plans.batch_monitor import backfill, continue_monitor, run_orders_table
from memtide.plans.capacity import write_size_history
from memtide.plans.corrections import correct_orders, compute_on_time_orders
from memtide.plans.memory import write_rollup
from memtide.plans.tuning import backtest_settings
from memtide.sources.dataset import read_messages, read_records
from memtide.sources.folders import Folder, ManagedFolder
from memtide.sources.host_state import HostState
from memtide.sources.outputs import Quarantine, by_day, orders_table
from memtide.sources.schemas import ORDER_FIELDS
from memtide.sources.tables import write_partitions
from tests.support import (
    BLOCK,
    QUOTA,
    as_messages,
    assert_same,
    complete_second,
    create_df,
    message,
    make_pressure_messages,
    record,
    run_sql,
    to_sorted_tuples,
    write_dataset,
)
from tests.task_log import peak_scan_memory, logged_tasks

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def create_messages_df(spark, rows):
    return create_df(spark, rows, "metric_messages")


def blocks(orders):
    sizes = to_sorted_tuples(orders.select("host", "sec", "next_bytes"))
    return [(host, sec, size // BLOCK) for host, sec, size in sizes]


def test_backfill_carries_sizes_across_days_and_is_idempotent(spark, tmp_path):
    messages = create_messages_df(
        spark, [*make_pressure_messages("a", DAY - 1, DAY), message(b"\xffjunk")]
    )
    for _ in range(2):
        orders = backfill(messages, str(tmp_path))
        assert to_sorted_tuples(orders.select("signal_date", "next_bytes")) == [
            (FIRST_DAY, 114 * BLOCK),
            (SECOND_DAY, 108 * BLOCK),
        ]
    assert (tmp_path / "orders" / "signal_date=1970-01-02").is_dir()
    assert to_sorted_tuples(
        Quarantine(f"{tmp_path}/quarantine").read(spark).select("msg_value")
    ) == [(b"\xffjunk",)]


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path):
    backfill(
        create_messages_df(spark, make_pressure_messages("a", 5, DAY + 5)),
        str(tmp_path),
    )
    orders = backfill(
        create_messages_df(spark, make_pressure_messages("b", 7)),
        str(tmp_path),
        days=[SECOND_DAY],
    )
    assert blocks(orders) == [("a", 5, 114)]


def test_rerun_clears_partition_when_late_record_cancels_its_only_order(
    spark, tmp_path
):
    initial_rows = [record("a", 5, "cpu/user", 1), *complete_second("a", DAY, 0)]
    with_late_record = [*initial_rows, record("a", DAY, "memory/free", -1)]
    for rows, order_count in (
        (complete_second("b", 2 * DAY, 0), 1),
        (initial_rows, 2),
        (with_late_record, 1),
    ):
        records = create_df(spark, rows, "metric_records")
        assert (
            backfill(
                create_messages_df(spark, as_messages(rows)), f"{tmp_path}/backfill"
            ).count()
            == order_count
        )
        assert write_rollup(records, f"{tmp_path}/rollup").count() == 3 * order_count
        history = to_sorted_tuples(write_size_history(records, f"{tmp_path}/history"))
    assert history == [("a", 5, None, QUOTA), ("b", 2 * DAY, None, 114 * BLOCK)]


def test_strict_backfill_fails_before_modifying_table(spark, tmp_path):
    backfill(
        create_messages_df(spark, make_pressure_messages("a", 5)),
        str(tmp_path),
        strict=True,
    )
    with pytest.raises(SparkRuntimeException, match="junk"):
        backfill(
            create_messages_df(
                spark, [*make_pressure_messages("b", 5), message("junk")]
            ),
            str(tmp_path),
            strict=True,
        )
    assert blocks(orders_table(f"{tmp_path}/orders").read(spark)) == [("a", 5, 114)]


def test_incremental_runs_resume_from_saved_state(spark, tmp_path):
    output_dir = str(tmp_path)
    initial_state = create_df(
        spark, [("a", 60 * BLOCK, 1), ("gone", BLOCK, 0)], "saved_sizes"
    )
    continue_monitor(
        create_messages_df(spark, make_pressure_messages("a", 1, 2)),
        output_dir,
        initial_state,
    )
    next_batch = create_messages_df(
        spark, make_pressure_messages("a", 2, 3) + make_pressure_messages("b", 3)
    )

    assert to_sorted_tuples(
        continue_monitor(next_batch, output_dir, initial_state)
    ) == [
        ("a", 48 * BLOCK, 3, 1, "updated"),
        ("b", 114 * BLOCK, 3, 1, "inserted"),
        ("gone", BLOCK, 0, 0, "kept"),
    ]
    assert to_sorted_tuples(
        continue_monitor(next_batch, output_dir, initial_state)
    ) == [
        ("a", 48 * BLOCK, 3, 0, "kept"),
        ("b", 114 * BLOCK, 3, 0, "kept"),
        ("gone", BLOCK, 0, 0, "kept"),
    ]
    assert blocks(run_orders_table(output_dir).read(spark)) == [
        ("a", 2, 54),
        ("a", 3, 48),
        ("b", 3, 114),
    ]


def test_retry_recovers_from_failure_after_writing_orders(spark, tmp_path, monkeypatch):
    def fail_write(*_args):
        raise OSError("the disk is gone")

    output_dir = str(tmp_path)
    continue_monitor(
        create_messages_df(spark, make_pressure_messages("a", 1)), output_dir
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HostState, "write", fail_write)
        continue_monitor(
            create_messages_df(spark, make_pressure_messages("a", 2)), output_dir
        )

    continue_monitor(
        create_messages_df(spark, make_pressure_messages("a", 2, 3)), output_dir
    )
    assert blocks(run_orders_table(output_dir).read(spark)) == [
        ("a", 1, 114),
        ("a", 2, 108),
        ("a", 3, 102),
    ]


def test_retry_recovers_from_partial_state_write(spark, tmp_path, monkeypatch):
    def drop_host_and_fail(folder):
        for part in Path(folder.path).glob("part-*"):
            pq.write_table(pq.read_table(part, filters=[("host", "=", "a")]), part)
        raise OSError("the commit broke off")

    output_dir = str(tmp_path)
    next_batch = create_messages_df(
        spark, make_pressure_messages("a", 2) + make_pressure_messages("b", 2)
    )
    continue_monitor(
        create_messages_df(
            spark, make_pressure_messages("a", 1) + make_pressure_messages("b", 1)
        ),
        output_dir,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="broke off"):
        patch.setattr(ManagedFolder, "mark_complete", drop_host_and_fail)
        continue_monitor(next_batch, output_dir)

    continue_monitor(next_batch, output_dir)
    expected = [
        (host, sec, size) for host in "ab" for sec, size in ((1, 114), (2, 108))
    ]
    assert blocks(run_orders_table(output_dir).read(spark)) == expected


def test_merge_recovers_from_partial_partition_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def write_half_and_fail(df, *args):
        write_partitions(df.filter("sec % 2 = 0"), *args)
        raise OSError("the commit broke off")

    records = create_df(
        spark,
        [record("a", sec, "cpu/user", 1) for sec in (1, 2, DAY + 1)],
        "metric_records",
    )
    messages = create_messages_df(spark, make_pressure_messages("a", 1, 2))
    interrupted = Archive(f"{tmp_path}/disturbed")
    baseline = Archive(f"{tmp_path}/undisturbed")
    for archive in (interrupted, baseline):
        archive.import_records(records)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="broke off"):
        patch.setattr("memtide.sources.tables.write_partitions", write_half_and_fail)
        interrupted.merge_messages(messages)
    assert interrupted.read(spark).filter("sec = 1").isEmpty()

    next_batch = create_messages_df(spark, make_pressure_messages("b", 3))
    for archive in (interrupted, baseline):
        for batch in (messages, next_batch, messages):
            archive.merge_messages(batch)
    assert to_sorted_tuples(interrupted.read(spark)) == to_sorted_tuples(
        baseline.read(spark)
    )
    assert interrupted.read(spark).count() == 9


def test_archive_is_invariant_to_input_batching_order_and_replay(
    spark, tmp_path, awkward_dir
):
    records = read_records(spark, awkward_dir)
    messages = read_messages(spark, awkward_dir)
    archive = Archive(str(tmp_path))
    archive.merge_messages(messages.filter("msg_partition = 1"))
    archive.import_records(records)
    archive.merge_messages(messages)
    archive.import_records(records)
    archive.merge_messages(messages.filter("msg_partition = 0"))

    assert_same(archive.read(spark), run_sql(awkward_dir, ARCHIVE_UPSERT_SQL))
    deduplicated = records.drop("dstypes", "dsnames").distinct()
    assert (
        archive.unidentified.read(spark).count()
        == deduplicated.count() - deduplicated.dropna().count()
        > 0
    )
    assert not archive.quarantine.read(spark).isEmpty()


def test_upsert_shuffles_each_row_once_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**16, raising=False)
    rows = [record("busy", sec, "cpu/user", sec) for sec in range(3000)]
    archive = Archive(f"{tmp_path}/archive")
    archive.import_records(create_df(spark, rows[:2000], "metric_records"))
    with logged_tasks(spark, tmp_path) as tasks:
        archive.merge_messages(create_messages_df(spark, as_messages(rows[1000:])))

    assert 4000 <= sum(task.rows_sent for task in tasks) < 4100
    assert max(task.rows_received for task in tasks) < 500
    assert peak_scan_memory(tasks) == 0
    outcomes = to_sorted_tuples(archive.read(spark).groupBy("outcome").count())
    assert outcomes == [("inserted", 1000), ("kept", 1000), ("updated", 1000)]


def test_upsert_avoids_sampling_and_full_rescan_of_merged_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**16)
    rows = [record("busy", sec, "cpu/user", sec) for sec in range(3000)]
    tables = {
        "metric_records": rows[:2000],
        "metric_messages": as_messages(rows[1000:]),
    }
    data_dir = write_dataset(tmp_path / "data", **tables)
    archive = Archive(f"{tmp_path}/archive")
    with logged_tasks(spark, tmp_path) as import_tasks:
        archive.import_records(read_records(spark, data_dir))
    with logged_tasks(spark, tmp_path) as merge_tasks:
        archive.merge_messages(read_messages(spark, data_dir))

    assert sum(task.rows_scanned for task in import_tasks) == 2 * 2000
    assert sum(task.rows_scanned for task in merge_tasks) < 2 * 4000 + 500


def test_partition_file_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**16)
    secs = [*range(2048), *range(DAY, DAY + 500), 2 * DAY]
    rows = [record("busy", sec, "cpu/user", 1) for sec in secs]
    Archive(str(tmp_path)).import_records(create_df(spark, rows, "metric_records"))

    partition_dirs = sorted(Path(tmp_path, "values").glob("event_date=*"))
    file_row_counts = [
        [pq.read_metadata(part).num_rows for part in path.glob("part-*")]
        for path in partition_dirs
    ]
    assert [(len(counts), max(counts)) for counts in file_row_counts] == [
        (9, 256),
        (2, 256),
        (1, 1),
    ]


@pytest.mark.parametrize("counted_days", [1, 100])
def test_upsert_handles_duplicates_null_labels_and_outlier_timestamps(
    spark, tmp_path, monkeypatch, counted_days
):
    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**11)
    monkeypatch.setattr(
        "memtide.plans.archive._COUNTED_DAYS", counted_days, raising=False
    )
    secs = [-(2**50), -1, *range(0, 9 * DAY, DAY), 2**50]
    rows = [
        record("a", 0, "cpu/user", 1, time_ms=sec * 1000, dsnames=None) for sec in secs
    ]
    null_key_rows = [
        record(None, 0, "cpu/user", 1),
        record("a", 0, "cpu/user", 1, time_ms=None),
    ]
    updates = as_messages(
        record("a", 0, "cpu/user", 2, time_ms=sec * 1000) for sec in secs[1:]
    )
    archive = Archive(str(tmp_path))
    for records, messages in (([], []), ((rows + null_key_rows) * 2, updates * 2)):
        archive.import_records(create_df(spark, records, "metric_records"))
        archive.merge_messages(create_messages_df(spark, messages))

    expected = [
        (secs[0], 1, None, "kept"),
        *((sec, 2, "value", "updated") for sec in secs[1:]),
    ]
    assert (
        to_sorted_tuples(
            archive.read(spark).select("sec", "metric_value", "dsnames", "outcome")
        )
        == expected
    )
    assert archive.unidentified.read(spark).count() == 2


def test_next_merge_completes_commit_interrupted_between_file_moves(
    spark, tmp_path, monkeypatch
):
    def move_file_and_fail(*args, original_move=Folder.move_file):
        original_move(*args)
        raise OSError("the commit broke off")

    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**14)
    rows = [record("a", sec, "cpu/user", 1) for sec in range(300)]
    archive = Archive(str(tmp_path))
    archive.import_records(create_df(spark, rows[:200], "metric_records"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="broke off"):
        patch.setattr(Folder, "move_file", move_file_and_fail)
        archive.merge_messages(create_messages_df(spark, as_messages(rows[100:])))
    assert archive.read(spark).count() < 300

    archive.merge_messages(create_messages_df(spark, []))
    outcomes = to_sorted_tuples(archive.read(spark).groupBy("outcome").count())
    assert outcomes == [("inserted", 100), ("kept", 100), ("updated", 100)]


def test_corrected_orders_match_full_recomputation(spark, tmp_path, awkward_dir):
    records = read_records(spark, awkward_dir)
    table = orders_table(f"{tmp_path}/orders")
    table.replace(by_day(compute_on_time_orders(records), "signal_date"))

    correction_types = (
        correct_orders(records, table.path).select("correction").distinct()
    )

    assert to_sorted_tuples(correction_types) == [("delete",), ("insert",), ("update",)]
    expected = orders_from_records(records)
    assert to_sorted_tuples(
        table.read(spark).select(*ORDER_FIELDS)
    ) == to_sorted_tuples(expected.select(*ORDER_FIELDS))
    assert correct_orders(records, table.path).isEmpty()


def test_exported_files_contain_exactly_the_returned_lines(spark, tmp_path, small_dir):
    lines = export_lines(read_records(spark, small_dir), f"{tmp_path}/lines")
    texts = [
        part.read_text(encoding="utf-8")
        for part in Path(tmp_path, "lines").glob("part-*")
    ]
    assert sorted(
        (line,) for text in texts for line in text.splitlines()
    ) == to_sorted_tuples(lines.select("line"))


def test_backtest_logs_warning_for_invalid_settings(spark, caplog):
    candidates = create_df(
        spark, [(7, "in percent", 0.5, 95.0, 0, BLOCK)], "control_settings"
    )
    with caplog.at_level(logging.WARNING):
        results = backtest_settings(
            create_df(spark, complete_second("a", 1, 0), "metric_records"), candidates
        )
    assert results.isEmpty()
    assert "Setting 7 (in percent) is unusable: target_ratio" in caplog.text
