"""Streaming job tests across multiple batches, restarts and failures. Invalid payloads are synthetic."""

import time
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from memtide.functions.times import DAY
from memtide.sources.host_state import HostState
from memtide.sources.outputs import Quarantine
from memtide.sources.schemas import ORDER, TABLE_SCHEMAS
from memtide.sources.topics import FolderTopic
from memtide.streaming.alerts import TRANSITION_SCHEMA, AlertRule, start_alerts
from memtide.streaming.ingest import records_table, start_ingest
from memtide.streaming.late import LateRecordCounter
from memtide.streaming.latest_orders import read_latest_orders, start_latest_orders
from memtide.streaming.monitor import IntakePolicy, start_monitor
from memtide.streaming.probe import run_probe, start_probe
from memtide.streaming.replay import replay_windows
from memtide.streaming.runner import StreamOptions, drain_to_table, run_with_restarts
from memtide.streaming.watchdog import check_order_compliance, start_watchdog
from memtide.streaming.windows import detect_silences, slide_utilisation
from tests.support import (
    BLOCK,
    QUERIES,
    STATEMENTS,
    as_messages,
    assert_same,
    complete_second,
    deliver,
    create_df,
    message,
    to_timestamp,
    make_pressure_messages,
    record,
    run_sql,
    to_sorted_tuples,
)
from tests.task_log import peak_scan_memory, logged_tasks


@dataclass
class StreamHarness:
    """Manage the input, output, quarantine and checkpoint directories of a streaming job under test."""

    spark: object
    folder: str

    def __post_init__(self):
        self.inbox = FolderTopic(f"{self.folder}/in")
        self.outbox = FolderTopic(f"{self.folder}/out")
        self.quarantine = Quarantine(f"{self.folder}/quarantine")
        self.drain = StreamOptions(f"{self.folder}/checkpoint", drain=True)

    def send(self, rows, table="metric_messages"):
        deliver(self.inbox.path, rows, table)
        return self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            self.inbox.path
        )

    def monitor(self, rows, **options):
        return start_monitor(
            self.send(rows), self.outbox, self.drain, self.quarantine, **options
        ).wait()

    def orders(self):
        published_df = self.outbox.published(self.spark, ORDER).select(
            "host", "sec", "next_bytes"
        )
        return [
            (host, sec, size // BLOCK)
            for host, sec, size in to_sorted_tuples(published_df)
        ]

    def texts(self):
        return [
            text
            for (text,) in to_sorted_tuples(
                self.outbox.published(self.spark).select("message")
            )
        ]

    def late(self):
        return LateRecordCounter(self.spark, self.drain.checkpoint).total

    def set_aside(self):
        return [
            payload
            for (payload,) in to_sorted_tuples(
                self.quarantine.read(self.spark).select("msg_value")
            )
        ]


@pytest.fixture
def bench(spark, tmp_path):
    return StreamHarness(spark, str(tmp_path))


def make_heartbeat(sec):
    """Build a message from an unrelated host and plugin that only advances event time."""
    return as_messages([record("clock", sec, "cpu/user", 1)])


def test_running_monitor_closes_window_when_event_time_advances_two_seconds(bench):
    messages_df = bench.send(make_pressure_messages("a", 100) + make_heartbeat(101))
    live_options = StreamOptions(bench.drain.checkpoint, interval_ms=50)
    with start_monitor(
        messages_df, bench.outbox, live_options, bench.quarantine
    ) as job:
        job.catch_up()
        assert bench.orders() == []

        bench.send(
            make_pressure_messages("b", 100) + make_heartbeat(102) + [message("junk")]
        )
        job.catch_up()
        assert bench.texts() == ["a\t62645734912", "b\t62645734912"]
        assert bench.set_aside() == [b"junk"]

        bench.send(
            make_pressure_messages("c", 100)
            + make_pressure_messages("a", 101)
            + make_heartbeat(103)
        )
        job.catch_up()
        assert bench.orders() == [("a", 100, 114), ("a", 101, 108), ("b", 100, 114)]
        assert bench.late() == 2


def test_monitor_restores_sizes_open_windows_and_watermark_on_restart(bench):
    free_message, used_message = make_pressure_messages("a", 102)
    bench.monitor([*make_pressure_messages("a", 100), free_message])
    bench.monitor(
        [used_message, *make_pressure_messages("a", 99), *make_heartbeat(104)]
    )
    bench.monitor([])
    assert bench.late() == 2
    assert bench.orders() == [("a", 100, 114), ("a", 102, 108)]


@pytest.mark.parametrize("strict", [False, True])
def test_monitor_counts_late_records_from_all_plugins(bench, strict):
    bench.quarantine = None if strict else bench.quarantine
    bench.monitor(make_heartbeat(102))
    bench.monitor(
        make_pressure_messages("a", 100, 100, 100)
        + make_heartbeat(100) * 4
        + make_pressure_messages("a", 101)
        + make_heartbeat(101)
    )
    assert bench.late() == 10
    bench.monitor(make_heartbeat(5) + make_heartbeat(103))
    assert (bench.late(), bench.orders()) == (11, [("a", 101, 114)])


def test_late_count_matches_dropped_records_in_back_to_back_batches(spark, bench):
    for rows in (
        make_heartbeat(102),
        make_pressure_messages("a", 100),
        make_pressure_messages("b", 100),
        make_heartbeat(104),
    ):
        bench.send(rows)
        time.sleep(0.01)
    messages_df = FolderTopic(
        bench.inbox.path, {"maxFilesPerTrigger": "1"}
    ).read_stream(spark)
    start_monitor(messages_df, bench.outbox, bench.drain, bench.quarantine).wait()
    assert (bench.late(), bench.orders()) == (2, [("a", 100, 114)])


def test_monitor_writes_only_changed_sizes_to_host_state(spark, bench):
    bench.monitor(
        make_pressure_messages("a", 100)
        + make_pressure_messages("b", 100)
        + make_heartbeat(102)
    )
    bench.monitor(
        as_messages(complete_second("at its quota", 102, 2**36)) + make_heartbeat(104)
    )
    bench.monitor(make_pressure_messages("b", 104) + make_heartbeat(106))
    versions = sorted(Path(bench.drain.checkpoint, "hosts").iterdir())
    assert [spark.read.parquet(str(version)).count() for version in versions] == [2, 1]


def test_reading_that_would_overflow_order_is_quarantined_before_size_update(bench):
    free_message, overflow_message = as_messages(complete_second("a", 100, 0, -(2**63)))
    bench.monitor(
        [
            free_message,
            overflow_message,
            *make_pressure_messages("a", 101),
            *make_heartbeat(103),
        ]
    )
    assert (bench.orders(), bench.set_aside()) == (
        [("a", 101, 114)],
        [overflow_message["msg_value"]],
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (FolderTopic, "publish"),
        (HostState, "upsert"),
        (Quarantine, "append"),
        (LateRecordCounter, "add"),
    ],
)
def test_monitor_recovers_from_failure_after_any_step_without_loss_or_duplicates(
    bench, monkeypatch, owner, step
):
    bench.monitor(make_pressure_messages("a", 100) + make_heartbeat(102))
    original = getattr(owner, step)
    failures = [OSError("the machine is gone")]

    def call_then_fail_once(*args):
        original(*args)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(owner, step, call_then_fail_once)
    bench.send(
        make_pressure_messages("a", 99, 103, 104)
        + make_heartbeat(106)
        + [message("junk")]
    )
    run_with_restarts(lambda: bench.monitor([]), restarts=1, delay_s=0)

    assert not failures
    assert bench.late() == 2
    assert bench.orders() == [("a", 100, 114), ("a", 103, 108), ("a", 104, 102)]
    assert bench.set_aside() == [b"junk"]


def test_monitor_tolerates_cache_eviction_mid_batch(spark, bench, monkeypatch):
    publish = FolderTopic.publish

    def publish_and_clear_cache(*args):
        publish(*args)
        spark.catalog.clearCache()

    monkeypatch.setattr(FolderTopic, "publish", publish_and_clear_cache)
    bench.monitor(make_pressure_messages("a", 100, 101, 102))
    bench.monitor(make_pressure_messages("a", 103, 104))
    assert bench.orders() == [("a", 100, 114), ("a", 101, 108), ("a", 102, 102)]


def test_max_ahead_prevents_future_dated_record_from_advancing_watermark(bench):
    (future_message,) = as_messages(
        [record("b", 365 * DAY, "cpu/user", 1, msg_time=to_timestamp(99))]
    )
    for rows in (
        [future_message],
        make_pressure_messages("a", 100) + make_heartbeat(102),
    ):
        bench.monitor(rows, intake=IntakePolicy(max_ahead_s=60))
    assert bench.orders() == [("a", 100, 114)]
    assert bench.set_aside() == [future_message["msg_value"]]


def test_strict_monitor_fails_only_on_invalid_message(bench):
    bench.quarantine = None
    bench.monitor(make_pressure_messages("a", 100) + make_heartbeat(102))
    assert bench.orders() == [("a", 100, 114)]
    with pytest.raises(StreamingQueryException, match="junk"):
        bench.monitor([message("junk")])


def test_monitor_applies_allowed_lateness_and_mount_filter(bench):
    other_mount_records = [
        record("b", 100, "memory/free", 0),
        record("b", 100, "df/used", 1, plugin_instance="root"),
    ]
    rows = (
        make_pressure_messages("a", 100, 101)
        + as_messages(other_mount_records)
        + make_heartbeat(106)
    )
    bench.monitor(rows, intake=IntakePolicy(lateness_s=5, store_mount="ramdisk"))
    assert bench.orders() == [("a", 100, 114)]


def test_monitor_reads_each_message_once(bench):
    rows = make_pressure_messages("a", 100, 101, 102) + [message("junk")]
    progress = bench.monitor(rows).query.recentProgress
    assert sum(batch.numInputRows for batch in progress) == len(rows)


def test_stream_config_does_not_leak_into_session(spark, bench):
    original_conf = spark.conf.getAll
    bench.monitor(make_heartbeat(1))
    assert spark.conf.getAll == original_conf


def test_replay_drops_and_counts_records_for_closed_windows(spark, tmp_path):
    on_time_rows = [record("a", sec, "memory/free", sec) for sec in (10, 11, 12)]
    delayed_rows = [
        record("a", sec, "memory/free", -sec, msg_time=to_timestamp(20))
        for sec in (10, 10, 11)
    ]
    records_df = create_df(
        spark,
        [*on_time_rows, *delayed_rows, record("b", 20, "cpu/user", 1)],
        "metric_records",
    )
    windows_df, dropped_count = replay_windows(records_df, str(tmp_path), deliveries=2)
    assert to_sorted_tuples(windows_df.select("sec", "records", "free_bytes")) == [
        (10, 1, 10),
        (11, 2, -11),
        (12, 1, 12),
    ]
    assert dropped_count == 2


def test_ingest_deduplicates_messages_regardless_of_lateness(spark, bench):
    table = records_table(f"{bench.folder}/records")
    initial_messages = [*make_heartbeat(5), message("junk")]
    for rows in (
        initial_messages * 2,
        make_heartbeat(40 * DAY),
        [*initial_messages, *make_heartbeat(5)],
    ):
        start_ingest(bench.send(rows), table, bench.quarantine, bench.drain).wait()
    assert to_sorted_tuples(table.read(spark).select("time_ms")) == [
        (5000,),
        (5000,),
        (40_000 * DAY,),
    ]
    assert bench.set_aside() == [b"junk"]


def test_ingest_does_not_rescan_or_buffer_backlog_at_decoded_size(
    spark, bench, monkeypatch
):
    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**18, raising=False)
    table = records_table(f"{bench.folder}/records")
    backlog = make_pressure_messages("a", *range(4000))
    with logged_tasks(spark, bench.folder) as tasks:
        start_ingest(
            bench.send(backlog + backlog[:50]), table, bench.quarantine, bench.drain
        ).wait()

    assert max(task.bytes_scanned for task in tasks) < 50 * len(backlog)
    assert max(task.rows_received for task in tasks) < 1500
    assert peak_scan_memory(tasks) == 0
    assert table.read(spark).count() == len(backlog)
    assert not list(Path(bench.drain.checkpoint, "judged").iterdir())


@pytest.mark.parametrize(
    "name", ["ingest_messages_stream", "latest_signal_upsert_stream"]
)
def test_result_matches_sql_with_one_file_per_micro_batch(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("memtide.sources.dataset._PORTION_BYTES_PER_TASK", 1)
    assert_same(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, STATEMENTS[name])
    )


def test_older_order_never_replaces_a_newer_one(spark, bench):
    path = f"{bench.folder}/table"
    batches = [
        {"junk": 1},
        {"a\t1": 5, "b\t2": 5},
        {"a\t3": 4, "b\t4": 6, "b\tjunk": 7},
    ]
    for batch in batches:
        rows = [
            message(text, msg_time=to_timestamp(sec)) for text, sec in batch.items()
        ]
        start_latest_orders(
            bench.send(rows), path, bench.quarantine, bench.drain
        ).wait()
    assert to_sorted_tuples(
        read_latest_orders(spark, path).select("host", "evict_bytes")
    ) == [("a", 1), ("b", 4)]
    assert bench.set_aside() == [b"b\tjunk", b"junk"]


def test_alert_streak_and_state_persist_across_restarts(spark, bench):
    rule = AlertRule(streak=3, pressure_bytes=10, relief_bytes=20)
    for start_sec, free_readings in (
        (0, [0, 15, 0, 0]),
        (10, [-1, 0, 0]),
        (20, [15, 0, 0, 0, 20]),
    ):
        rows = [
            record("a", start_sec + index, "memory/free", free_bytes)
            for index, free_bytes in enumerate(free_readings)
        ]
        records_df = bench.send(
            [*rows, record("b", start_sec + 9, "cpu/user", 1)], "metric_records"
        )
        start_alerts(records_df, bench.outbox, bench.drain, rule).wait()
    published_df = bench.outbox.published(spark, TRANSITION_SCHEMA)
    assert to_sorted_tuples(published_df.select("sec", "message")) == [
        (11, "a\traised"),
        (24, "a\tcleared"),
    ]


def test_watchdog_keeps_pending_orders_across_restarts_and_evaluates_each_once(
    spark, bench
):
    orders_topic = FolderTopic(f"{bench.folder}/orders")
    deliver(
        orders_topic.path,
        [message(text, msg_time=to_timestamp(100)) for text in ("a\t5", "z\t7")],
        "trial_signals",
    )

    def run_watchdog(*records):
        compliance_df = check_order_compliance(
            orders_topic.read_stream(spark), bench.send(records, "trial_records")
        )
        start_watchdog(compliance_df, bench.outbox, bench.drain).wait()
        return bench.texts()

    assert run_watchdog(record("a", 101, "df/used", 2**40)) == []
    assert (
        run_watchdog(
            record("a", 110, "df/used", 2**39), record("b", 111, "cpu/user", 1)
        )
        == []
    )
    for sec in (112, 200):
        assert run_watchdog(record("b", sec, "cpu/user", 1)) == [
            "a\t100\t5\tshrinking",
            "z\t100\t7\tunobserved",
        ]


def test_silence_is_reported_once_without_waiting_for_host_to_resume(bench):
    def run_silence_detection(*events):
        rows = [record(host, sec, "cpu/user", 1) for host, sec in events]
        return to_sorted_tuples(
            drain_to_table(
                detect_silences(bench.send(rows, "metric_records")), bench.folder
            )
        )

    assert run_silence_detection(("a", 0), ("a", 30), ("b", 61)) == []
    assert run_silence_detection(("b", 62)) == [("a", 0, 30, 2)]
    assert run_silence_detection(("a", 63)) == [("a", 0, 30, 2)]


def test_sliding_window_is_appended_once_when_it_closes(bench):
    def run_sliding_windows(row):
        windows_df = slide_utilisation(
            bench.send([row], "metric_records"), length_s=14, every_s=7
        )
        return to_sorted_tuples(
            drain_to_table(windows_df, bench.folder).select("start_sec", "readings")
        )

    assert run_sliding_windows(record("a", 8, "memory/free", 0)) == []
    assert run_sliding_windows(record("b", 21, "cpu/user", 1)) == [(0, 1)]
    assert run_sliding_windows(record("b", 22, "cpu/user", 1)) == [(0, 1), (7, 1)]


def test_probe_is_rate_limited(spark, bench):
    start_time = time.monotonic()
    run_probe(spark, bench.outbox, bench.drain.checkpoint, count=4)
    assert time.monotonic() - start_time >= 1
    assert bench.texts() == [f"Element - {number}" for number in range(4)]


def test_probe_resumes_after_failure_and_is_idempotent_once_complete(
    spark, bench, monkeypatch
):
    publish = FolderTopic.publish

    def fail_after_third_batch(topic, batch_df, batch_id):
        publish(topic, batch_df, batch_id)
        if batch_id == 2:
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTopic, "publish", fail_after_third_batch)
        run_probe(spark, bench.outbox, bench.drain.checkpoint, count=6)
    for _ in range(2):
        run_probe(spark, bench.outbox, bench.drain.checkpoint, count=6)
        assert bench.texts() == [f"Element - {number}" for number in range(6)]


@pytest.mark.parametrize("pause_ms", [0, 200])
def test_probe_starts_new_run_when_count_changes(spark, bench, pause_ms):
    for count in (2, 4):
        run_probe(spark, bench.outbox, bench.drain.checkpoint, count, pause_ms)
    assert bench.texts() == [f"Element - {number}" for number in (0, 0, 1, 1, 2, 3)]


def test_probe_without_count_runs_until_stopped(spark, bench):
    with start_probe(spark, bench.outbox, bench.drain.checkpoint, pause_ms=50) as job:
        deadline = time.monotonic() + 60
        while len(job.query.recentProgress) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        assert job.query.isActive
    assert {f"Element - {number}" for number in range(20)} <= set(bench.texts())
