"""Check each exact report against hand-computed results on small synthetic inputs covering ties and boundaries."""

import uuid

import pytest

from memtide.functions.times import DAY, HOUR
from memtide.settings import STANDARD
from tests.support import (
    BLOCK,
    QUERIES,
    QUOTA,
    as_messages,
    complete_second,
    message,
    to_timestamp,
    record,
    to_sorted_tuples,
    write_dataset,
)

PRESSURE = STANDARD.pressure_bytes
TARGET = STANDARD.target_free_bytes
RELIEF = STANDARD.relief_bytes

# Maps a store size change, in blocks, to the free memory at which the controller applies it.
FREE_FOR_STEP = {-6: 0, -1: PRESSURE, 0: PRESSURE + 1, 1: RELIEF}
CPU_SERIES = ("a", "cpu", "", "cpu", "user")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        return to_sorted_tuples(
            QUERIES[name](spark, write_dataset(tmp_path / uuid.uuid4().hex, **tables))
        )

    return run_report


def steps(host, blocks_by_second):
    """Build records that trigger the given steps on a full store, so each order requests quota minus target size."""
    adjustments = blocks_by_second.items()
    record_groups = (
        complete_second(host, sec, FREE_FOR_STEP[step], QUOTA)
        for sec, step in adjustments
    )
    return [row for group in record_groups for row in group]


def make_free_memory_records(host, values_by_second):
    return [
        record(host, sec, "memory/free", value)
        for sec, value in values_by_second.items()
    ]


def cpu(sec, value=1, host="a", **overrides):
    return record(host, sec, "cpu/user", value, **overrides)


def with_duplicated_offsets(rows, partition=0):
    """Assign sequential offsets starting at 0, then duplicate every row."""
    return [
        {**row, "msg_partition": partition, "msg_offset": offset}
        for offset, row in enumerate(rows)
    ] * 2


def make_rack_profiles(**racks):
    return [(host, rack, None, None) for host, rack in racks.items()]


def order(host, blocks, sec):
    return message(f"{host}\t{blocks * BLOCK}", msg_time=to_timestamp(sec))


def test_size_history(report):
    rows = [
        cpu(3),
        *steps("a", {5: -1, 6: 0, 9: 1, 10: 1}),
        *steps("b", {5: -6}),
        cpu(7, host="c"),
    ]
    assert report("size_history", metric_records=rows) == [
        ("a", 3, 5, QUOTA),
        ("a", 5, 9, 119 * BLOCK),
        ("a", 9, None, QUOTA),
        ("b", 5, None, 114 * BLOCK),
        ("c", 7, None, QUOTA),
    ]


def test_top_shrinking_hosts(report):
    rows = [row for host in "jihgfedcbaZ" for row in steps(host, {0: -1})]
    rows += steps("z", {1: -6, 2: 1, HOUR - 1: -1, HOUR: -1})
    assert report("top_shrinking_hosts", metric_records=rows) == [
        (0, 1, "z", 7 * BLOCK, 2, 6 * BLOCK),
        *((0, rank, host, BLOCK, 1, BLOCK) for rank, host in enumerate("Zabcdefgh", 2)),
        (HOUR, 1, "z", BLOCK, 1, 7 * BLOCK),
    ]


def test_rack_store_capacity(report):
    rows = [
        *steps("a", dict.fromkeys(range(40, 60), -6)),
        cpu(DAY),
        cpu(59, host="b"),
        *steps("b", {60: -1}),
    ]
    rows.append(cpu(0, host="c"))
    assert report(
        "rack_store_capacity",
        metric_records=rows,
        host_profiles=make_rack_profiles(a="r", b="r"),
    ) == [
        ("r", 0, 2, QUOTA, 1, 1),
        ("r", 60, 1, 119 * BLOCK, 1, 0),
        ("r", DAY, 1, 0, 1, 1),
        ("unknown", 0, 1, QUOTA, 0, 0),
    ]


def test_store_quota_check(report):
    capacities = {"tied": [9, 7, 9, 7, 0], "standard": [QUOTA], "unlisted": [5]}
    rows = [
        record(host, sec, metric, value)
        for host, sizes in capacities.items()
        for sec, size in enumerate(sizes)
        for metric, value in (("df/used", 1), ("df/free", size - 1))
    ]
    rows.append(record("standard", 0, "df/used", 99, plugin_instance="root"))
    profiles = [("tied", None, None, 7), ("standard", None, None, BLOCK)]
    assert report("store_quota_check", metric_records=rows, host_profiles=profiles) == [
        ("standard", 1, QUOTA, 1, BLOCK, "mismatch", True),
        ("tied", 4, 7, 2, 7, "match", False),
        ("unlisted", 1, 5, 1, None, "unknown", False),
    ]


def test_gate_outcomes(report):
    rows = [cpu(0), *complete_second("a", 1, -1, -1), *complete_second("a", 2, 0, -1)]
    rows += make_free_memory_records("a", {3: 0, 4: 0})
    rows += [*steps("a", {5: 0, 6: 1, 7: -1}), *complete_second("a", 8, RELIEF - 1)]
    assert report("gate_outcomes", metric_records=rows * 2) == [("a", 9, 2, 3, 2, 1, 1)]


def test_controller_stability(report):
    rows = [
        *steps("a", {**dict.fromkeys(range(21), -6), 30: 1, 31: -1}),
        cpu(40),
        *steps("resting", {0: 1}),
    ]
    assert report("controller_stability", metric_records=rows) == [
        ("a", 22, 21, 2, 20, 122 * BLOCK, 11 + 10)
    ]


def test_eviction_response(report):
    rows = [*steps("a", {0: -1, 1: -1, 2: -1}), *complete_second("a", 30, RELIEF, -1)]
    rows += complete_second("a", 61, PRESSURE + 1, QUOTA + 5)
    assert report("eviction_response", metric_records=rows) == [
        ("a", 0, BLOCK, None, None),
        ("a", 1, 2 * BLOCK, 60, -5),
        ("a", 2, 3 * BLOCK, 59, -5),
    ]


def test_late_records_and_lateness_allowance_sweep(report):
    rows = with_duplicated_offsets(
        [cpu(10, host=None), cpu(9), cpu(8), cpu(5, host=None), cpu(4, host="b")]
    )
    rows += with_duplicated_offsets([cpu(0)], partition=1)
    assert report("late_records", metric_records=rows) == [
        (0, 2, "a", 8, 10, 2),
        (0, 3, None, 5, 10, 5),
        (0, 4, "b", 4, 10, 6),
    ]
    sweep = report("lateness_allowance_sweep", metric_records=rows)
    assert sweep[:5] == [
        (0, 0, 5, 4, 2),
        (0, 1, 5, 3, 2),
        (0, 2, 5, 2, 1),
        (0, 5, 5, 1, 1),
        (0, 10, 5, 0, 0),
    ]
    assert sweep[8:] == [
        (1, allowance, 1, 0, 0) for allowance in (0, 1, 2, 5, 10, 30, 60, 300)
    ]


def test_watermark_progress(report):
    arrivals = [(5, 10, 0.9), (3, 10, 1), (3, 2, 2), (3, 20, 10 * DAY)]
    rows = [
        cpu(sec, msg_partition=partition, msg_time=to_timestamp(msg_sec))
        for partition, sec, msg_sec in arrivals
    ]
    assert report("watermark_progress", metric_records=rows) == [
        (0, 1, 9, 9, 5),
        (1, 2, 9, 9, 3),
        (2, 2, 9, 9, 3),
        (10 * DAY, 2, 9, 19, 5),
    ]


def test_clock_offsets(report):
    rows = with_duplicated_offsets(
        [cpu(100, msg_time=to_timestamp(100 + lag)) for lag in (-1.5, -1, 1.9, 2)]
    )
    assert report("clock_offsets", metric_records=rows) == [
        ("a", 4, -2, -1, 2, 2, 1, 1)
    ]


def test_topic_offset_audit(report):
    payloads = {5: "x", 6: "x", 8: "", 12: "", 13: None, 14: None, 15: "X"}
    rows = [message(payload, msg_offset=offset) for offset, payload in payloads.items()]
    assert report("topic_offset_audit", metric_messages=[*rows, rows[1]]) == [
        (0, 8, 7, 5, 15, 2, 4, 3, 1)
    ]


def test_probe_delivery_audit(report):
    rows = with_duplicated_offsets(
        [message(f"Element - {seq_num}") for seq_num in (2, 5, 3, 3, "0 ", 0, "00", 1)]
    )
    actual = report("probe_delivery_audit", probe_messages=rows)
    assert actual == [(0, 0, 4, 5, 3, 1, 2), (0, 5, 3, 1, 0, 1, 0)]


def test_signal_log_audit(report):
    sizes = ["-0", -1, -1, QUOTA, QUOTA + 1, "1" * 19, "5\n"]
    rows = [
        message(f"a\tb\t{size}", msg_time=to_timestamp(HOUR - 0.001)) for size in sizes
    ]
    assert report(
        "signal_log_audit",
        signal_messages=with_duplicated_offsets([*rows, order("", 1, HOUR)]),
    ) == [
        ("", HOUR, 1, 0, 0, 0, BLOCK),
        ("a\tb", 0, 5, 1, 2, 1, QUOTA + 1),
    ]


def test_heavy_senders(report):
    keys = [*[""] * 4, *["a"] * 195, "A", *[None] * 50]
    rows = [message("x", msg_key=key) for key in keys]
    assert report("heavy_senders", metric_messages=rows) == [
        ("", 4, 200),
        ("a", 195, 200),
    ]


def test_strict_decode_check(report):
    (valid,) = as_messages([cpu(0)])
    rows = with_duplicated_offsets([valid, message("x"), valid, message(None)])
    rows += with_duplicated_offsets([valid], partition=1) + with_duplicated_offsets(
        [message("")], partition=2
    )
    actual = report("strict_decode_check", metric_messages=rows)
    assert actual == [(0, 4, 2, 1, 1), (1, 1, 0, None, 1), (2, 1, 1, 0, 0)]


def test_series_catalog(report):
    rows = [
        cpu(9, 1),
        cpu(9, 2, dstypes=None, interval_s=3.0),
        cpu(4, 3, msg_time=to_timestamp(99)),
    ]
    rows += make_free_memory_records("a", {1: 7})
    assert report(
        "series_catalog",
        metric_records=with_duplicated_offsets([*rows, cpu(20, metric_type=None)]),
    ) == [
        (*CPU_SERIES, 3, 2, 4, 9, 2, None, 3.0, False),
        ("a", "memory", "", "memory", "free", 1, 1, 1, 1, 7, "gauge", 1.0, True),
    ]


def test_reporting_gaps(report):
    intervals = [(0, 0.5), (2, 0.0), (5, 1.0), (5, 2.5), (10, 2.5), (16, 1.0)]
    rows = [cpu(sec, -1, interval_s=interval) for sec, interval in intervals]
    assert report("reporting_gaps", metric_records=rows) == [
        (*CPU_SERIES, 2, 5, 3, 1.0),
        (*CPU_SERIES, 10, 16, 6, 2.5),
    ]


def test_conflicting_readings(report):
    rows = with_duplicated_offsets(
        [
            cpu(1, 5),
            cpu(1, 5),
            cpu(2, 9),
            cpu(2, 4, msg_time=to_timestamp(3)),
            cpu(2, -1),
            cpu(2, 9),
        ]
    )
    assert report("conflicting_readings", metric_records=rows) == [
        (*CPU_SERIES, 2, 4, 3, -1, 9, 4)
    ]


def test_counter_rates(report):
    values = {0: 2**60, 2: 2**60 + 1, 3: 7, DAY: 7}
    rows = [
        *(cpu(sec, value, dstypes="derive") for sec, value in values.items()),
        cpu(2, 0),
    ]
    assert report("counter_rates", metric_records=rows) == [
        (*CPU_SERIES, 2, 2, False, 1, 0.5),
        (*CPU_SERIES, 3, 1, True, None, None),
        (*CPU_SERIES, DAY, DAY - 3, False, 0, 0.0),
    ]


def test_memory_rollup(report):
    rows = make_free_memory_records(
        "a", {58: PRESSURE + 2, 59: PRESSURE, 60: PRESSURE + 7, 61: -1}
    )
    overall_stats = (0, 3, PRESSURE, PRESSURE + 7, PRESSURE + 3, PRESSURE + 7, 1)
    assert report("memory_rollup", metric_records=rows) == [
        ("a", "day", *overall_stats),
        ("a", "hour", *overall_stats),
        ("a", "minute", 0, 2, PRESSURE, PRESSURE + 2, PRESSURE + 1, PRESSURE, 1),
        ("a", "minute", 60, 1, *[PRESSURE + 7] * 4, 0),
    ]


def test_memory_trends(report):
    trends = {
        "just": (1_000_000, 10),
        "slow": (999_999, 10),
        "few": (2_000_000, 9),
        "spent": (2_000_000, 10),
    }
    rows = [
        row
        for host, (decline_rate, count) in trends.items()
        for row in make_free_memory_records(
            host, {DAY + sec: 12_000_000 - decline_rate * sec for sec in range(count)}
        )
    ]
    assert report("memory_trends", metric_records=rows) == [
        ("just", DAY, 10, -1e6, 3_000_000, 3.0),
        ("spent", DAY, 10, -2e6, -6_000_000, 0.0),
    ]


def test_free_memory_spikes(report):
    rows = make_free_memory_records(
        "a",
        {0: 0, 2: 2**32, 4: 0, 10: 0, 11: 2**32 - 1, 12: 0, 20: 0, 23: 2**40, 24: 0},
    )
    rows += make_free_memory_records("even", {0: 0, 1: 2**33, 2: 2**33, 3: 5})
    assert report("free_memory_spikes", metric_records=rows) == [
        ("a", 2, 2**32, 0, 2),
        ("even", 0, 0, 2**33, 2),
        ("even", 1, 2**33, 5, 3),
        ("even", 2, 2**33, 5, 3),
        ("even", 3, 5, 2**33, 2),
    ]


def test_gap_filled_readings_and_eviction_signals(report):
    rows = [
        *make_free_memory_records("a", {0: 0, 9: -1}),
        record("a", 9, "df/used", QUOTA),
    ]
    filled = report("readings_gap_filled", metric_records=rows)
    assert filled == [("a", 9, 0, QUOTA, 9, 0), ("a", 10, 0, QUOTA, 10, 1)]
    assert report("eviction_signals_gap_filled", metric_records=rows) == [
        ("a", 9, 114 * BLOCK, 6 * BLOCK, 9),
        ("a", 10, 108 * BLOCK, 12 * BLOCK, 10),
    ]


def test_reclaimable_cache_audit(report):
    rows = steps("a", {0: -6, 1: -6})
    rows += [
        record("a", 0, "memory/cached", TARGET),
        record("a", 1, "memory/cached", -1),
    ]
    actual = report("reclaimable_cache_audit", metric_records=rows)
    assert actual == [("a", 2, 2, 111 * BLOCK, 1, 117 * BLOCK)]


def test_inventory_reconciliation(report):
    rows = [cpu(5, host=host) for host in ("a", "A ", "new")]
    tables = {
        "host_profiles": make_rack_profiles(a="r", quiet="r"),
        "saved_sizes": [("a", 0, 1), ("old", BLOCK, 1)],
    }
    assert report("inventory_reconciliation", metric_records=rows, **tables) == [
        ("A ", "misspelt", "a", 5, None),
        ("a", "ok", "a", 5, 0),
        ("new", "unlisted", None, 5, None),
        ("old", "retired", None, None, BLOCK),
        ("quiet", "silent", "quiet", None, None),
    ]


def test_collection_path_agreement(report):
    records = [cpu(0), cpu(1, 9), cpu(1, 5), cpu(2, 5)]
    messages = as_messages([cpu(1, 5), cpu(2, 8), cpu(3), cpu(4)])
    actual = report(
        "collection_path_agreement", metric_records=records, metric_messages=messages
    )
    assert actual == [("a", "cpu", 1, 2, 1, 1, 3.0)]


def test_eviction_signals_on_time(report):
    rows = with_duplicated_offsets(
        [cpu(10, host=None), *steps("a", {8: -6, 9: -1})]
    ) + with_duplicated_offsets(steps("a", {0: -1}), 1)
    actual = report("eviction_signals_on_time", metric_records=rows)
    assert actual == [("a", 0, 119 * BLOCK, BLOCK), ("a", 9, 118 * BLOCK, 2 * BLOCK)]


def test_eviction_signals_host_limits(report):
    # With twice the total memory and no free memory, the correction is 13.25 blocks.
    profiles = [
        ("large", None, 2 * STANDARD.total_bytes, 21 * BLOCK - 1),
        ("unset", None, 0, None),
    ]
    rows = [
        row for host in ("large", "unset") for row in complete_second(host, 0, 0, 0)
    ]
    assert report(
        "eviction_signals_host_limits", metric_records=rows, host_profiles=profiles
    ) == [
        ("large", 0, 20 * BLOCK, 7 * BLOCK, 33 * BLOCK),
        ("unset", 0, QUOTA, 114 * BLOCK, 126 * BLOCK),
    ]


def test_mount_mixup_audit(report):
    rows = [
        *steps("mount", {0: -1, 1: -1}),
        record("mount", 0, "df/used", QUOTA - 5, plugin_instance="root"),
    ]
    rows += [
        *steps("percent", {0: 0}),
        record("percent", 0, "memory/free", 4, metric_type="percent"),
    ]
    assert report("mount_mixup_audit", metric_records=rows) == [
        ("mount", 0, 119 * BLOCK, BLOCK + 5, 119 * BLOCK, BLOCK),
        ("percent", 0, 114 * BLOCK, 6 * BLOCK, None, None),
    ]


def test_pressure_episodes(report):
    rows = make_free_memory_records(
        "a", {0: PRESSURE, 3: -1, 5: 7, 6: 7, 12: 1, 13: PRESSURE + 1, 14: 2}
    )
    actual = report("pressure_episodes", metric_records=rows)
    assert actual == [
        ("a", 0, 6, 3, 7, 5),
        ("a", 12, 12, 1, 1, 12),
        ("a", 14, 14, 1, 2, 14),
    ]


def test_rack_pressure_peaks(report):
    pressure_secs = {"a": [0, 5, 20, 23], "b": [5, 8, 21, 22], "x": [0, 5], "y": [6]}
    rows = [
        row
        for host, secs in pressure_secs.items()
        for row in make_free_memory_records(host, dict.fromkeys(secs, 0))
    ]
    actual = report(
        "rack_pressure_peaks",
        metric_records=rows,
        host_profiles=make_rack_profiles(a="r", b="r", x=None),
    )
    assert actual == [("r", 4, 2, 2, 5, 3), ("unknown", 2, 2, 1, 0, 0)]


def test_dead_band_tuning(report):
    free_bytes_by_host = {
        "edgy": [PRESSURE, RELIEF] * 2,
        "once": [0, *[QUOTA] * 29],
        "wild": [0, QUOTA] * 2,
    }
    rows = [
        row
        for host, values in free_bytes_by_host.items()
        for sec, free in enumerate(values)
        for row in complete_second(host, sec, free)
    ]
    assert report("dead_band_tuning", metric_records=rows) == [
        ("edgy", 4, 5 * 2**28, True, 0, 0),
        ("once", 30, 0, True, 2, 1),
        ("wild", 4, 16 * 2**28, False, 4, 3),
    ]


def test_signal_delivery_audit(report):
    rows = steps("a", {0: -1, 1: -1, 2: 1, 3: -6})
    signals = [
        order("a", 1, 3.9),
        order("a", 1, 4),
        order("a", 1, 5),
        order("a", 2, 61),
        order("a", 7, 64),
    ]
    assert report(
        "signal_delivery_audit",
        trial_records=rows,
        trial_signals=with_duplicated_offsets(signals),
    ) == [
        ("a", 0, BLOCK, "delivered", 1, 3, False),
        ("a", 1, 2 * BLOCK, "delivered", 1, 60, True),
        ("a", 2, BLOCK, "doubled", 2, 2, False),
        ("a", 3, 7 * BLOCK, "lost", 0, None, False),
        ("a", 62, 7 * BLOCK, "unexpected", 1, 2, False),
    ]


def test_fixed_store_comparison(report):
    # Headroom two blocks below the fixed store size is just enough to count as memory pressure.
    baseline = [10 * BLOCK]
    headroom_by_host = {
        "a": [*baseline * 99, 8 * BLOCK],
        "b": [*baseline * 98, 9 * BLOCK - 1],
        "c": [-2 * BLOCK],
    }
    rows = [
        row
        for host, values in headroom_by_host.items()
        for sec, headroom in enumerate(values)
        for row in complete_second(host, sec, TARGET + headroom - 5, 5)
    ]
    assert report("fixed_store_comparison", trial_records=rows) == [
        ("a", 100, 10 * BLOCK, 5.0, 0, 1),
        ("b", 99, 8 * BLOCK, 5.0, 0, 0),
        ("c", 1, 0, 5.0, 1, 1),
    ]


def test_order_watchdog(report):
    sizes = {
        "met": {10: 119 * BLOCK},
        "slow": {0: QUOTA, 5: QUOTA - 1},
        "deaf": {3: QUOTA, 11: 0},
        "mute": {-1: 0, 2: -1},
    }
    rows = [
        record(host, sec, "df/used", size)
        for host in sizes
        for sec, size in sizes[host].items()
    ]
    signals = [order(host, 1, 0.9) for host in sizes]
    signals += [order("met", 0, 0), order("met", 1, 1), order("met", 1, 12)]
    assert report(
        "order_watchdog_stream",
        trial_records=rows,
        trial_signals=with_duplicated_offsets(signals),
    ) == [
        (0, 0, "met", 0, BLOCK, 119 * BLOCK, 119 * BLOCK, "met"),
        (0, 1, "slow", 0, BLOCK, QUOTA, QUOTA - 1, "shrinking"),
        (0, 2, "deaf", 0, BLOCK, QUOTA, QUOTA, "ignored"),
        (0, 3, "mute", 0, BLOCK, None, None, "unobserved"),
    ]
