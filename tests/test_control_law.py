"""Test the control law against known values and a NumPy float32 reference implementation."""

import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from memtide.functions.control_law import ControlLaw
from memtide.operators.controller import orders_from_records, trace_sizes
from memtide.operators.sweep import sweep_settings
from memtide.plans.control import compute_control_steps, aggregate_window_readings
from memtide.settings import STANDARD, ControlSettings
from tests.support import (
    BLOCK,
    QUOTA,
    complete_second,
    correction,
    create_df,
    to_timestamp,
    sort_rows,
    record,
    sequential_sizes,
    to_sorted_tuples,
)

SECONDS_SCHEMA = "host STRING, sec BIGINT, free_bytes BIGINT, df_used_bytes BIGINT"

# Expected (free_bytes, passes_gate, delta_bytes, step_blocks, under_pressure) rows.
KNOWN_STEPS = [
    (-5, True, 3557896960, -6, True),
    (0, True, 3557888256, -6, True),
    (1000000000, True, 3009149952, -5, True),
    (5686245888, True, 541363712, -1, True),
    (5686245889, False, 541363712, -1, True),
    (6759987712, False, 4029, 0, True),
    (7833729535, False, -532379296, 1, False),
    (7833729536, True, -532379296, 1, False),
    (10000000000, True, -1579140352, 3, False),
    (67599861760, True, -16010492928, 30, False),
    (135199723520, True, 0, 1, False),
]


def create_records_df(spark, free_values):
    rows = [
        row
        for sec, free in enumerate(free_values)
        for row in complete_second("a", sec, free)
    ]
    return create_df(spark, rows, "metric_records")


def generate_random_readings(rng, count):
    """Yield sorted (sec, free, df_used) readings that drive a store to its minimum and maximum size."""
    sec, free = -count, 0
    for _ in range(count):
        sec += rng.choice([1, 1, 1, 2, 40])
        if rng.random() < 0.06:
            free = rng.choice([0, 0, 3 * 10**9, 6 * 10**9, 9 * 10**9, 60 * 10**9])
        (reading,) = rng.choices([free + rng.randrange(10**9), -1, None], [20, 1, 1])
        yield sec, reading, rng.randrange(2 * QUOTA)


def test_control_steps_match_known_values(spark):
    steps = compute_control_steps(
        create_records_df(spark, [-1, *(step[0] for step in KNOWN_STEPS)])
    )
    columns = (
        "free_bytes",
        "passes_gate",
        "delta_bytes",
        "step_blocks",
        "under_pressure",
    )
    assert to_sorted_tuples(steps.select(*columns)) == KNOWN_STEPS


def test_optimised_plan_preserves_single_precision(spark):
    rng = random.Random(0)
    free_values = [rng.randrange(STANDARD.total_bytes) for _ in range(10_000)]
    free_values += [rng.randrange(-(2**50), 2**50) for _ in range(1000)]
    steps = compute_control_steps(create_records_df(spark, free_values)).select(
        "free_bytes", "utilisation", "delta_bytes"
    )
    assert to_sorted_tuples(steps) == sort_rows(
        (free, *correction(free)) for free in free_values
    )


def test_single_host_orders_match_known_values(spark):
    readings = [
        (0, 5),
        (0, 5),
        (67599861760, 5),
        (67599861760, 5),
        (6759987712, 5),
        (1000000000, 60),
    ]
    rows = []
    for sec, (free, used_gb) in enumerate(readings):
        rows += complete_second("a", sec, free, used_gb * 10**9)
    orders = orders_from_records(create_df(spark, rows, "metric_records"))
    assert to_sorted_tuples(orders.select("sec", "next_bytes", "evict_bytes")) == [
        (0, 114 * BLOCK, 62645734912),
        (1, 108 * BLOCK, 65866960384),
        (2, QUOTA, 0),
        (5, 115 * BLOCK, 7108864000),
    ]


def test_extreme_readings_produce_valid_size_but_raise_on_order_overflow(spark):
    extremes = [-(2**63), 2**63 - 1]
    rows = [
        row
        for sec, value in enumerate(extremes)
        for row in complete_second("a", sec, value, value)
    ]
    orders = orders_from_records(create_df(spark, rows, "metric_records"))
    assert to_sorted_tuples(orders.select("sec", "next_bytes")) == [(0, 0)]
    with pytest.raises(SparkRuntimeException, match=f"store of {extremes[0]} bytes"):
        orders.collect()


def test_latest_reading_is_selected_by_time_then_partition_then_offset(spark):
    arrivals = {1: (5, 9, 9), 2: (6, 0, 9), 3: (6, 1, 1), 4: (6, 1, 2)}
    rows = [
        record(
            "a",
            5,
            "memory/free",
            value,
            msg_time=to_timestamp(sec),
            msg_partition=partition,
            msg_offset=offset,
        )
        for value, (sec, partition, offset) in arrivals.items()
    ]
    rows += [
        record("a", 5, "swap/free", 9, msg_time=to_timestamp(7)),
        record("a", 6, "cpu/user", 1),
    ]
    assert to_sorted_tuples(
        aggregate_window_readings(create_df(spark, rows[::-1], "metric_records"))
    ) == [
        ("a", 5, 4, STANDARD.total_bytes - 4, -1, 0, -1),
        ("a", 6, -1, 0, -1, 0, -1),
    ]


@pytest.mark.parametrize("span", [1, 7, 100, 100_000])
def test_chunked_sizes_match_sequential_reference(spark, span):
    rng = random.Random(span)
    initial_sizes = {
        "new": None,
        "empty": 0,
        "uneven": 5 * BLOCK + 123,
        "too large": 2 * QUOTA,
        "negative": -BLOCK,
    }
    rows_by_host = {
        host: list(generate_random_readings(rng, 400)) for host in initial_sizes
    }
    readings = create_df(
        spark,
        [(host, *row) for host in rows_by_host for row in rows_by_host[host]],
        SECONDS_SCHEMA,
    )
    saved_sizes = create_df(
        spark, list(initial_sizes.items())[1:], "host STRING, size_bytes BIGINT"
    )
    law = ControlLaw.of(STANDARD)

    trace = trace_sizes(readings, law, saved_sizes=saved_sizes, span=span).filter(
        law.acts()
    )

    expected = [
        (host, *step)
        for host in rows_by_host
        for step in sequential_sizes(rows_by_host[host], size=initial_sizes[host])
    ]
    assert {0, QUOTA} <= {step[3] for step in expected}
    assert to_sorted_tuples(
        trace.select("host", "sec", "prev_bytes", "next_bytes", "evict_bytes")
    ) == sort_rows(expected)


@pytest.mark.parametrize("span", [3, 50, 100_000])
def test_sweep_metrics_match_sequential_reference_for_each_candidate(spark, span):
    rows = list(generate_random_readings(random.Random(span), 600))
    candidates = {
        -1: STANDARD,
        2**40: ControlSettings(dead_band_bytes=0),
        3: ControlSettings(gain=2.0, target_ratio=0.9, block_bytes=3),
        4: ControlSettings(total_bytes=2**36, quota_bytes=8 * BLOCK),
    }
    complete_count = sum(free not in (None, -1) for _, free, _ in rows)
    expected = []
    for setting_id, settings in candidates.items():
        steps = list(sequential_sizes(rows, settings))
        orders = [
            (after < before, evict)
            for _, before, after, evict in steps
            if after != before
        ]
        reversals = np.count_nonzero(np.diff([is_shrink for is_shrink, _ in orders]))
        sizes = [after for _, _, after, _ in steps]
        max_evict_bytes = max(evict for _, evict in orders)
        counts = (complete_count, len(steps), len(orders), reversals)
        expected.append(
            (setting_id, "a", *counts, min(sizes), sizes[-1], max_evict_bytes)
        )

    readings = create_df(spark, [("a", *row) for row in rows], SECONDS_SCHEMA)
    assert to_sorted_tuples(sweep_settings(readings, candidates, span)) == sort_rows(
        expected
    )


def test_standard_settings_dead_band():
    assert STANDARD.target_free_bytes == 6759987712
    assert (STANDARD.pressure_bytes, STANDARD.relief_bytes) == (5686245888, 7833729536)


@pytest.mark.parametrize(
    "fault",
    [
        {"gain": None},
        {"gain": float("nan")},
        {"gain": 0},
        {"target_ratio": 95},
        {"dead_band_bytes": -1},
        {"block_bytes": 0},
        {"block_bytes": 500_000_000},
        {"total_bytes": 0},
    ],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        ControlSettings(**fault)
