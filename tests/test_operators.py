"""Compare the chunked operators with brute-force results, using small chunks to exercise chunk boundaries."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from memtide.functions.arithmetic import floor_div
from memtide.functions.bitsets import bitmask_agg, bitmask_values, word_index
from memtide.operators.components import component_roots
from memtide.operators.fold import run_state_machine
from memtide.operators.intervals import END_OF_TIME, aggregate_covering
from memtide.operators.lateness import filter_on_time
from memtide.operators.ordered import (
    Measure,
    RangeAggregate,
    collapse_runs,
    percentile,
    with_range_aggregates,
    with_next_second,
    with_preceding,
    with_ranks,
)
from memtide.operators.overlap import group_by_overlap
from memtide.session import checkpointed
from memtide.streaming.alerts import AlertRule
from tests.support import create_df, sort_rows, to_sorted_tuples

POINTS_SCHEMA = "host STRING, sec BIGINT, value BIGINT"

spans = st.integers(1, 20)
fleets = st.lists(
    st.dictionaries(st.integers(-40, 40), st.integers(0, 2), min_size=15),
    min_size=3,
    max_size=6,
).map(
    lambda all_series: {
        f"host-{index}": dict(sorted(series.items()))
        for index, series in enumerate(all_series)
    }
)


def create_points_df(spark, fleet):
    return create_df(
        spark,
        [(host, *point) for host in fleet for point in fleet[host].items()],
        POINTS_SCHEMA,
    )


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@given(fleets, spans)
def test_preceding_measures_and_next_second(spark, fleet, span):
    measures = {"sum": Measure.sum(col("value")), "max": Measure.max(col("value"))}
    df = with_preceding(
        create_points_df(spark, fleet),
        ["host"],
        col("sec"),
        measures,
        span,
        {"total": "sum"},
    )
    expected = []
    for host, series in fleet.items():
        values = list(series.values())
        next_secs = [*list(series)[1:], None]
        for index, point in enumerate(series.items()):
            preceding_aggs = (sum(values[:index]), max(values[:index], default=None))
            expected.append(
                (host, *point, *preceding_aggs, sum(values), next_secs[index])
            )
    assert to_sorted_tuples(with_next_second(df, ["host"], span)) == sort_rows(expected)


@pytest.mark.parametrize("allowance_s", [0, 1, 3])
def test_filter_on_time_handles_duplicates_and_nulls(spark, allowance_s):
    rng = random.Random(allowance_s)
    rows = []
    expected = []
    for partition in (0, 1, None):
        seen_secs = []
        for offset in sorted(rng.sample(range(-40_000, 200_000), 150)):
            sec = None if rng.random() < 0.1 else offset // 10_000 + rng.randint(-3, 3)
            host = rng.choice(["a", "", None])
            plugin = rng.choice(["df", "df", "cpu", None])
            time_ms = None if sec is None else sec * 1000 + rng.randrange(1000)
            rows += [(partition, offset, time_ms, host, plugin)] * rng.randint(1, 3)
            if None not in (partition, sec):
                seen_secs.append(sec)
                if plugin == "df" and max(seen_secs) - sec <= allowance_s:
                    expected.append((partition, offset, host, sec))
    rng.shuffle(rows)
    schema = "msg_partition INT, msg_offset BIGINT, time_ms BIGINT, host STRING, plugin STRING"
    on_time = filter_on_time(
        create_df(spark, rows, schema),
        col("plugin") == "df",
        ["host", "sec"],
        allowance_s,
    )
    assert to_sorted_tuples(on_time) == sort_rows(expected)


@given(fleets, spans, st.integers(-25, 5), st.integers(0, 25))
def test_range_aggregates(spark, fleet, span, start_offset, width):
    aggs = {"sum": RangeAggregate(F.sum("sec"), start_offset, start_offset + width)}
    expected = []
    for host, series in fleet.items():
        for sec, value in series.items():
            window_secs = [
                other
                for other in series
                if start_offset <= other - sec <= start_offset + width
            ]
            expected.append(
                (host, sec, value, sum(window_secs) if window_secs else None)
            )
    assert to_sorted_tuples(
        with_range_aggregates(create_points_df(spark, fleet), ["host"], aggs, span)
    ) == sort_rows(expected)


@given(fleets, spans, st.sampled_from([3, None, 1]))
def test_collapse_runs(spark, fleet, span, max_gap):
    expected = []
    for host, series in fleet.items():
        for sec, value in series.items():
            last_run = expected[-1] if expected else None
            if (
                last_run
                and last_run[:2] == (host, value)
                and (max_gap is None or sec - last_run[3] <= max_gap)
            ):
                expected[-1] = (*last_run[:3], sec, last_run[4] + 1)
            else:
                expected.append((host, value, sec, sec, 1))
    runs = collapse_runs(
        create_points_df(spark, fleet),
        ["host"],
        "value",
        {"rows": Measure.count()},
        max_gap,
        span,
    )
    assert to_sorted_tuples(runs) == sort_rows(expected)


@pytest.mark.parametrize("span", [1, 2, 5, 1000])
def test_alert_streaks_resume_from_any_saved_state(spark, span):
    rng = random.Random(span)
    rule = AlertRule(streak=4, pressure_bytes=0, relief_bytes=2)
    saved_states = {f"from-{state}": state for state in range(5)}
    fleet = {
        host: dict(enumerate(rng.choices([0, 1, 2], [7, 1, 1], k=150)))
        for host in saved_states
    }
    expected = []
    for host, streak in saved_states.items():
        for sec, free in fleet[host].items():
            streak = (
                (0 if free == 2 else 4)
                if streak == 4
                else (streak + 1 if free == 0 else 0)
            )
            expected.append((host, sec, streak))

    readings = create_points_df(spark, fleet).withColumnRenamed("value", "free_bytes")
    initial_states = create_df(spark, saved_states.items(), "host STRING, state BIGINT")
    states = run_state_machine(readings, ["host"], rule, initial_states, span)
    assert to_sorted_tuples(states.select("host", "sec", "state_after")) == sort_rows(
        expected
    )


def test_histogram_percentiles(spark):
    counts = {-(10**9): 1, -3: 49, 0: 1, 7: 48, 10**12: 2}
    ranked = with_ranks(
        create_df(spark, counts.items(), "value BIGINT, frequency BIGINT"), [], "value"
    )
    actual = ranked.agg(
        *(percentile("value", percent) for percent in (1, 49, 50, 98, 99))
    ).first()
    assert tuple(actual) == (-3, -3, 0, 7, 10**12)


def test_bitmasks_and_floor_div_across_int64_range(spark):
    values = [-(2**63), -65, -64, -1, -1, 0, 1, 63, 64, 2**53 + 1, 2**63 - 1]
    df = create_df(spark, [(value,) for value in values], "value BIGINT")
    masks = df.groupBy(word_index("value").alias("word")).agg(
        bitmask_agg("value").alias("mask")
    )
    assert to_sorted_tuples(
        masks.select(explode(bitmask_values("word", "mask")))
    ) == sort_rows({(value,) for value in values})
    assert to_sorted_tuples(df.select(floor_div(col("value"), 1000))) == [
        (value // 1000,) for value in values
    ]


def test_aggregate_covering_intervals(spark):
    rng = random.Random(0)
    starts = [rng.randrange(-5000, 5000) for _ in range(200)]
    intervals = [
        (start, start + rng.choice([0, 1, 15, 16, 17, 256, 300, 4097]))
        for start in starts
    ]
    intervals.append((4096, END_OF_TIME))
    seconds = {
        bound + offset
        for interval in intervals[:-1]
        for bound in interval
        for offset in (-1, 0)
    } | {10**10}
    covering = {
        sec: [start for start, end in intervals if start <= sec < end]
        for sec in seconds
    }

    actual = aggregate_covering(
        create_df(spark, [(sec,) for sec in seconds], "sec BIGINT"),
        create_df(spark, intervals, "start_sec BIGINT, end_sec BIGINT"),
        {"count": Measure.count(), "earliest": Measure.min(col("start_sec"))},
    )
    assert to_sorted_tuples(actual) == sort_rows(
        (sec, len(matches), min(matches))
        for sec, matches in covering.items()
        if matches
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert (
        to_sorted_tuples(component_roots(create_df(spark, edges, "a BIGINT, b BIGINT")))
        == expected
    )


@pytest.mark.parametrize("block_hosts", [4, 4096])
def test_overlap_groups_match_all_pairs_comparison(spark, block_hosts):
    rng = random.Random(block_hosts)
    hosts = {
        f"random-{index}": set(rng.sample(range(90), rng.randint(1, 24)))
        for index in range(70)
    }
    hosts |= {f"clone-{index}": {200, 210, 220, 1000 + index} for index in range(30)}
    hosts |= {
        f"crowd-{index}": {300, 301, 2000 + index, 2001 + index} for index in range(140)
    }
    # Two hosts exactly at the overlap threshold for a link, and a third just below it.
    hosts |= {
        "far-a": {400, 401, 403, 405, 407, 420},
        "far-b": {400, 402, 404, 406, 408, 420},
    }
    hosts["far-c"] = set(range(401, 414))
    # A path a-c-d-b, where neither endpoint of the middle edge is the other's smallest neighbour.
    hosts |= {
        f"chain-{name}": set(range(500 + 2 * index, 504 + 2 * index))
        for index, name in enumerate("acdb")
    }
    edges = [
        (a, b)
        for a, b in itertools.permutations(hosts, 2)
        if 3 * len(hosts[a] & hosts[b]) >= max(6, len(hosts[a]), len(hosts[b]))
    ]
    components = expected_components(hosts, edges)
    expected = [
        (
            host,
            len(secs),
            sum(a == host for a, _ in edges),
            min(components[host]),
            len(components[host]),
        )
        for host, secs in hosts.items()
    ]
    events = create_df(
        spark,
        [(host, sec) for host in hosts for sec in hosts[host]],
        "host STRING, sec BIGINT",
    )
    assert to_sorted_tuples(group_by_overlap(events, block_hosts)) == sort_rows(
        expected
    )


def test_seconds_shared_by_all_hosts_generate_no_pairs(spark):
    """All 20,000 hosts share three seconds and disjoint pairs share another four. No two hosts are identical."""
    global_secs = "array(-1, -2, -3)"
    partner_secs = "sequence(id DIV 2 * 4, id DIV 2 * 4 + 3)"
    neighbour_secs = "array(id + 100000, id + 100001)"
    unique_secs = "sequence(id * 9 + 200000, id * 9 + 200005)"
    secs_expr = f"explode(concat({global_secs}, {partner_secs}, {neighbour_secs}, {unique_secs})) AS sec"
    groups = group_by_overlap(
        spark.range(20_000).selectExpr("string(id) AS host", secs_expr)
    )
    assert to_sorted_tuples(
        groups.groupBy("events", "links", "group_size").count()
    ) == [(15, 1, 2, 20_000)]


def test_near_duplicate_hosts_are_counted_without_materializing_pairs(
    spark, monkeypatch
):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpointed(df))
        return checkpoints[-1]

    for module in ("overlap", "components"):
        monkeypatch.setattr(f"memtide.operators.{module}.checkpointed", checkpoint_spy)
    onsets = spark.range(1000).selectExpr(
        "string(id) AS host", "explode(sequence(1L, 60L)) AS sec"
    )
    groups = group_by_overlap(onsets.filter("pmod(xxhash64(host, sec), 10) > 0"))
    assert to_sorted_tuples(groups.groupBy("links", "group_size").count()) == [
        (999, 1000, 1000)
    ]
    assert max(df.count() for df in checkpoints) < 60_000
