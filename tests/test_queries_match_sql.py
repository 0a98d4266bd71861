"""Compare every query that has an exact result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import QUERIES, STATEMENTS, assert_same, run_sql


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_recorded_and_empty_data(
    spark, awkward_dir, small_dir, empty_dir, name
):
    def verify_and_count_rows(data_dir):
        expected = run_sql(data_dir, STATEMENTS[name])
        assert_same(QUERIES[name](spark, data_dir), expected)
        return expected.num_rows

    with ThreadPoolExecutor() as pool:
        edge_case_count, _, empty_count = pool.map(
            verify_and_count_rows, [awkward_dir, small_dir, empty_dir]
        )
    assert edge_case_count > 0
    assert empty_count == 0


@pytest.mark.parametrize("name", ["reporting_gaps", "conflicting_readings"])
def test_matches_sql_when_candidate_slots_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("memtide.plans.series.MAX_BROADCAST_SLOTS", 0)
    assert_same(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        "eviction_signals_host_limits",
        "monitor_incremental_upsert",
        "rack_store_capacity",
    ],
)
def test_matches_sql_when_hosts_exceed_broadcast_limit(
    spark, awkward_dir, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
