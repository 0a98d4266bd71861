"""Tests for idempotent writes and the shared checkpoint directory they fall back on."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from memtide.session import (
    checkpointed,
    defaults_applied,
    fits_broadcast,
    get_shared_folder,
    get_shuffle_partitions,
)
from memtide.sources.host_state import HostState
from memtide.sources.tables import Table
from tests.support import create_df, to_timestamp, to_sorted_tuples

ROWS_SCHEMA = "id BIGINT, text STRING, day INT"
SIZES_SCHEMA = "host STRING, sec BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(f"{tmp_path}/table", ROWS_SCHEMA, ["id"], ["day"])
    table.replace(
        create_df(
            spark, [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", None)], ROWS_SCHEMA
        )
    )
    return table


def test_missing_table_has_no_rows(spark, tmp_path):
    table = Table(f"{tmp_path}/nothing", ROWS_SCHEMA, ["id"], ["day"])
    assert not table.exists(spark)
    assert table.read(spark).columns == ["id", "text", "day"]
    assert table.read(spark).isEmpty()


def test_replace_clears_specified_partitions_and_preserves_others(spark, table):
    table.replace(
        create_df(spark, [(5, "e", 3)], ROWS_SCHEMA), partitions=[table.partition(1)]
    )
    assert to_sorted_tuples(spark.read.parquet(table.path)) == [
        (3, "c", 2),
        (4, "d", None),
        (5, "e", 3),
    ]
    table.replace(create_df(spark, [], ROWS_SCHEMA), partitions=[table.partition(2)])
    assert to_sorted_tuples(table.read(spark)) == [(4, "d", None), (5, "e", 3)]


def test_merge_rewrites_only_changed_partitions(spark, table):
    unchanged_files = sorted(Path(table.path, "day=2").iterdir())
    changes_df = create_df(
        spark, [(1, "new", 1), (6, "f", 1), (4, None, None)], ROWS_SCHEMA
    )
    for _ in range(2):
        table.merge(changes_df, delete_if=isnull("text"))
        assert to_sorted_tuples(table.read(spark)) == [
            (1, "new", 1),
            (2, "b", 1),
            (3, "c", 2),
            (6, "f", 1),
        ]
    assert sorted(Path(table.path, "day=2").iterdir()) == unchanged_files


def test_merge_can_delete_all_rows_in_a_partition(spark, table):
    table.merge(
        create_df(spark, [(1, None, 1), (2, None, 1)], ROWS_SCHEMA),
        delete_if=isnull("text"),
    )
    assert to_sorted_tuples(table.read(spark)) == [(3, "c", 2), (4, "d", None)]


def test_append_new_deduplicates_by_key(spark, tmp_path):
    schema = "id BIGINT, at TIMESTAMP, day INT"
    table = Table(f"{tmp_path}/table", schema, ["id"], ["day"])
    rows = [(row_id, to_timestamp(row_id + 0.001), row_id // 2) for row_id in range(5)]
    for batch in (rows[:3] * 2, rows[2:], rows, []):
        table.append_new(create_df(spark, batch, schema), "at")
    assert to_sorted_tuples(table.read(spark)) == rows


def test_host_state_retains_previous_version(spark, tmp_path):
    path = f"{tmp_path}/state"
    state = HostState(spark, path, SIZES_SCHEMA, ["sec"])
    assert state.version is None and state.read().isEmpty()
    for version, changes in {
        0: [("a", 5)],
        3: [("a", 4), ("b", 1)],
        4: [("b", 2)],
    }.items():
        state.upsert(create_df(spark, changes, SIZES_SCHEMA), version)

    assert to_sorted_tuples(HostState(spark, path, SIZES_SCHEMA, ["sec"]).read()) == [
        ("a", 5),
        ("b", 2),
    ]
    assert to_sorted_tuples(
        HostState(spark, path, SIZES_SCHEMA, ["sec"], before=4).read()
    ) == [("a", 5), ("b", 1)]


def test_host_state_compaction_deletes_only_directories_it_created(
    spark, tmp_path, monkeypatch
):
    def open_state(before=None):
        return HostState(spark, str(tmp_path), SIZES_SCHEMA, ["sec"], before)

    monkeypatch.setattr("memtide.sources.host_state.MAX_PARTIAL_VERSIONS", 2)
    open_state().upsert(create_df(spark, [("old", 0)], SIZES_SCHEMA), 0)
    (preexisting_dir,) = tmp_path.iterdir()

    state = open_state()
    for version in range(1, 10):
        state.upsert(create_df(spark, [("a", version)], SIZES_SCHEMA), version)

    assert preexisting_dir.exists() and len(list(tmp_path.iterdir())) == 5
    assert to_sorted_tuples(open_state().read()) == [("a", 9), ("old", 0)]
    assert to_sorted_tuples(open_state(before=9).read()) == [("a", 8), ("old", 0)]


def test_checkpointed_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_config_default_stays_set_until_last_overlapping_job_ends(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_job, ExitStack() as second_job:
        for job in (first_job, second_job):
            job.enter_context(defaults_applied(spark, {key: "7"}))
        first_job.close()
        assert spark.conf.get(key, None) == "7"
    assert spark.conf.get(key, None) is None


def test_fits_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(2**62))


def make_mock_session(master):
    """Build a mock session with no configuration set and two cores currently available."""
    context = SimpleNamespace(
        master=master, defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default="200": default),
        sparkContext=context,
    )


@pytest.mark.parametrize(
    ("master", "lasting"),
    [("yarn", False), ("local-cluster[2,1,1024]", False), ("local[2]", True)],
)
def test_clusters_and_resumable_jobs_require_shared_checkpoint_dir(master, lasting):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master), lasting)


def test_cluster_shuffle_partitions_do_not_depend_on_available_cores():
    assert [
        get_shuffle_partitions(make_mock_session(master))
        for master in ("yarn", "local[2]")
    ] == [200, 2]
