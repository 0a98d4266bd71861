"""Test approximate nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from memtide.llm import neighbours
from memtide.llm.dimension_scan import DimensionScan, normalize_rows
from memtide.llm.neighbours import build_index, nearest_neighbours, search
from tests.llm.support import recorded, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])


def create_vectors_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def assert_recall(result_df, matrix, query_ids):
    """Assert that scores are exact and sorted, and recall@5 is at least 90%. IDs are row indices of `matrix`."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, hits = to_sorted_tuples(result_df), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-12
        )
        hits += score >= np.sort(np.delete(similarities, query_id))[-5] - 1e-12
    assert hits >= 0.9 * len(rows)


def test_recall_on_recorded_vectors(spark, medium_dir, large_dir):
    for data_dir in (medium_dir, large_dir):
        rows = sorted(recorded(data_dir, "embeddings"), key=lambda row: row["vec_id"])
        matrix = np.array([row["embedding"] for row in rows])
        assert_recall(
            nearest_neighbours(spark, data_dir), matrix, range(0, len(rows), 50)
        )


def test_clustered_vectors_need_few_probes_and_long_inverted_lists_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL", 40)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(25, 50))
    matrix = centroids[rng.integers(25, size=3000)] + 0.4 * rng.normal(size=(3000, 50))
    vectors_df = create_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors_df, sample_rows=1500)
    assert index.rows.count() == 3000 and index.lists.probes <= len(index.sizes) / 4
    assert index.rows.select("cell").distinct().count() > len(index.sizes)
    assert_recall(
        search(index, vectors_df.filter("vec_id % 20 = 0")), matrix, range(0, 3000, 20)
    )


@pytest.mark.parametrize("n_cells", [3, neighbours.MAX_BROADCAST_CELLS + 1])
def test_cell_is_replicated_only_for_its_own_query_blocks(spark, monkeypatch, n_cells):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    probes_df = create_df(
        spark,
        [*((0, query_id) for query_id in range(400)), (1, 7)],
        "cell BIGINT, query_id BIGINT",
    )
    vectors_df = create_df(
        spark, [(cell, cell) for cell in range(3)], "cell BIGINT, vec_id BIGINT"
    )
    queries_df, cells_df = neighbours._assign_blocks(
        probes_df, vectors_df, neighbours._block_counts(probes_df, n_cells)
    )
    blocks = to_sorted_tuples(queries_df.groupBy("cell", "block").count())
    expected = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]
    assert (
        to_sorted_tuples(cells_df.select("cell", "block"))
        == [block[:2] for block in blocks]
        == expected
    )
    assert max(size for *_, size in blocks) < 130


def test_distant_pairs_are_pruned_before_later_column_blocks_are_read():
    scan = DimensionScan()
    matrix = normalize_rows(np.random.default_rng(2).normal(size=(400, 128)))
    blocks = scan.column_blocks(matrix)
    # Blocks after the first contain only row 0, so reading any other unpruned row would fail.
    truncated_blocks = [blocks[0], *(block[:1] for block in blocks[1:])]
    _, row_indices, _ = scan.survivors(
        scan.column_blocks(matrix[:1]), np.array([0.1]), truncated_blocks
    )
    assert row_indices.tolist() == [0]


def test_ties_are_broken_by_smallest_id_with_many_duplicates(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [0, 1]), *((vec_id, [3, 4]) for vec_id in range(1, 2000))]
    )
    result = to_sorted_tuples(
        search(build_index(vectors_df), vectors_df.filter("vec_id IN (0, 2, 1999)"))
    )
    assert [row[2] for row in result] == [1, 2, 3, 4, 5, 1, 3, 4, 5, 6, 1, 2, 3, 4, 5]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
        [1, 0, 0],
    ]
    valid_vector_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [3e200, 4e200]),
        (2, [-1e-300, 0]),
        (None, [1, 0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]),
        "score",
        "cell",
        "query_id",
        "copy",
    )
    result = to_sorted_tuples(
        search(
            build_index(vectors_df), vectors_df.filter("vec_id != 1 AND vec_id != 2")
        )
    )
    assert result == [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, -1)]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1, 2])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = search(
        build_index(create_vectors_df(spark, rows)), create_vectors_df(spark, rows)
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert result_df.collect() == []
