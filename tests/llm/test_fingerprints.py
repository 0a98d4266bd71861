"""Compare bottom-k sketch estimates with exact results computed from shingle sets."""

import pytest
from pyspark.sql.functions import col

from memtide.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import create_df


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def estimate_similarity(spark, pairs):
    sketches = create_df(spark, pairs, "a STRING, b STRING").select(
        *(fingerprints.sketch(col(name)).alias(name) for name in "ab")
    )
    first, second = col("a"), col("b")
    return sketches.select(
        fingerprints.estimate_jaccard(first, second),
        fingerprints.estimate_containment(first, second),
        fingerprints.estimate_distinct_count(fingerprints.merge(first, second)),
    ).collect()


def exact_similarity(first, second):
    a, b = shingles(first), shingles(second)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a | b)


def test_estimates_are_exact_for_small_sets(spark):
    tokens = random_words(1, 60)
    pairs = [
        (" ".join(tokens[:40]), "\n".join(tokens[start:])) for start in (0, 20, 40)
    ]
    pairs += [("a b", "a  b"), ("a b", "b a"), ("a b", "a b c"), ("x " * 50, "x " * 5)]
    assert [tuple(row) for row in estimate_similarity(spark, pairs)] == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_reflect_full_text_for_large_sets(spark):
    tokens = random_words(2, 12_000)
    pairs = [
        (" ".join(tokens[:6000]), " ".join(tokens[start : start + 6000]))
        for start in range(0, 6001, 1000)
    ]
    for pair, (jaccard, containment, union_size) in zip(
        pairs, estimate_similarity(spark, pairs)
    ):
        assert (jaccard, containment) == pytest.approx(
            exact_similarity(*pair)[:2], abs=0.13
        )
        assert union_size == pytest.approx(exact_similarity(*pair)[2], rel=0.27)


def test_empty_sets(spark):
    results = estimate_similarity(spark, [(None, " "), ("", "a"), ("a", None)])
    assert [tuple(row) for row in results] == [(1, 1, 0), (0, 1, 1), (0, 0, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = random_words(3, 3000)
    chunks = [
        document(start, tokens[start : start + 504], source="parts")
        for start in range(0, 3000, 500)
    ]
    rows = [
        *chunks,
        *chunks,
        document(1, tokens, source=None),
        document(2, None, source="nothing"),
    ]
    merged = fingerprints.merge_sketches(
        fingerprints.fingerprint_documents(documents(spark, rows)), ["source"]
    )
    by_source = collect_by_id(merged, "source")
    assert by_source["parts"].sketch == by_source[None].sketch
    assert len(by_source[None].sketch) == fingerprints.SKETCH_SIZE
    assert (by_source["nothing"].sketch, by_source["nothing"].n_shingles) == ([], 0)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_numbered_documents(EDGE_CASE_TEXTS),
        document(None, "a b", None, None),
        document(None, "a b", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "sketch", "hash")
    result = fingerprints.fingerprint_documents(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.n_shingles == pytest.approx(len(shingles(row.text)), rel=0.27)
        assert row.sketch == sorted(set(row.sketch)) and row.hash == "kept"


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    empty_df = fingerprints.fingerprint_documents(documents(spark, []))
    assert (
        empty_df.collect()
        == fingerprints.merge_sketches(empty_df, ["source"]).collect()
        == []
    )
    single_row_df = fingerprints.fingerprint_documents(
        documents(spark, make_numbered_documents("a"))
    )
    plan = single_row_df._jdf.queryExecution().toString()
    assert "Python" not in plan
