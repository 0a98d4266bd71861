"""Test Order MinHash, banded alignment and near-duplicate classes against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from memtide.llm import near_duplicates
from memtide.llm.alignment import banded_edit_distance, is_within_edit_distance
from memtide.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_classes,
    near_duplicate_classes,
)
from memtide.llm.order_minhash import OrderMinHash, hash_with_occurrence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    document,
    documents,
    edit_distance,
    make_numbered_documents,
    random_words,
    recorded,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, to_sorted_tuples

METHOD = OrderMinHash()
SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


def apply_random_edits(tokens, seed, n_edits):
    rng, tokens = random.Random(seed), list(tokens)
    for word in random_words(f"edit {seed}", n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 2)] = [word]
    return tokens


def brute_force_classes(rows):
    """Map each document ID to its near-duplicate class ID using all-pairs comparison."""
    ids = [row[0] for row in rows]
    sequences = list(METHOD.sequences([row[1].encode() for row in rows]))
    classes = dict(zip(ids, ids))
    for (a, first), (b, second) in combinations(zip(ids, sequences), 2):
        if classes[a] != classes[b] and METHOD.are_near(first, second):
            low, high = sorted([classes[a], classes[b]])
            classes = {
                doc_id: low if root == high else root
                for doc_id, root in classes.items()
            }
    return classes


def collect_duplicate_classes(spark, rows, method=METHOD):
    return dict(
        near_duplicate_classes(documents(spark, rows), method)
        .select("doc_id", "class_id")
        .collect()
    )


@settings(max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_edit_distance_is_exact_within_band_width(first, second, limit):
    distance = edit_distance(first, second)
    longer, shorter = sorted(
        [np.array(first, int), np.array(second, int)], key=len, reverse=True
    )
    assert is_within_edit_distance(shorter, longer, limit) == (distance <= limit)
    if limit >= len(longer) - len(shorter):
        banded_distance = banded_edit_distance(longer, shorter, limit)
        assert (
            banded_distance == distance
            if distance <= limit
            else banded_distance >= distance
        )


def test_band_widens_for_large_shift():
    sequence = np.arange(4000)
    assert is_within_edit_distance(sequence, np.roll(sequence, 300), 600)
    assert not is_within_edit_distance(sequence, np.roll(sequence, 300), 599)


def test_similarity_uses_edit_distance_over_five_word_shingles():
    def shingles(text):
        tokens = words(ascii_lower(text))
        return [
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        ]

    base_words = [*random_words(1, 60), *["again"] * 20]
    outcomes = set()
    for seed in range(60):
        pair = (
            " ".join(base_words),
            "\n".join(apply_random_edits(base_words, seed, seed % 7)).upper(),
        )
        is_near_duplicate = 5 * edit_distance(*map(shingles, pair)) <= max(
            len(shingles(text)) for text in pair
        )
        assert (
            METHOD.are_near(*METHOD.sequences([text.encode() for text in pair]))
            == is_near_duplicate
        )
        outcomes.add(is_near_duplicate)
    assert outcomes == {True, False}


def test_sketches_are_sensitive_to_order_and_repetition():
    def sketch_similarity(first, second):
        method = OrderMinHash(k=1, entries=600)
        texts = [" ".join(text).encode() for text in (first, second)]
        sketches = method.sketches(list(method.sequences(texts)))
        return (sketches[0] == sketches[1]).mean()

    text = random_words(2, 400)
    assert (
        sketch_similarity(text, text) == 1 and sketch_similarity(text, text[::-1]) == 0
    )
    assert sketch_similarity(text, text[:320]) == pytest.approx(0.8**3, abs=0.07)
    assert sketch_similarity(["a"] * 99 + ["b"], ["a"] + ["b"] * 99) < 0.01
    assert len(set(hash_with_occurrence(np.zeros(50, np.uint64)))) == 50


@pytest.mark.parametrize("broadcast_ids", [0, 10**6])
def test_classes_near_similarity_threshold_match_brute_force(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_TILE", 8)
    passage = random_words("passage", 70)
    long_text = random_words("long", 700)
    texts = [
        apply_random_edits(random_words(seed % 3, 100), seed, 2 + seed % 4)
        for seed in range(120)
    ]
    texts += [[*passage, *random_words(f"tail {seed}", seed)] for seed in range(5, 65)]
    texts += [
        long_text[start : start + 200]
        for start in (*range(0, 200, 15), *range(220, 500, 15))
    ]
    random.Random(1).shuffle(texts)
    rows = make_numbered_documents([*texts, *texts[:30]])
    expected = brute_force_classes(rows)
    assert 50 < len(set(expected.values())) < 180
    assert collect_duplicate_classes(spark, rows) == expected


def test_skewed_buckets_require_few_alignments(spark, monkeypatch):
    original_aligned = near_duplicates._aligned
    pair_counts = []

    def aligned_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    similar_texts = [
        apply_random_edits(random_words("family", 150), seed, 2) for seed in range(1000)
    ]
    shared_prefix_texts = [
        [*random_words("passage", 70), *random_words(seed, 40)] for seed in range(1000)
    ]
    classes = collect_duplicate_classes(
        spark,
        make_numbered_documents(
            [*similar_texts, *shared_prefix_texts, *[random_words("copy", 50)] * 1000]
        ),
    )
    assert [classes[doc_id] for doc_id in range(3000)] == [
        *[0] * 1000,
        *range(1000, 2000),
        *[2000] * 1000,
    ]
    assert sum(pair_counts) < 8000


def test_recorded_documents_match_brute_force(spark, small_dir):
    expected = brute_force_classes(
        [(row["doc_id"], row["text"]) for row in recorded(small_dir)]
    )
    assert to_sorted_tuples(duplicate_classes(spark, small_dir)) == sorted(
        (a, b, a == b) for a, b in expected.items()
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_numbered_documents(EDGE_CASE_TEXTS),
        document(8, EDGE_CASE_TEXTS[-1] + " more"),
        document(4, EDGE_CASE_TEXTS[4]),
    ]
    rows += [
        *[document(None, "12 34 !?", None, None)] * 2,
        document(-9, "a b"),
        document(9, "A\nb"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "class_id", "node", "root", "doc", "sketch"
    )
    self_mapped = [(doc_id, doc_id) for doc_id in (3, 4, 4, 5, 6, 7, -9, None, None)]
    classes = [(0, 0), (1, 0), (2, 0), *self_mapped, (8, 7), (9, -9)]
    assert to_sorted_tuples(
        near_duplicate_classes(docs_df).select("doc_id", "class_id")
    ) == sort_rows(classes)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = (None, -9, 0, 3, 4, 5, 6, 7)
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "class_id")) == [
        (doc_id, "kept") for doc_id in expected_ids
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
