"""Test lattice scores against exhaustive segmentation, and the baseline against unigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from memtide.llm.corpus import in_fold, read_documents, tokenizer_file
from memtide.llm.lattice import PieceSet
from memtide.llm.likelihood import (
    VOCABULARY,
    lattice_scores,
    fit_lattice_model,
    piece_probabilities,
    score_documents,
)
from memtide.llm.vocabularies import read_piece_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    recorded,
    with_conflicting_columns,
    words,
    write_documents,
)

SCORES = {
    b" ": -2.5,
    b"a": -1.5,
    b"b": -2.0,
    b" a": -1.2,
    b"ab": -3.0,
    b" aba": -4.0,
    b"  ": -1.0,
}


def segmentations(text, pieces):
    if not text:
        return [[]]
    prefixes = (piece for piece in pieces if text.startswith(piece))
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in segmentations(text[len(piece) :], pieces)
    ]


def tokens(text):
    return [*words(ascii_lower(text)), "\n"]


@settings(max_examples=100)
@given(
    st.dictionaries(
        st.from_regex(rb" ?[ab]{1,4}", fullmatch=True), st.floats(0.01, 1), max_size=10
    ),
    st.lists(
        st.text("ab", min_size=1, max_size=7).map(str.encode), min_size=1, max_size=5
    ),
)
def test_forward_backward_sums_over_all_segmentations(piece_probs, encoded_words):
    piece_probs = {b" ": 0.1, b"a": 0.2, b"b": 0.3} | piece_probs
    word_probs, expected_counts = [], Counter()
    for count, word in enumerate(encoded_words, 1):
        paths = [
            (path, math.prod(map(piece_probs.get, path)))
            for path in segmentations(b" " + word, piece_probs)
        ]
        word_probs.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            expected_counts.update(
                {
                    piece: path.count(piece) * count * prob / word_probs[-1]
                    for piece in path
                }
            )

    piece_set = PieceSet(list(piece_probs))
    weights = np.log(list(piece_probs.values()))
    word_array = pa.array(encoded_words)
    assert piece_set.log_probabilities(word_array, weights) == pytest.approx(
        np.log(word_probs)
    )
    actual = piece_set.expected_counts(
        word_array, np.arange(1, len(encoded_words) + 1), weights
    )
    assert actual == pytest.approx([expected_counts[piece] for piece in piece_probs])


def test_document_score_sums_over_lattice_using_given_piece_scores(spark):
    docs_df = documents(spark, make_numbered_documents(["ABa\tbab c", None]))
    piece_probs = piece_probabilities(SCORES)
    assert sum(piece_probs.values()) == pytest.approx(1) and b"  " not in piece_probs
    assert math.log(piece_probs[b"a"] / piece_probs[b"b"]) == pytest.approx(0.5)
    result_by_id = collect_by_id(
        score_documents(docs_df, fit_lattice_model(docs_df, SCORES, passes=0))
    )
    for doc_id, normalized_text in enumerate([b" aba bab c \n", b" \n"]):
        total_prob = sum(
            math.prod(map(piece_probs.get, path))
            for path in segmentations(normalized_text, piece_probs)
        )
        assert result_by_id[doc_id].score == pytest.approx(math.log10(total_prob))


def test_training_improves_held_out_likelihood(spark, small_dir):
    docs_df = read_documents(spark, small_dir)
    scores = read_piece_scores(tokenizer_file(VOCABULARY))
    models = [
        fit_lattice_model(docs_df.filter(~in_fold(2, 7)), scores, passes)
        for passes in range(3)
    ]
    held_out_df = docs_df.filter(in_fold(2, 7))
    log_likelihoods = [
        score_documents(held_out_df, model).agg(F.sum("score")).first()[0]
        for model in models
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2] < 0
    assert np.exp(models[1].weights).sum() == pytest.approx(1)


@pytest.mark.parametrize("common_words", [0, 500, 2**18])
def test_baseline_on_recorded_and_edge_case_rows(
    spark, small_dir, tmp_path, monkeypatch, common_words
):
    monkeypatch.setattr("memtide.llm.likelihood.COMMON_WORDS", common_words)
    rows = [tuple(row.values()) for row in recorded(small_dir)]
    rows += [
        *make_numbered_documents(EDGE_CASE_TEXTS, 1000),
        *rows[:3],
        document(None, "No id", None, None),
    ]
    held_out = {
        row[0]: row[0] is not None and zlib.crc32(b"%d" % row[0]) % 7 == 2
        for row in rows
    }
    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not held_out[doc_id]
        for token in tokens(text)
    )
    texts = {row[0]: row[1] for row in rows}
    n_tokens = counts.total()

    result = lattice_scores(spark, write_documents(tmp_path, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        frequencies = [counts[token] for token in tokens(texts[row.doc_id])]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in frequencies
        )
        assert row[1:5] == (
            held_out[row.doc_id],
            len(frequencies),
            np.count_nonzero(frequencies),
            n_tokens,
        )
        assert (
            row.base_score == pytest.approx(base_score, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_empty_training_set_empty_input_and_conflicting_columns(spark):
    model = fit_lattice_model(documents(spark, []), SCORES)
    assert score_documents(documents(spark, []), model).collect() == []
    docs_df = with_conflicting_columns(
        documents(spark, make_numbered_documents(["ab"])),
        "score",
        "line",
        "rare",
        "doc",
        "word",
    )
    row = score_documents(docs_df, model).first()
    assert (row.text, row.line, row.rare) == ("ab", "kept", "kept")
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0)
    assert row.score < 0
