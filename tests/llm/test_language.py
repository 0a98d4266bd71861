"""Test language identification against reference vector arithmetic and on held-out documents."""

import zlib

import numpy as np
import pytest

from memtide.llm import language
from memtide.llm.language import (
    identify_languages,
    is_plausible_language,
    language_predictions,
    fit_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    random_words,
    recorded,
    with_conflicting_columns,
    write_documents,
)

ALPHABETS = {"low": "abcdefgh", "high": "stuvwxyz", "greek": "αβγδεζηθ"}


def make_labelled_documents(docs_per_language):
    labels = list(ALPHABETS) * docs_per_language
    return [
        document(doc_id, random_words(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    encoder = language._TrigramEncoder(256)
    text = " ".join(random_words(1, 200))
    trigrams = encoder.trigrams(f"--{text.upper().replace(' ', ', 1 ')}".encode())
    char_vectors = {
        char: 1 - 2.0 * np.unpackbits(encoder._rotated_vectors([char])[0, 0])
        for char in set(text)
    }
    padded = f" {text} "
    expected = sum(
        np.roll(char_vectors[a], 2) * np.roll(char_vectors[b], 1) * char_vectors[c]
        for a, b, c in set(zip(padded, padded[1:], padded[2:]))
    )
    assert (encoder.bundle(trigrams) == expected).all()
    assert (
        encoder.bundle_counted(trigrams, np.full(len(trigrams), 5)) == 5 * expected
    ).all()


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in recorded(medium_dir)}
    result = language_predictions(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_labelled_documents(12)
    masked_rows = [
        (*row[:2], "secret", *row[3:]) if zlib.crc32(b"%d" % row[0]) % 4 == 2 else row
        for row in rows
    ]
    result_by_id = collect_by_id(
        language_predictions(spark, write_documents(tmp_path, masked_rows))
    )
    assert masked_rows != rows
    assert [result_by_id[row[0]].lang_pred for row in rows] == [row[2] for row in rows]


def test_edge_case_rows_and_conflicting_columns(spark):
    unusable_rows = [
        document(None, None, "mute"),
        document(50, "1 2", "mute"),
        document(51, "abc", None),
    ]
    training_rows = make_labelled_documents(3) + unusable_rows
    model = fit_language_model(documents(spark, training_rows))
    assert model.languages == sorted(ALPHABETS)

    rows = [
        *make_numbered_documents([*EDGE_CASE_TEXTS, "́", "ΑΒΓ"]),
        *[document(None, "abc", None, None)] * 2,
    ]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and (row.lang_pred != "und" or row.score == 0)
    assert {row.lang_pred for row in result if row.text == "ΑΒΓ"} == {"greek"}


def test_unknown_script_is_implausible_unless_text_is_too_short(spark):
    model = fit_language_model(documents(spark, make_labelled_documents(3)))
    texts = [
        random_words(1, 300, "абвгдежз"),
        random_words(2, 10, ALPHABETS["low"]),
        "Да.",
        "1 2",
        None,
    ]
    predictions_df = identify_languages(
        documents(spark, make_numbered_documents(texts)), model
    )
    result_by_id = collect_by_id(predictions_df)
    assert result_by_id[0].score < model.chance_score < result_by_id[1].score
    assert collect_by_id(
        predictions_df.filter(is_plausible_language(model))
    ).keys() == {1, 2}


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(
        spark, [document(1, "same text", "zz"), document(2, "same text", "aa")]
    )
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    } == {"aa"}


def test_empty_input_and_too_many_languages(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert (
        identify_languages(documents(spark, make_numbered_documents(["abc"])), model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, make_labelled_documents(1)), max_languages=2
        )
