"""Test substring deduplication against brute-force and SQL references."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from memtide.llm import substrings
from memtide.llm.substrings import (
    REPEATED_PASSAGES_SQL,
    remove_duplicate_spans,
    repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    run_documents_sql,
    random_words,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.support import assert_same, sort_rows


def expected_deduplicated_words(rows, window):
    def ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        min_doc_ids |= {
            ngram: min(min_doc_ids.get(ngram, doc_id), doc_id) for ngram in ngrams(text)
        }
    for doc_id, text, *_ in rows:
        starts = [
            start
            for start, ngram in enumerate(ngrams(text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(removed_indices), [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    ("window", "first_level"), [(13, 4), (13, 1), (8, 4), (3, 4), (1, 1)]
)
def test_two_word_vocabulary_matches_brute_force(spark, window, first_level):
    rng = random.Random(window)
    ids = (rng.randint(-20, 60) for _ in range(70))
    rows = [document(doc_id, rng.choices("ab", k=rng.randint(0, 90))) for doc_id in ids]
    result = remove_duplicate_spans(
        documents(spark, rows), window, first_level, block_bytes=100 * window
    ).collect()
    actual = [(row.doc_id, row.n_removed, words(row.kept_text)) for row in result]
    assert sort_rows(actual) == sort_rows(expected_deduplicated_words(rows, window))
    assert sum(row.n_removed for row in result) > 0


def test_multi_hop_exchange_matches_brute_force_and_shuffles_text_once(spark):
    shared_words = random_words("common", 20)
    rows = make_numbered_documents(
        [
            *random_words(n, 15),
            *shared_words[n % 9 :],
            *random_words(f"pair {n // 2}", 14),
        ]
        for n in range(90)
    )
    deduplicated_df = remove_duplicate_spans(
        documents(spark, rows), block_bytes=500, max_fan_out=4
    )
    actual = [
        (row.doc_id, row.n_removed, words(row.kept_text))
        for row in deduplicated_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_deduplicated_words(rows, 13))

    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    shuffles = Counter(re.findall(r"- Exchange hashpartitioning\((\w+)#", plan))
    assert shuffles == {"block": 1, "bucket": 6, "sender": 6}


def test_minimum_duplicate_span_is_thirteen_words(spark):
    passage = " ".join(random_words(1, 13))
    short_passage = passage.split(" ", 1)[1]
    texts = [
        f"{passage} x {passage}",
        f"one\n{passage}\ttwo  three {passage}",
        f"{short_passage} y",
    ]
    result_by_id = collect_by_id(
        remove_duplicate_spans(documents(spark, make_numbered_documents(texts)))
    )
    assert [result_by_id[doc_id].kept_text for doc_id in range(3)] == [
        texts[0],
        "one\ntwo  three ",
        texts[2],
    ]
    assert [tuple(span) for span in result_by_id[1].removed_spans] == [
        (1, 13),
        (16, 13),
    ]


def test_block_is_independent_of_row_order():
    ids = enumerate([2, 1, 1, None])
    docs = [
        {"doc_id": doc_id, "text": " ".join(random_words(seed, 9))}
        for seed, doc_id in ids
    ]
    blocks = [
        substrings._Block(pa.table({"block": [0] * 4, "doc": rows}), 4)
        for rows in (docs, docs[::-1])
    ]
    assert blocks[0].texts == blocks[1].texts


def test_query_matches_sql_on_recorded_and_edge_case_rows(spark, medium_dir, tmp_path):
    passage = random_words(2, 60)
    rows = [
        *make_numbered_documents(EDGE_CASE_TEXTS),
        *make_numbered_documents(EDGE_CASE_TEXTS, 100),
        *[document(None, passage, None, None)] * 2,
    ]
    rows += [
        document(doc_id, [*random_words(doc_id, 5), *passage])
        for doc_id in (-(2**63), -(2**63), 7, 2**63 - 1)
    ]
    edge_case_dir = write_documents(tmp_path / "odd", rows)
    empty_dir = write_documents(tmp_path / "none", [])
    for data_dir in (medium_dir, edge_case_dir, empty_dir):
        assert_same(
            repeated_passages(spark, data_dir),
            run_documents_sql(data_dir, REPEATED_PASSAGES_SQL),
        )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = documents(spark, make_numbered_documents([random_words(3, 20)] * 2))
    joined_df = docs_df.join(docs_df.select("doc_id"), "doc_id")
    result_by_id = collect_by_id(
        remove_duplicate_spans(
            with_conflicting_columns(
                joined_df, "block", "doc", "bucket", "n_words", "kept_text"
            )
        )
    )
    assert (
        result_by_id[1].block,
        result_by_id[1].doc,
        result_by_id[1]["odd.name"],
    ) == ("kept",) * 3
    assert (result_by_id[1].n_words, result_by_id[1].kept_text) == (20, "")
