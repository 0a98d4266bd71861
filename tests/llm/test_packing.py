"""Test sequence packing against the reference tokenizer, naive best-fit decreasing, and a round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from memtide.llm.corpus import tokenizer_file
from memtide.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    packed_sequences,
)
from memtide.llm.packing_plan import best_fit_decreasing, plan_packing
from memtide.llm.tokenizing import WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    make_numbered_documents,
    random_words,
    recorded,
    with_conflicting_columns,
    write_documents,
)
from tests.support import create_df, sort_rows

FRAGMENTS = [
    *"aZé1 ,.!?;:'\n\t\v\x1c ́Σ漢İ\u0958",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return WordTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_bytes(tokenizer, text, eos_ids=(0,)):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *eos_ids], "<u4"
    ).tobytes()


def count_sequence_tokens(placements, capacity):
    """Return sorted per-sequence token counts from (sequence, offset, length) tuples, asserting no gaps."""
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence] and offset + length <= capacity
        token_counts[sequence] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


def expand_plan(plan):
    return [
        (first_sequence + sequence, offset + slot * length, length)
        for length, first_sequence, n_sequences, pieces_per_sequence, offset in plan
        for sequence in range(n_sequences)
        for slot in range(pieces_per_sequence)
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(tokenizers, texts):
    word_tokenizer, reference = tokenizers
    encoded = word_tokenizer.encode([text.encode() for text in texts])
    assert list(encoded) == [encode_token_bytes(reference, text, ()) for text in texts]


@pytest.mark.parametrize(("memory_bytes", "spellings_of_rare"), [(2**20, 1), (0, 2)])
def test_word_cache_is_bounded(monkeypatch, memory_bytes, spellings_of_rare):
    tokenizer_json = Path(tokenizer_file(TOKENIZER)).read_text(encoding="utf-8")
    word_tokenizer = WordTokenizer(tokenizer_json, memory_bytes)
    reference = Tokenizer.from_str(tokenizer_json)
    encode_words = word_tokenizer._spell
    cache_misses = Counter()
    monkeypatch.setattr(
        word_tokenizer,
        "_spell",
        lambda words: cache_misses.update(words.to_pylist()) or encode_words(words),
    )

    for text in ("common rare 4x", "other COMMON 4x", "4x rare Common", "common", ""):
        assert list(word_tokenizer.encode([text.encode()])) == [
            encode_token_bytes(reference, text, ())
        ]
    assert cache_misses == {"common": 1, "4x": 1, "other": 1, "rare": spellings_of_rare}


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_each_piece_is_placed_once_and_best_fit_matches_reference(counts):
    placements = expand_plan(plan_packing(counts, 20))
    assert Counter(length for *_, length in placements) == counts
    assert sum(count_sequence_tokens(placements, 20)) == sum(Counter(counts).elements())

    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        bin_loads = list(
            (
                Counter(bin_loads)
                - Counter([best_load])
                + Counter([best_load + length])
            ).elements()
        )
    assert count_sequence_tokens(
        expand_plan(best_fit_decreasing(counts, 20)), 20
    ) == sorted(bin_loads)


@pytest.mark.parametrize(
    "counts",
    [{51: 6, 27: 6, 26: 6, 23: 12}, {44: 2, 24: 2, 22: 2, 10: 2}, {40: 4, 30: 8}],
    ids=str,
)
def test_pairs_and_triples_fill_gaps_left_by_best_fit(counts):
    assert set(count_sequence_tokens(expand_plan(plan_packing(counts, 100)), 100)) == {
        100
    }
    assert set(
        count_sequence_tokens(expand_plan(best_fit_decreasing(counts, 100)), 100)
    ) != {100}


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    counts = {length: rng.randint(1, 10**12) // length for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    n_sequences = max(
        placement.first_sequence + placement.sequences for placement in plan
    )
    assert len(plan) < 20_000
    assert (
        sum(length * count for length, count in counts.items())
        > 0.999 * 2048 * n_sequences
    )


def test_recorded_and_edge_case_documents(spark, medium_dir, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    rows = [
        *make_numbered_documents([*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048]),
        *[document(None, "a b", None, None)] * 2,
    ]
    edge_case_dir = write_documents(tmp_path / "odd", rows * 2)
    empty_dir = write_documents(tmp_path / "none", [])
    for data_dir in (medium_dir, edge_case_dir, empty_dir):
        expected = [
            (row["doc_id"], piece, 2048 * piece, len(ids) // 4, zlib.crc32(bytes(ids)))
            for row in recorded(data_dir)
            for piece, ids in enumerate(
                batched(encode_token_bytes(tokenizer, row["text"]), 4 * 2048)
            )
        ]
        result = packed_sequences(spark, data_dir).collect()
        assert sort_rows(row[:5] for row in result) == sort_rows(expected)
        token_counts = count_sequence_tokens(
            [(row.sequence_id, row.offset, row.length) for row in result], 2048
        )
        assert len(token_counts) <= 1.005 * sum(token_counts) / 2048 + 1


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    rows = make_numbered_documents(random_words(n, n) for n in range(40))
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "pieces", "ids"),
        tokenizer_file(TOKENIZER),
        64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "stripe", "row", "number"), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(bytes)
    for row in packed_df.orderBy("piece").collect():
        assert row.stripe == row.row == "kept"
        restored[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == {
        doc_id: encode_token_bytes(tokenizer, text) for doc_id, text, *_ in rows
    }


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    expected = encode_token_bytes(
        Tokenizer.from_file(tokenizer_file(TOKENIZER)), "a\ufffdb"
    )
    assert (
        tokenize_into_pieces(invalid_df, tokenizer_file(TOKENIZER)).first().ids
        == expected
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(
            create_df(
                spark, [(1, 0, length)], "doc_id BIGINT, piece INT, length BIGINT"
            ),
            64,
        )
