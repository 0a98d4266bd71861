"""Test the batch helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from memtide.llm.batches import slice_by_bytes, segment_sums
from memtide.llm.words import Words, extend_windows

TEXTS = st.lists(
    st.lists(st.sampled_from(b"aaaab \t\r\x00\xff,"), max_size=60).map(bytes),
    max_size=6,
)


@settings(max_examples=200)
@given(TEXTS)
def test_tokenization_and_hashing_match_python_split(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    distinct, index = words.distinct()
    assert distinct.take(index).to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_punctuation_is_split_only_after_lowercase_letters():
    words = Words([b"ab,, 1, B.", b",c."], split_before=b",.")
    distinct, index = words.distinct()
    assert distinct.take(index).to_pylist() == [b"ab", b",,", b"1,", b"B.", b",c", b"."]
    assert words.counts.tolist() == [4, 2]


@settings(max_examples=100)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=80), st.integers(1, 14))
def test_window_hashes_match_only_for_equal_windows(tokens, length):
    hashes = extend_windows(Words([b" ".join(tokens)]).hashes(), 1, length).tolist()
    windows = [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_slices_cover_all_rows_and_end_after_byte_limit():
    texts = pa.array([b"aaa", b"", b"bbbbbbbbbb", b"c", b"d"])
    assert list(slice_by_bytes(texts, limit=4)) == [slice(0, 3), slice(3, 5)]
    assert list(slice_by_bytes(texts[:0], limit=4)) == []


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
