"""Split batches of text into words, and hash words and word windows, using vectorized NumPy operations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from memtide.llm.batches import lengths_to_offsets, positions_in_segments

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + _GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def extend_windows(hashes: np.ndarray, length: int, target_length: int) -> np.ndarray:
    """Derive the hashes of all ``target_length``-word windows from those of all ``length``-word windows.

    Each hash combines the window's prefix and suffix hashes, so each step can double the length.
    """
    while length < target_length:
        step = min(length, target_length - length)
        hashes = mix_hash64(hashes[:-step] * _GAMMA + hashes[step:])
        length += step
    return hashes


class Words:
    """The words in a batch of texts, defined as byte runs delimited by ASCII whitespace.

    Attributes:
        data: All texts concatenated into one buffer, each surrounded by whitespace.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        text_starts: Start offset of each text in ``data``, followed by an end sentinel.
        offsets: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes], split_before: bytes = b""):
        """Split ``texts`` on whitespace, and before any byte in ``split_before`` that follows a letter a-z."""
        self.data = b"\n".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (codes == ord(" ")) | (codes - ord("\t") < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        if split_before:
            delimiter_offsets = np.flatnonzero(
                np.logical_or.reduce([codes == byte for byte in split_before])
            )
            split_points = delimiter_offsets[
                codes[delimiter_offsets - 1] - ord("a") < 26
            ]
            boundaries = np.sort(
                np.concatenate([boundaries, split_points, split_points]), kind="stable"
            )
        self._edges = boundaries
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(boundaries, self.text_starts) // 2

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        if not len(self):
            return pa.array([], pa.binary())
        buffers = [
            None,
            pa.py_buffer(self._edges.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's dictionary index."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunk_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash64(
            chunk_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * (positions_in_segments(n_extra_chunks) + 1)
        chunks = (
            chunk_view[self.starts[word_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix_hash64(chunks ^ mix_hash64(offsets)))
        return mix_hash64(hashes + lengths.astype(np.uint64))
