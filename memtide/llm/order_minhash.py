"""Order MinHash: a sketch whose collision probability tracks edit similarity.

Plain MinHash treats a text as a set. Here each k-mer is labelled with its occurrence number to
capture repeats, and each sketch entry combines several minima in text order to capture ordering.

See Marçais et al., "Locality-sensitive hashing for the edit distance".
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from memtide.llm.alignment import is_within_edit_distance
from memtide.llm.words import Words, extend_windows, mix_hash64

_MAX_RANKS_PER_BATCH = 2**21


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and methods for sketching and comparing texts.

    Each text is ASCII-lowercased and represented as a sequence of k-mers. A text with fewer than ``k``
    words, even none, is a single k-mer. Similarity is ``1 - edit distance / longer sequence length``.
    With the defaults, the probability that two texts share no sketch entry is about 1 in 5,000 at the
    threshold, and 1 in 200 million at a similarity of 0.9.

    Attributes:
        k: The number of words per k-mer.
        threshold: The minimum similarity for near duplicates.
        entries: The number of hash functions, each of which produces one sketch entry.
        minima: The number of k-mers per entry.
    """

    k: int = 5
    threshold: float = 0.8
    entries: int = 24
    minima: int = 3

    def __post_init__(self):
        if min(self.k, self.entries, self.minima) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "k, entries and minima must be positive, and threshold in (0, 1]"
            )

    def sequences(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the full sequence of k-mer hashes for each text."""
        words = Words([text.lower() for text in texts])
        hashes = words.hashes()
        kmers = extend_windows(hashes, 1, self.k)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.k:
                yield kmers[start : end - self.k + 1]
            elif end > start:
                yield extend_windows(hashes[start:end], 1, end - start)
            else:
                yield np.zeros(1, np.uint64)

    def sketches(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of sketch entries per sequence. Different hash functions produce distinct entries."""
        seeds = np.arange(self.entries, dtype=np.uint64)
        multipliers = mix_hash64(seeds).astype(np.uint32) | 1
        min_kmers = np.zeros((self.minima, len(sequences), self.entries), np.uint64)
        for row, kmers in enumerate(sequences):
            hashes = hash_with_occurrence(kmers).astype(np.uint32)
            step = _MAX_RANKS_PER_BATCH // len(kmers) + 1
            for start in range(0, self.entries, step):
                indices = _bottom_k_indices(
                    multipliers[start : start + step, None] * hashes, self.minima
                )
                min_kmers[: len(indices), row, start : start + step] = kmers[indices]
        entries = seeds
        for kmers in min_kmers:
            entries = mix_hash64(entries) + kmers
        return entries.view(np.int64)

    def least_overlap(self, length: int) -> int:
        """Return the minimum number of labelled k-mers a sequence of ``length`` shares with a near duplicate."""
        return math.ceil(round(self.threshold * length, 6))

    def are_near(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check whether two sequences meet the similarity threshold, using banded alignment."""
        length = max(len(first), len(second))
        overlap = len(
            np.intersect1d(
                hash_with_occurrence(first),
                hash_with_occurrence(second),
                assume_unique=True,
            )
        )
        return is_within_edit_distance(
            first,
            second,
            length - self.least_overlap(length),
            at_least=length - overlap,
        )


def hash_with_occurrence(kmers: np.ndarray) -> np.ndarray:
    """Combine each k-mer's hash with its number of previous occurrences, so that repeats are distinct."""
    ordered = np.sort(kmers)
    if (ordered[1:] != ordered[:-1]).all():
        return kmers
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(ordered, ordered)
    return np.where(occurrence > 0, mix_hash64(kmers + occurrence), kmers)


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` lowest ranks, as one ascending column per input row."""
    rows, indices = np.arange(len(ranks)), []
    for _ in range(min(k, ranks.shape[1])):
        indices.append(ranks.argmin(axis=1))
        ranks[rows, indices[-1]] = 2**32 - 1
    return np.sort(indices, axis=0)
