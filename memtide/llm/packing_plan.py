"""Compute a bin-packing plan from a histogram of piece lengths.

Sequences with the same layout are planned together, so runtime and plan size depend only on the
capacity, not the number of pieces. The first pass takes pieces longest first and fills the remaining
space exactly with up to three other pieces. The rest are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_MAX_PARTS = 3


class Placement(NamedTuple):
    """A run of ``sequences`` consecutive sequences, with ``each`` pieces of ``length`` starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class ComplementIndex:
    """Remaining piece counts, with a hash index from a target sum to the length combinations that reach it.

    A pair is indexed as a leading length plus a single, and a triple as a leading length plus a pair.
    Entries are built lazily, and a combination is permanently pruned once its pieces are exhausted.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.left = Counter(counts)
        self._lengths = sorted(counts)
        self._leads: dict[tuple[int, int], list[int]] = {}

    def complement(self, gap: int, reserved_length: int) -> tuple[int, ...] | None:
        """Find the fewest available lengths that sum to ``gap``, excluding one piece of ``reserved_length``."""
        if not gap:
            return ()
        combinations = (
            self._find(gap, n_parts, (reserved_length,))
            for n_parts in range(1, _MAX_PARTS + 1)
        )
        return next(filter(None, combinations), None)

    def _find(
        self, total: int, n_parts: int, reserved: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        if n_parts == 1:
            return (total,) if self.left[total] > reserved.count(total) else None
        if (n_parts, total) not in self._leads:
            start, end = (
                bisect_left(self._lengths, length)
                for length in (total / n_parts, total)
            )
            self._leads[n_parts, total] = [
                length for length in self._lengths[start:end][::-1] if self.left[length]
            ]
        candidates = self._leads[n_parts, total]
        # Try the most balanced split first, to save short pieces for the gaps that need them.
        for i in reversed(range(len(candidates))):
            candidate = candidates[i]
            is_available = self.left[candidate] > reserved.count(candidate)
            if is_available and (
                rest := self._find(
                    total - candidate, n_parts - 1, (*reserved, candidate)
                )
            ):
                return (candidate, *rest)
            if not (
                self.left[candidate]
                and self._find(total - candidate, n_parts - 1, (candidate,))
            ):
                del candidates[i]
        return None


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` pieces of each length (1 to ``capacity``) to sequences numbered from 0."""
    index = ComplementIndex(counts)
    placements = []
    next_seq_id = 0
    for length in sorted(counts, reverse=True):
        while (
            index.left[length]
            and (complement := index.complement(capacity - length, length)) is not None
        ):
            pattern = Counter((length, *complement))
            n_seqs = min(
                index.left[piece_length] // per_seq
                for piece_length, per_seq in pattern.items()
            )
            offset = 0
            for piece_length, per_seq in pattern.items():
                placements.append(
                    Placement(piece_length, next_seq_id, n_seqs, per_seq, offset)
                )
                index.left[piece_length] -= n_seqs * per_seq
                offset += piece_length * per_seq
            next_seq_id += n_seqs
    return [*placements, *best_fit_decreasing(index.left, capacity, next_seq_id)]


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int, next_seq_id: int = 0
) -> Iterator[Placement]:
    """Assign each piece, longest first, to the fullest new sequence with enough remaining capacity."""
    # Runs of sequences with equal remaining capacity, as (gap, first sequence id, count) in ascending order.
    open_runs: list[tuple[int, int, int]] = []
    for length, n_pieces in sorted(counts.items(), reverse=True):
        while n_pieces:
            run_idx = bisect_left(open_runs, (length,))
            if run_idx < len(open_runs):
                gap, first_seq_id, n_seqs = open_runs.pop(run_idx)
            else:
                gap = capacity
                first_seq_id = next_seq_id
                n_seqs = -(-n_pieces // (capacity // length))
                next_seq_id += n_seqs
            per_seq = min(gap // length, n_pieces)
            n_used = min(n_seqs, n_pieces // per_seq)
            yield Placement(length, first_seq_id, n_used, per_seq, capacity - gap)
            n_pieces -= n_used * per_seq
            insort(open_runs, (gap - per_seq * length, first_seq_id, n_used))
            if n_used < n_seqs:
                insort(open_runs, (gap, first_seq_id + n_used, n_seqs - n_used))
