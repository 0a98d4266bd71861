"""Bit-parallel banded edit distance, computing one column of the band per step.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances".
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MAX_CELLS_PER_BATCH = 2**22
_MIN_BAND_WIDTH = 128


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int, at_least: int = 0
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts near ``at_least``, a known lower bound, and doubles, so similar sequences are cheap.
    """
    longer, shorter = sorted([first, second], key=len, reverse=True)
    band = max(at_least, len(longer) - len(shorter))
    if band > max_distance:
        return False
    while True:
        band = min(max(2 * band, _MIN_BAND_WIDTH), max_distance)
        if banded_edit_distance(longer, shorter, band) <= max_distance:
            return True
        if band == max_distance:
            return False


def banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound on it.

    ``band`` must be at least the difference of the lengths.
    """
    length_diff = len(longer) - len(shorter)
    margin = (band - length_diff) // 2
    width = length_diff + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (margin + length_diff)

    # Vertical deltas: bit i is set if band cell i is one more (v_pos) or one less (v_neg) than the cell above.
    v_neg = (1 << margin) - 1
    v_pos = band_mask ^ v_neg
    distance = length_diff
    for match_mask in _matches(longer, shorter, margin, width):
        diag_zero = (
            ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
        h_pos = v_neg | band_mask ^ (diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        diag_zero >>= 1
        v_pos = h_neg | band_mask ^ (diag_zero | h_pos)
        v_neg = diag_zero & h_pos
    return distance


def _matches(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """For each element of ``shorter``, yield a bitmask of the band positions where ``longer`` matches it."""
    if not len(shorter):
        return
    _, codes = np.unique(np.concatenate([longer, shorter]), return_inverse=True)
    padding = np.full(margin, -1)
    bands = sliding_window_view(
        np.concatenate([padding, codes[: len(longer)], padding]), width
    )
    items = codes[len(longer) :, None]
    step = _MAX_CELLS_PER_BATCH // width + 1
    for start in range(0, len(shorter), step):
        packed = np.packbits(
            bands[start : start + step] == items[start : start + step], 1, "little"
        )
        data, row_bytes = packed.tobytes(), packed.shape[1]
        yield from [
            int.from_bytes(data[i : i + row_bytes], "little")
            for i in range(0, len(data), row_bytes)
        ]
