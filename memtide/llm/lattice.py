"""Subword segmentation lattices, vectorized over batches of words.

A word's probability is the sum, over all its segmentations, of the product of their pieces'
probabilities. The forward algorithm computes that sum in log space, one byte position at a time.

See Kudo, "Subword regularization".
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from memtide.llm.batches import (
    lengths_to_offsets,
    positions_in_segments,
    slice_by_bytes,
)
from memtide.llm.vocabularies import WORD_START, Trie

_MAX_BYTES_PER_BATCH = 2**19


class PieceSet:
    """A subword vocabulary. It must include a single-byte piece for every byte in the input words."""

    def __init__(self, pieces: Sequence[bytes]):
        trie = Trie(piece[::-1] for piece in pieces)
        self.size = len(pieces)
        self._piece_at = np.full(len(trie.children) + 1, -1, np.int32)
        self._piece_at[trie.ends] = np.arange(self.size)

        edges = np.array(list(trie.children), np.int64)
        depths = [0]
        for edge in trie.children:
            depths.append(depths[edge >> 8] + 1)
        nodes_by_depth = (
            np.flatnonzero(np.equal(depths, depth))
            for depth in range(1, max(depths) + 1)
        )
        self._levels = [(pa.array(edges[nodes - 1]), nodes) for nodes in nodes_by_depth]

    def log_probabilities(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's natural log probability from the pieces' ``log_probs``."""
        batch_results = [
            lattice.forward(log_probs)[lattice.last_nodes]
            for _, lattice in self._lattices(words)
        ]
        return np.concatenate([[], *batch_results])

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations, weighting words by ``counts``."""
        expected = np.zeros(self.size)
        for rows, lattice in self._lattices(words):
            expected += np.bincount(
                lattice.pieces, lattice.edge_flows(log_probs, counts[rows]), self.size
            )
        return expected

    def ending_at(
        self, data: np.ndarray, ends: np.ndarray, max_widths: np.ndarray
    ) -> Iterator[tuple]:
        """Find the pieces ending at ``ends``, yielding (indices into ``ends``, widths, piece IDs) per width.

        ``max_widths`` limits how many bytes of ``data`` a piece may span before each end offset.
        """
        active = np.arange(len(ends))
        nodes = np.zeros(len(ends), np.int64)
        for width, (edges, children) in enumerate(self._levels, 1):
            edge_keys = pa.array(nodes << 8 | data[ends[active] - width])
            edge_idx = pc.index_in(edge_keys, edges).fill_null(-1).to_numpy()
            can_extend = (edge_idx >= 0) & (max_widths[active] >= width)
            active = active[can_extend]
            nodes = children[edge_idx[can_extend]]
            piece_ids = self._piece_at[nodes]
            matched = active[piece_ids >= 0]
            yield matched, np.full(len(matched), width), piece_ids[piece_ids >= 0]

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, "_Lattice"]]:
        return (
            (rows, _Lattice(words[rows], self))
            for rows in slice_by_bytes(words, limit=_MAX_BYTES_PER_BATCH)
        )


class _Lattice:
    """The lattice of a batch of words, with a node after every byte and an edge for every matching piece.

    Node 0 is the shared start node of all words. Edges are sorted by their end position within the word.
    """

    def __init__(self, words: pa.Array, piece_set: PieceSet):
        prefixed = pc.binary_join_element_wise(WORD_START, words.cast(pa.binary()), b"")
        lengths = pc.binary_length(prefixed).to_numpy()
        self.last_nodes = np.cumsum(lengths)
        depths = positions_in_segments(lengths)
        order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self._nodes = order + 1

        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        matches = piece_set.ending_at(data, self._nodes, depths[order] + 1)
        end_idx, widths, piece_ids = map(np.concatenate, zip(*matches))
        edge_order = np.argsort(end_idx, kind="stable")
        widths, self.pieces, self._targets = (
            widths[edge_order],
            piece_ids[edge_order],
            self._nodes[end_idx[edge_order]],
        )
        self._sources = np.where(
            widths > depths[self._targets - 1], 0, self._targets - widths
        )
        self._first_edges = lengths_to_offsets(np.bincount(end_idx))
        self._steps = lengths_to_offsets(np.bincount(depths))

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each node's forward score: the log of the total probability of all paths to it."""
        log_alpha = np.zeros(len(self._nodes) + 1)
        edge_log_probs = log_probs[self.pieces]
        for start, end in pairwise(self._steps):
            edges = slice(self._first_edges[start], self._first_edges[end])
            path_log_probs = log_alpha[self._sources[edges]] + edge_log_probs[edges]
            edge_offsets = self._first_edges[start:end] - edges.start
            log_alpha[self._nodes[start:end]] = np.logaddexp.reduceat(
                path_log_probs, edge_offsets
            )
        return log_alpha

    def edge_flows(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each edge's expected count: its posterior probability times its word's count."""
        log_alpha = self.forward(log_probs)
        flows = np.exp(
            log_alpha[self._sources] + log_probs[self.pieces] - log_alpha[self._targets]
        )
        node_flows = np.zeros(len(log_alpha))
        node_flows[self.last_nodes] = counts
        for end, start in pairwise(self._first_edges[self._steps[::-1]]):
            flows[start:end] *= node_flows[self._targets[start:end]]
            node_flows[self._sources[start:end]] += flows[start:end]
        return flows
