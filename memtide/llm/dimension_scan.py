"""Approximate k-nearest-neighbour scan that prunes candidates on partial distances.

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any squared
distance. After each block of columns, a pair is therefore pruned if its partial distance makes it
statistically unlikely to be closer than the query's current k-th neighbour.

See Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient
distance comparison operations".
"""

from dataclasses import dataclass

import numpy as np

_TILE_ROWS = 512
# Exceeds the float32 rounding error of a squared distance between unit vectors, so ties are not pruned.
_EPSILON = 1e-5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class DimensionScan:
    """A block-wise nearest-neighbour scan with early pruning.

    Attributes:
        block_columns: Number of dimensions read between pruning tests.
        confidence: Safety margin of the pruning test. Larger values prune later and improve recall.
    """

    block_columns: int = 16
    confidence: float = 2.1

    def column_blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        """Split rotated unit vectors into contiguous float32 column blocks."""
        split_points = range(self.block_columns, rotated.shape[1], self.block_columns)
        return [
            np.ascontiguousarray(block, np.float32)
            for block in np.split(rotated, split_points, axis=1)
        ]

    def nearest(
        self,
        queries: list[np.ndarray],
        bounds: np.ndarray,
        vectors: list[np.ndarray],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector row indices of the candidates for each query's top ``k``.

        ``bounds`` holds a known upper bound on the squared distance to each query's neighbours. The
        bounds are tightened after every tile of vectors.
        """
        top_k = np.full((len(bounds), k), np.inf, np.float32)
        candidates = []
        for start in range(0, len(vectors[0]), _TILE_ROWS):
            tile = [block[start : start + _TILE_ROWS] for block in vectors]
            query_idx, vector_idx, distances = self.survivors(queries, bounds, tile)
            distance_matrix = np.full((len(bounds), len(tile[0])), np.inf, np.float32)
            distance_matrix[query_idx, vector_idx] = distances
            top_k = np.partition(np.hstack([top_k, distance_matrix]), k - 1, axis=1)[
                :, :k
            ]
            bounds = np.minimum(bounds, top_k[:, k - 1])
            in_bound = distances <= bounds[query_idx] + _EPSILON
            candidates.append(
                (query_idx[in_bound], vector_idx[in_bound] + start, distances[in_bound])
            )
        query_idx, vector_idx, distances = map(np.concatenate, zip(*candidates))
        in_bound = distances <= bounds[query_idx] + _EPSILON
        return query_idx[in_bound], vector_idx[in_bound]

    def survivors(
        self, queries: list[np.ndarray], bounds: np.ndarray, vectors: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector indices and squared distances of the unpruned pairs."""
        dims_read = np.cumsum([block.shape[1] for block in vectors])
        max_ratios = np.minimum(
            dims_read / dims_read[-1] * (1 + self.confidence / np.sqrt(dims_read)) ** 2,
            1,
        )

        partial = (
            _squared_norms(queries[0])[:, None]
            + _squared_norms(vectors[0])
            - 2 * queries[0] @ vectors[0].T
        )
        query_idx, vector_idx = np.nonzero(
            partial <= max_ratios[0] * bounds[:, None] + _EPSILON
        )
        distances = partial[query_idx, vector_idx]
        for max_ratio, query_block, vector_block in zip(
            max_ratios[1:], queries[1:], vectors[1:]
        ):
            distances += _squared_norms(
                query_block.take(query_idx, axis=0)
                - vector_block.take(vector_idx, axis=0)
            )
            in_bound = distances <= (max_ratio * bounds + _EPSILON)[query_idx]
            query_idx = query_idx[in_bound]
            vector_idx = vector_idx[in_bound]
            distances = distances[in_bound]
        return query_idx, vector_idx, distances


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
