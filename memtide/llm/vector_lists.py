"""Fit the parameters of an inverted file (IVF) vector index on a sample: rotation, centroids and probe count."""

from dataclasses import dataclass

import numpy as np

from memtide.llm.dimension_scan import normalize_rows

_KMEANS_ITERATIONS = 10
_SAMPLES_PER_LIST = 8
_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class VectorLists:
    """A random rotation, each inverted list's rotated unit centroid, and the number of lists probed per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.rotation)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize ``vectors`` to unit length and apply the rotation."""
        return normalize_rows(vectors).astype(np.float32) @ self.rotation


def fit_lists(
    sample: np.ndarray, n_lists: int, k: int, target_recall: float, seed: int
) -> VectorLists:
    """Fit centroids on half of ``sample``, and calibrate the probe count for ``target_recall`` on the rest."""
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0].astype(
        np.float32
    )
    rotated = normalize_rows(sample).astype(np.float32) @ rotation
    train_vectors = rotated[::2]
    holdout_vectors = rotated[1::2]
    centroids = _fit_centroids(
        train_vectors, max(1, min(n_lists, len(train_vectors) // _SAMPLES_PER_LIST))
    )
    return VectorLists(
        rotation,
        centroids,
        _estimate_probe_count(target_recall, holdout_vectors, centroids, k),
    )


def _fit_centroids(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run spherical k-means. Convergence is not required, since the probe count is calibrated on the result."""
    centroids = vectors[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        is_nonempty = sums.any(axis=1)
        centroids[is_nonempty] = normalize_rows(sums[is_nonempty])
    return centroids


def _estimate_probe_count(
    target_recall: float, vectors: np.ndarray, centroids: np.ndarray, k: int
) -> int:
    """Estimate how many lists to probe to reach ``target_recall``, using a subset of ``vectors`` as queries.

    Neighbours in the full table are closer than those in a sample, so the estimate is conservative.
    """
    if len(vectors) <= k:
        return len(centroids)
    centroid_scores = vectors @ centroids.T
    similarities = vectors[:_CALIBRATION_QUERIES] @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    neighbours = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    list_ranks = np.argsort(
        np.argsort(-centroid_scores[:_CALIBRATION_QUERIES], axis=1, kind="stable"),
        axis=1,
    )
    neighbour_list_ranks = np.take_along_axis(
        list_ranks, centroid_scores.argmax(axis=1)[neighbours], axis=1
    )
    return int(np.quantile(neighbour_list_ranks, target_recall, method="higher")) + 1
