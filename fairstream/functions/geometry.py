"""NumPy distance helpers that tasks apply to one Arrow batch of points at a time.

``coords`` has shape ``(dim, n_points)``; ``centers`` has shape ``(n_centers, dim)``.
"""

import numpy as np
import pyarrow as pa

# Approximate number of point-to-center scores per tile, sized to fit in the CPU cache.
TILE_SIZE = 1 << 18


def to_coordinate_matrix(features: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow array of length-``dim`` lists to a ``(dim, n_points)`` matrix."""
    return np.ascontiguousarray(features.flatten().to_numpy().reshape(-1, dim).T)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each column's squared norm, summed axis by axis so equal columns get equal sums."""
    total = np.zeros(vectors.shape[1:])
    for component in vectors:
        total += component * component
    return total


def squared_distances(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_centers, n_points)``."""
    total = np.zeros((len(centers), coords.shape[1]))
    for axis, values in enumerate(coords):
        total += (values - centers[:, axis, None]) ** 2
    return total


class NearestCenter:
    """Find each point's nearest center, breaking ties by lowest cluster id.

    Centers are ranked with a single-precision matrix product. If a second center scores within
    that product's error bound of the best, the point falls back to direct distance computation,
    so the result always matches the direct method.
    """

    def __init__(self, centers: np.ndarray):
        self._by_axis = np.ascontiguousarray(centers.T)
        self._numbers = np.sort(np.unique(centers, axis=0, return_index=True)[1])
        self._distinct = centers[self._numbers]
        self._origin = np.median(self._distinct, axis=0)[:, None]
        shifted = self._distinct.T - self._origin
        sq_norms = squared_norms(shifted)
        # Multiplying by [x, 1] gives |x - c|^2 - |x|^2 for a point x and each center c.
        self._ranking = np.column_stack([-2.0 * shifted.T, sq_norms]).astype(np.float32)
        self._shortest = float(sq_norms.min())
        self._precision = (len(shifted) + 3) * float(np.finfo(np.float32).eps)

    def __call__(self, coords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cluster id and its offset from that cluster's center."""
        cluster_ids = np.empty(coords.shape[1], dtype=np.intp)
        points_per_tile = max(16, TILE_SIZE // len(self._distinct))
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, len(cluster_ids), points_per_tile):
                tile = slice(start, start + points_per_tile)
                cluster_ids[tile] = self._numbers.take(self._closest(coords[:, tile]))
        offsets = self._by_axis.take(cluster_ids, axis=1)
        return cluster_ids, np.subtract(coords, offsets, out=offsets)

    def _closest(self, coords: np.ndarray) -> np.ndarray:
        augmented = np.ones((len(coords) + 1, coords.shape[1]), dtype=np.float32)
        shifted = np.subtract(coords, self._origin, out=augmented[:-1])
        scores = self._ranking @ augmented
        # A candidate center for a point x has norm at most 2|x| plus the smallest center norm,
        # which bounds the terms of its score. The additive constant covers underflow.
        term_bound = 16 * (np.einsum("ij,ij->j", shifted, shifted) + self._shortest)
        error_bound = self._precision * term_bound + 1e-30
        is_candidate = (scores <= scores.min(axis=0) + error_bound).view(np.uint8)
        indices = np.arange(len(scores), dtype=np.min_scalar_type(len(scores)))
        nearest = (is_candidate * indices[:, None]).max(axis=0)
        ambiguous = np.flatnonzero(is_candidate.sum(axis=0, dtype=indices.dtype) != 1)
        if len(ambiguous):
            nearest[ambiguous] = squared_distances(
                coords[:, ambiguous], self._distinct
            ).argmin(axis=0)
        return nearest
