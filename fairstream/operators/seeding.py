"""Cluster centre initialization, based on Bahmani et al., "Scalable K-Means++" (2012).

All randomness comes from hashing the seed with the point ids, or with the coordinates if there
are no ids. The result is therefore independent of partitioning and row order.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.geometry import (
    NearestCenter,
    squared_distances,
    squared_norms,
)
from fairstream.functions.moments import Moments, lloyd_centers, sum_by_cluster
from fairstream.operators.blocks import Block, PointBlocks
from fairstream.operators.training import compute_moments

SAMPLING_PASSES = 3
CANDIDATES_PER_CENTER = 24

# Trial and iteration counts for reducing the weighted candidates to k centres.
TRIALS_PER_CENTER = 8
REFINEMENT_STEPS = 20

# The multipliers of the SplitMix64 hash.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def seed_centers(blocks: PointBlocks, k: int, seed: int) -> np.ndarray:
    """Choose ``k`` distinct, well-spread initial centres inside the points' bounding box.

    Fewer are returned only if there are fewer than ``k`` distinct points.
    """
    candidates = sample_candidates(
        blocks, CANDIDATES_PER_CENTER * require_int("k", k), seed, k
    )
    if len(candidates) <= k:
        return candidates
    weights = compute_moments(blocks, candidates).counts.sum(axis=1)
    return cluster_candidates(candidates, weights, k, seed)


def sample_candidates(
    blocks: PointBlocks, size: int, seed: int, min_size: int = 1
) -> np.ndarray:
    """Sample up to ``size`` distinct points that cover the data, including outlying regions.

    The first pass samples uniformly. Later passes weight each point by its squared distance to
    the nearest candidate. Sampling continues until there are ``min_size`` points or none remain.
    """
    n_buckets = max(1, size // SAMPLING_PASSES)
    rng = np.random.default_rng(require_int("seed", seed, 0))
    candidates = np.empty((0, blocks.dim))
    n_passes = 0
    while len(candidates) < (size if n_passes < SAMPLING_PASSES else min_size):
        sample = _draw_weighted_sample(
            blocks, candidates, n_buckets, rng.integers(2**64, dtype=np.uint64)
        )
        if not sample:
            break
        candidates = np.vstack([candidates, np.unique(sample, axis=0)])
        n_passes = n_passes + 1
    return candidates[:size]


def cluster_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit up to ``k`` centres to a small weighted set with greedy k-means++, then Lloyd steps."""
    coords = candidates.T
    rng = np.random.default_rng(seed)
    center_indices = []
    costs = np.full(len(candidates), np.inf)
    while len(center_indices) < k and costs.any():
        sample_weights = weights * costs if center_indices else weights
        trials = rng.choice(
            len(candidates), TRIALS_PER_CENTER, p=sample_weights / sample_weights.sum()
        )
        trial_costs = np.minimum(costs, squared_distances(coords, candidates[trials]))
        best_trial = (trial_costs @ weights).argmin()
        center_indices.append(trials[best_trial])
        costs = trial_costs[best_trial]

    centers = candidates[center_indices]
    for _ in range(REFINEMENT_STEPS):
        clusters, offsets = NearestCenter(centers)(coords)
        totals = sum_by_cluster(
            offsets, clusters, np.zeros_like(clusters), len(center_indices), weights
        )
        centers = lloyd_centers(Moments(centers, totals))
    return centers.clip(candidates.min(axis=0), candidates.max(axis=0))


def _draw_weighted_sample(
    blocks: PointBlocks, candidates: np.ndarray, n_buckets: int, seed: np.uint64
) -> list[list[float]]:
    """Hash the points into ``n_buckets`` buckets and draw one weighted sample from each.

    Each point gets an exponentially distributed key with its weight as the rate, and the point
    with the smallest key is selected.
    """
    nearest = NearestCenter(candidates) if len(candidates) else None
    dim = blocks.dim

    def sample_partition(task_blocks: Iterator[Block]) -> dict:
        min_keys = np.full(n_buckets, np.inf)
        samples = np.zeros((n_buckets, dim))
        for coords, _, ids in task_blocks:
            hashes = _hash_columns(
                ids[None] if len(ids) else coords.view(np.uint64), seed
            )
            buckets = (hashes % np.uint64(n_buckets)).astype(np.intp)
            sample_keys = -np.log(((hashes >> np.uint64(12)) + 0.5) / 2.0**52)
            if nearest:
                with np.errstate(divide="ignore"):
                    sample_keys /= squared_norms(nearest(coords)[1])
            np.minimum.at(min_keys, buckets, sample_keys)
            is_min = sample_keys == min_keys[buckets]
            samples[buckets[is_min]] = coords[:, is_min].T
        return {"lane": np.arange(n_buckets), "wait": min_keys, "point": list(samples)}

    partition_samples = blocks.per_task(
        sample_partition, "lane bigint, wait double, point array<double>"
    )
    samples = (
        partition_samples.where(F.col("wait") < float("inf"))
        .groupBy("lane")
        .agg(F.min(F.struct("wait", "point"))["point"].alias("point"))
    )
    return [row.point for row in sorted(samples.collect())]


def _hash_columns(values: np.ndarray, seed: np.uint64) -> np.ndarray:
    hashes = np.full(values.shape[1], seed)
    for row in values:
        hashes += row
        for multiplier in HASH_MULTIPLIERS:
            hashes ^= hashes >> np.uint64(31)
            hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))
