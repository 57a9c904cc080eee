"""Per-cluster sufficient statistics, computed in one pass, and the center updates based on them.

The fair update follows Ghadiri, Samadi and Vempala, "Socially Fair k-Means Clustering" (2021).
"""

from typing import NamedTuple

import numpy as np

from fairstream.functions.geometry import squared_norms
from fairstream.functions.vectors import N_GROUPS, A, B

# Number of values evaluated in the bisection search for the group weight gamma.
SEARCH_EVALUATIONS = 10

# Relative tolerance for equality checks, so that results do not depend on summation order.
EQUALITY_TOLERANCE = 1e-12

# The multi-group update stops once the maximum cost is provably within this relative optimality gap.
MINIMAX_GAP = 1e-5
MAX_MINIMAX_ROUNDS = 1_000_000


def sum_by_cluster(
    offsets: np.ndarray,
    cluster_ids: np.ndarray,
    group_ids: np.ndarray,
    k: int,
    weights: np.ndarray | None = None,
    n_groups: int = N_GROUPS,
) -> np.ndarray:
    """Sum point counts, squared distances and offsets from the center, by cluster and group."""
    bin_ids = cluster_ids * n_groups + group_ids
    terms = [squared_norms(offsets), *offsets]
    if weights is not None:
        terms = [term * weights for term in terms]
    sums = [np.bincount(bin_ids, term, k * n_groups) for term in (weights, *terms)]
    return np.stack(sums, axis=-1).reshape(k, n_groups, -1)


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    is_zero = denominator == 0
    return np.where(is_zero, 0.0, numerator / np.where(is_zero, 1.0, denominator))


class Moments(NamedTuple):
    """Cluster centers and the ``sum_by_cluster`` totals of their assigned points.

    Sums are relative to the centers rather than the origin, which preserves precision when the
    points' spread is tiny compared to their magnitude. Any leading axes index independent models.
    """

    centers: np.ndarray
    totals: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of points per cluster and group."""
        return self.totals[..., 0]

    @property
    def mean_offsets(self) -> np.ndarray:
        """The offset of each group mean from its cluster center; 0 for an empty group."""
        return safe_divide(self.totals[..., 2:], self.totals[..., :1])

    @property
    def scatter(self) -> np.ndarray:
        """The sum of squared distances to the group mean, per cluster and group."""
        explained = self.counts * (self.mean_offsets**2).sum(axis=-1)
        return np.where(
            self.counts > 1, np.maximum(self.totals[..., 1] - explained, 0.0), 0.0
        )

    @property
    def group_costs(self) -> np.ndarray:
        """Each group's mean squared distance to the nearest center; 0 for an empty group."""
        return safe_divide(self.totals[..., 1].sum(axis=-2), self.counts.sum(axis=-2))

    @property
    def phi(self) -> np.ndarray:
        """The fair k-means objective: the maximum of the costs of groups A and B."""
        return self.group_costs[..., [A, B]].max(axis=-1)

    def scores(self) -> dict:
        """Return a single model's group sizes, group costs and objectives, keyed by column name."""
        group_sizes = self.counts.sum(axis=0)
        return {
            "n_a": int(group_sizes[A]),
            "n_b": int(group_sizes[B]),
            "cost_a": float(self.group_costs[A]),
            "cost_b": float(self.group_costs[B]),
            "phi": float(self.phi),
            "delta": (
                float(self.totals[..., 1].sum() / group_sizes.sum())
                if group_sizes.any()
                else None
            ),
        }


def lloyd_centers(moments: Moments) -> np.ndarray:
    """Return each cluster's mean across all groups. Empty clusters keep their centers."""
    pooled = moments.totals.sum(axis=-2)
    return moments.centers + safe_divide(pooled[..., 2:], pooled[..., :1])


def fair_centers(moments: Moments) -> np.ndarray:
    """Return the centers after one fair k-means update."""
    return fair_step(moments)[0]


def fair_step(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate each center between its two group means to balance the group costs.

    Weighting A's cost by gamma and B's by 1 - gamma determines the optimal point on each segment.
    Bisection searches for the gamma that equalizes the costs. Returns the centers and that gamma.
    A center is left unchanged if its group means coincide, which includes empty clusters.
    """
    group_sizes = moments.counts.sum(axis=-2, keepdims=True)
    fractions = safe_divide(moments.counts, group_sizes)
    fixed_costs = safe_divide(moments.scatter, group_sizes).sum(axis=-2)
    offsets_a = moments.mean_offsets[..., A, :]
    segments = moments.mean_offsets[..., B, :] - offsets_a
    sq_lengths = (segments**2).sum(axis=-1)

    def compute_interp_factor(gamma: np.ndarray) -> np.ndarray:
        weight_b = (1 - gamma[..., None]) * fractions[..., B]
        return safe_divide(weight_b, gamma[..., None] * fractions[..., A] + weight_b)

    def compute_cost(group: int, rel_distance: np.ndarray) -> np.ndarray:
        return fixed_costs[..., group] + (
            fractions[..., group] * sq_lengths * rel_distance**2
        ).sum(axis=-1)

    gamma = np.full(sq_lengths.shape[:-1], 0.5)
    for step_size in 0.5 ** np.arange(2, SEARCH_EVALUATIONS + 1):
        interp_factor = compute_interp_factor(gamma)
        cost_a = compute_cost(A, interp_factor)
        cost_b = compute_cost(B, 1 - interp_factor)
        costs_differ = np.abs(cost_a - cost_b) > EQUALITY_TOLERANCE * cost_a
        gamma += np.where(costs_differ, np.copysign(step_size, cost_a - cost_b), 0.0)

    means_differ = sq_lengths > EQUALITY_TOLERANCE**2 * (offsets_a**2).sum(axis=-1)
    shifts = offsets_a + compute_interp_factor(gamma)[..., None] * segments
    return moments.centers + np.where(means_differ[..., None], shifts, 0.0), gamma


def minimax_centers(moments: Moments) -> np.ndarray:
    """Return the centers that minimize the maximum group cost for fixed cluster assignments.

    For given group weights, the optimal centers are weighted averages of the group means, and their
    weighted cost is a lower bound on the optimum. As in Lawson's algorithm, higher-cost groups are
    upweighted until the maximum cost converges to that bound. Empty clusters keep their centers.
    """
    group_sizes = moments.counts.sum(axis=0)
    fractions = safe_divide(moments.counts, group_sizes)
    fixed_costs = safe_divide(moments.scatter, group_sizes).sum(axis=0)
    offsets = moments.mean_offsets
    weights = np.ones(len(group_sizes))
    abs_tolerance = EQUALITY_TOLERANCE * moments.group_costs.max()
    for _ in range(MAX_MINIMAX_ROUNDS):
        offset_weights = (fractions * weights)[..., None]
        shifts = safe_divide(
            (offset_weights * offsets).sum(axis=1), offset_weights.sum(axis=1)
        )
        costs = fixed_costs + (
            fractions * ((offsets - shifts[:, None]) ** 2).sum(axis=2)
        ).sum(axis=0)
        if (
            costs.max()
            <= (1 + MINIMAX_GAP) * np.average(costs, weights=weights) + abs_tolerance
        ):
            return moments.centers + shifts
        weights *= np.sqrt(costs)
        weights = np.maximum(weights / weights.sum(), EQUALITY_TOLERANCE)
    raise RuntimeError("the groups' weights did not settle")
