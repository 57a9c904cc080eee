"""Balanced clustering: every cluster contains groups A and B in their overall proportion.

Each cluster has a price (a Lagrange multiplier) that raises the assignment cost for one group and
lowers it for the other. The optimal balanced assignment minimises each point's distance plus
price, so only k prices have to be fitted, from aggregates over the points. The assignment is
regularised slightly, as in entropic optimal transport (Cuturi, "Sinkhorn Distances", 2013). This
makes the aggregates smooth in the prices and lets duplicate points be split across clusters.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.geometry import to_coordinate_matrix, squared_distances
from fairstream.functions.moments import safe_divide
from fairstream.functions.randomness import uniform
from fairstream.functions.vectors import N_GROUPS, A, B, group_index
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.seeding import cluster_candidates
from fairstream.operators.summary import summarize

SUMMARY_POINTS_PER_CLUSTER = 64
CENTER_STEPS = 25

# Number of additional random initialisations. The best unconstrained centres can be a poor
# initialisation when the groups are well separated.
RANDOM_STARTS = 4

# Entropic regularisation strength, as a fraction of the mean cost of an unconstrained clustering.
SOFTNESS = 0.02

# Convergence tolerance: the maximum difference between a cluster's shares of all A and all B points.
SHARE_TOLERANCE = 5e-4
MAX_PRICE_STEPS = 100


class PricedCenters(NamedTuple):
    """Centres and their prices. ``charges`` scales the prices per group and is negative for B."""

    centers: np.ndarray
    prices: np.ndarray
    charges: np.ndarray
    softness: float

    def choices(
        self, distances: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assignment probabilities and soft minimum price-adjusted cost."""
        adjusted_costs = distances + self.prices[:, None] * self.charges[groups]
        min_cost = adjusted_costs.min(axis=0)
        exp_scores = np.exp(
            np.maximum((min_cost - adjusted_costs) / self.softness, -60.0)
        )
        normalizer = exp_scores.sum(axis=0)
        return exp_scores / normalizer, min_cost - self.softness * np.log(normalizer)

    def price_sums(
        self, coords: np.ndarray, groups: np.ndarray, weights=1.0
    ) -> np.ndarray:
        """Return the dual objective to maximise, its gradient and negated Hessian as one vector."""
        probs, soft_min = self.choices(squared_distances(coords, self.centers), groups)
        charges = self.charges[groups]
        scaled_probs = probs * (weights * charges**2 / self.softness)
        neg_hessian = np.diag(scaled_probs.sum(axis=1)) - scaled_probs @ probs.T
        gradient = probs @ (weights * charges)
        return np.concatenate(
            [[(weights * soft_min).sum()], gradient, neg_hessian.ravel()]
        )


def fit_balanced(blocks: PointBlocks, k: int, seed: int) -> PricedCenters:
    """Fit up to ``k`` centres, and the prices that balance their clusters, to A and B points.

    Alternates between fitting centres and prices on a weighted summary, from several
    initialisations. The best fit's prices are then refined on the full dataset, which usually takes
    one to three passes. Raises ``RuntimeError`` if they do not converge.
    """
    summary = summarize(blocks, SUMMARY_POINTS_PER_CLUSTER * require_int("k", k), seed)
    coords = summary.means.T
    groups = summary.groups
    weights = summary.weights
    if not len(weights):
        return PricedCenters(
            np.zeros((1, blocks.dim)), np.zeros(1), np.zeros(N_GROUPS), 1.0
        )

    n = weights.sum()
    sizes = np.bincount(groups, weights, N_GROUPS)
    charges = np.zeros(N_GROUPS)
    if sizes[A] and sizes[B]:
        charges[[A, B]] = n / sizes[A], -n / sizes[B]
    centers = cluster_candidates(summary.means, weights, k, seed)
    cost = summary.moments(centers).scores()["delta"]
    single_center_cost = summary.moments(centers[:1]).scores()["delta"]
    softness = SOFTNESS * max(cost, SOFTNESS * single_center_cost) or 1.0

    def evaluate_on_summary(candidate: PricedCenters) -> np.ndarray:
        return candidate.price_sums(coords, groups, weights) / n

    def evaluate_on_all_points(candidate: PricedCenters) -> np.ndarray:
        size = 1 + len(centers) + len(centers) ** 2
        return (
            blocks.total(
                lambda block: candidate.price_sums(block.coords, block.groups), size
            )
            / n
        )

    def fit_from(
        initial_centers: np.ndarray,
    ) -> tuple[tuple[bool, float], PricedCenters]:
        """Fit on the summary and return the sort key (is unbalanced, cost) and the model."""
        model = PricedCenters(
            initial_centers, np.zeros(len(initial_centers)), charges, softness
        )
        for _ in range(CENTER_STEPS):
            model, _ = _optimize_prices(model, evaluate_on_summary)
            memberships = (
                model.choices(squared_distances(coords, model.centers), groups)[0]
                * weights
            )
            means = safe_divide(
                memberships @ summary.means, memberships.sum(axis=1, keepdims=True)
            )
            model = model._replace(centers=means)
        model, imbalance = _optimize_prices(model, evaluate_on_summary)
        distances = squared_distances(coords, model.centers)
        total_cost = (model.choices(distances, groups)[0] * weights * distances).sum()
        return (imbalance > SHARE_TOLERANCE, total_cost), model

    rng = np.random.default_rng(seed)
    random_inits = (
        rng.permutation(summary.means)[: len(centers)] for _ in range(RANDOM_STARTS)
    )
    _, model = min(map(fit_from, [centers, *random_inits]), key=lambda fit: fit[0])
    model, imbalance = _optimize_prices(model, evaluate_on_all_points)
    if imbalance > SHARE_TOLERANCE:
        raise RuntimeError(
            f"no balance found: a cluster's shares of A and B differ by {imbalance}"
        )
    return model


def assign_balanced(
    points: DataFrame, model: PricedCenters, seed: int, id_column: str = "point_id"
) -> DataFrame:
    """Add ``cluster_no`` and ``dist2``, sampling near-tied assignments by ``seed`` and point id."""
    dim = model.centers.shape[1]

    @F.arrow_udf("cluster_no int, dist2 double")
    def sample_cluster(
        features: pa.Array, groups: pa.Array, random_values: pa.Array
    ) -> pa.Array:
        distances = squared_distances(
            to_coordinate_matrix(features, dim), model.centers
        )
        probs, _ = model.choices(distances, groups.to_numpy())
        clusters = (probs.cumsum(axis=0)[:-1] < random_values.to_numpy()).sum(
            axis=0, dtype=np.int32
        )
        columns = [clusters, distances[clusters, np.arange(len(clusters))]]
        return pa.StructArray.from_arrays(columns, ["cluster_no", "dist2"])

    assignment = sample_cluster(
        "features", group_index(), uniform(F.col(id_column), seed, "balance")
    )
    return points.withColumn("_choice", assignment).select(*points.columns, "_choice.*")


def _optimize_prices(
    model: PricedCenters, evaluate: Callable[[PricedCenters], np.ndarray]
) -> tuple[PricedCenters, float]:
    """Optimise prices by damped Newton ascent; return the model and its maximum imbalance.

    The gradient is each cluster's share of A minus its share of B.
    """
    k = len(model.prices)
    sums, damping = evaluate(model), 1e-3
    for _ in range(MAX_PRICE_STEPS):
        gradient = sums[1 : 1 + k]
        neg_hessian = sums[1 + k :].reshape(k, k)
        if np.abs(gradient).max() <= SHARE_TOLERANCE:
            break
        step = np.linalg.solve(
            neg_hessian + np.eye(k) * (damping / model.softness), gradient
        )
        candidate = model._replace(prices=model.prices + step)
        candidate_sums = evaluate(candidate)
        if candidate_sums[0] > sums[0]:
            model = candidate
            sums = candidate_sums
            damping = damping / 4
        else:
            damping *= 10
    return model, float(np.abs(sums[1 : 1 + k]).max())
