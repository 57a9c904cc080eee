"""Tests for multi-group fair k-means steps against known optima and a grid search over weights."""

from itertools import pairwise

import numpy as np
import pytest

from fairstream.functions.moments import Moments, minimax_centers, sum_by_cluster
from fairstream.operators.many_groups import train_for_groups
from fairstream.plans import training
from fairstream.plans.inputs import all_points
from tests import brute_force
from tests.support import data_dir, create_points_df


def group_costs(costs: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.bincount(groups, costs) / np.bincount(groups).clip(min=1)


def min_weighted_cost(points, groups, clusters, weights) -> float:
    """Return the minimum weighted mean of group costs, a lower bound on the maximum group cost."""
    point_weights = (weights / np.bincount(groups))[groups]
    return sum(
        point_weights[mask]
        @ ((points[mask] - np.average(points[mask], 0, point_weights[mask])) ** 2).sum(
            axis=1
        )
        for mask in (clusters == cluster for cluster in set(clusters))
    )


def test_single_center_moves_to_center_of_minimum_enclosing_circle(spark):
    coords = [[0, 0]] * 50 + [[8, 0], [4, 8], [4, 2], [500, 500]]
    points_df = create_points_df(
        spark, coords, ["w"] * 50 + ["x", "y", "z", "unlisted"]
    )
    initial, final = train_for_groups(
        points_df, ["w", "x", "y", "z", "absent"], [[0, 0]], 1
    ).collect()
    assert (initial.sizes, initial.costs) == ([50, 1, 1, 1, 0], [0, 64, 80, 20, 0])
    assert final.center == pytest.approx([4, 3], abs=1e-3)
    assert final.costs == pytest.approx([25, 25, 25, 1, 0], abs=1e-2)


@pytest.mark.parametrize("seed", range(30))
def test_weights_converge_for_sparse_and_degenerate_clusters(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(1, 25)
    k = rng.integers(1, 7)
    n_groups = rng.integers(1, 7)
    offsets = rng.integers(-2, 3, size=(2, n)) * 10.0 ** rng.integers(-3, 4)
    clusters = rng.integers(k, size=n)
    groups = rng.integers(n_groups, size=n)
    moments = Moments(
        np.zeros((k, 2)), sum_by_cluster(offsets, clusters, groups, k, None, n_groups)
    )
    centers = minimax_centers(moments)

    def max_group_cost(candidate_centers: np.ndarray) -> float:
        return group_costs(
            ((offsets.T - candidate_centers[clusters]) ** 2).sum(axis=1), groups
        ).max()

    perturbations = np.abs(offsets).max() * rng.normal(0, 0.02, size=(200, k, 2))
    assert max_group_cost(centers) <= 1.0001 * min(
        map(max_group_cost, centers + perturbations)
    )
    assert not centers[np.bincount(clusters, minlength=k) == 0].any()


def test_each_training_step_is_optimal_for_its_cluster_assignment(spark):
    points, labels = brute_force.collect_points(all_points(spark, data_dir("sf0.001")))
    label_mask = np.isin(labels, list("ABC"))
    points, groups = (
        points[label_mask],
        np.unique(labels[label_mask], return_inverse=True)[1],
    )
    history_pdf = training.fair_kmeans_many_groups(
        spark, data_dir("sf0.001")
    ).toPandas()
    distances = []
    for _, step_pdf in history_pdf.sort_values("cluster_no").groupby("step_no"):
        distances.append(
            brute_force.squared_distances(points, np.stack(step_pdf.center))
        )
        costs = group_costs(distances[-1].min(axis=1), groups)
        assert list(step_pdf.iloc[0, 3:]) == pytest.approx(
            [*np.bincount(groups), *costs, costs.max()]
        )
    assert len(distances) == 6

    weight_grid = [
        np.array([a, b, 100 - a - b]) / 100
        for a in range(0, 101, 2)
        for b in range(0, 101 - a, 2)
    ]
    for prev_distances, next_distances in pairwise(distances):
        clusters = prev_distances.argmin(axis=1)
        max_cost = group_costs(
            next_distances[np.arange(len(points)), clusters], groups
        ).max()
        lower_bound = max(
            min_weighted_cost(points, groups, clusters, w + 1e-9) for w in weight_grid
        )
        assert max_cost <= 1.001 * lower_bound


@pytest.mark.parametrize("labels", [[], ["A", "A"]])
def test_rejects_empty_or_duplicate_labels(spark, labels):
    with pytest.raises(ValueError, match="different labels"):
        train_for_groups(create_points_df(spark, [[0]]), labels, [[0]], 1)
