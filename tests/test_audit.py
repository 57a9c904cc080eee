"""Test audit reports that have no exact SQL equivalent against brute-force results."""

import numpy as np
import pytest

from fairstream.operators import audit
from fairstream.operators.assignment import assign_nearest
from fairstream.operators.silhouette import silhouette_by_group
from fairstream.plans import audits
from fairstream.plans.inputs import group_points
from fairstream.sources.centers import read_centers
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_points_df,
    collect_sorted_rows,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def get_costs_by_group(spark, tables_dir):
    centers = read_centers(spark, tables_dir, "layout_200")
    assigned_df = assign_nearest(group_points(spark, tables_dir), centers)
    return dict(
        iter(assigned_df.select("grp", "dist2").toPandas().groupby("grp").dist2)
    )


def test_silhouette_matches_pairwise_brute_force(spark, odd_dir):
    points, labels = brute_force.collect_points(group_points(spark, odd_dir))
    centers = read_centers(spark, odd_dir, "layout_12")
    clusters = brute_force.squared_distances(points, centers).argmin(axis=1)
    scores = brute_force.silhouette_scores(points, clusters)
    masks = {
        (i, g): (clusters == i) & (labels == g) for i, g in set(zip(clusters, labels))
    }
    expected = [(*key, mask.sum(), scores[mask].mean()) for key, mask in masks.items()]
    assert_rows_equal(audits.group_silhouette(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        pytest.param([[0], [1], [2]], [(0, "A", 3, 0)], id="no other cluster"),
        pytest.param(
            [[1], [1], [9]], [(0, "A", 2, 1), (1, "A", 1, 0)], id="copies and a loner"
        ),
    ],
)
def test_silhouette_of_degenerate_clusters(spark, points, expected):
    assert_rows_equal(
        silhouette_by_group(create_points_df(spark, points), [[0.0], [10.0], [99.0]]),
        expected,
    )


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    costs = get_costs_by_group(spark, folder)
    rows = collect_sorted_rows(audits.group_cost_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [(g, pct) for g in "AB" for pct in (50, 90, 99)]
    for label, pct, n, cost in rows:
        assert n == len(costs[label])
        assert (costs[label] < cost).sum() <= (pct / 100 + 0.001) * n + 1
        assert (costs[label] <= cost).sum() >= (pct / 100 - 0.001) * n - 1


def test_sampled_costs_are_within_sampling_error(spark, folder):
    costs = get_costs_by_group(spark, folder)
    rows = collect_sorted_rows(audits.sampled_fair_objective(spark, folder))
    for (label, n, n_sampled, estimate, phi), rate in zip(
        rows, [0.1, 0.3], strict=True
    ):
        assert n == len(costs[label])
        assert abs(n_sampled - rate * n) <= 5 * np.sqrt(rate * n)
        assert abs(estimate - costs[label].mean()) <= 6 * costs[label].std() / np.sqrt(
            n_sampled
        )
        assert phi == max(row[3] for row in rows)


def test_sampling_is_independent_of_partitioning(spark):
    points_df = create_points_df(spark, [[i] for i in range(300)], "AAB" * 100)
    first_df, second_df = (
        audit.estimate_group_costs(
            points_df.repartition(n), [[0.0]], {"A": 0.5, "B": 1e-12}, 3
        )
        for n in (1, 5)
    )
    assert_rows_equal(first_df, second_df.collect())
    assert collect_sorted_rows(first_df)[1][:4] == ("B", 100, 0, None)


def test_cost_ratio_is_null_when_all_points_lie_on_centers(spark):
    assigned_df = assign_nearest(
        create_points_df(spark, [[1], [1]], ["", None]), [[1.0]]
    )
    assert_rows_equal(audit.label_costs(assigned_df), [("", 1, 0.0, None)])
