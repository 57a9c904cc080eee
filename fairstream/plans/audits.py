"""Queries that evaluate the cost and fairness of given centres for the groups in ``labelled_points``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.vectors import GROUP_A, GROUP_B
from fairstream.operators import audit
from fairstream.operators.approximate import estimate_percentiles
from fairstream.operators.assignment import assign_nearest, find_farthest_points
from fairstream.operators.objectives import compute_objectives
from fairstream.operators.silhouette import silhouette_by_group
from fairstream.plans.inputs import SEED, all_points, group_points
from fairstream.sources.centers import read_center_sets, read_centers
from fairstream.sources.tables import MEASUREMENT_DIM

# The centre sets under audit.
COARSE_LAYOUT = "layout_12"
FINE_LAYOUT = "layout_200"


def assign_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest centre in the fine layout.

    One row per valid point, regardless of label: ``point_id``, ``grp``, ``cluster_no`` and the
    squared distance ``dist2``.
    """
    centers = read_centers(spark, data_dir, FINE_LAYOUT)
    assigned = assign_nearest(all_points(spark, data_dir), centers)
    return assigned.select("point_id", "grp", "cluster_no", "dist2")


def standard_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each centre set's mean squared distance over all points, regardless of label.

    One row per ``set_name`` matching the points' dimension, so that candidates can be compared:
    ``k`` centres, ``n`` points and their cost ``delta``.
    """
    scores = _score_center_sets(spark, data_dir, all_points(spark, data_dir))
    return scores.select("set_name", "k", "n", "delta")


def fair_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each centre set's cost for groups A and B, and the maximum of the two.

    One row per ``set_name`` matching the points' dimension. ``phi`` is not weighted by group size,
    so a set cannot score well at the expense of the minority group.
    """
    scores = _score_center_sets(spark, data_dir, group_points(spark, data_dir))
    return scores.select("set_name", "cost_a", "cost_b", "phi")


def cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cluster's A and B counts, empty clusters included, and how even they are.

    ``balance`` is the smaller count divided by the larger, and null for an empty cluster.
    """
    centers = read_centers(spark, data_dir, COARSE_LAYOUT)
    return audit.composition(
        assign_nearest(group_points(spark, data_dir), centers), len(centers)
    )


def cluster_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive statistics per cluster and group that can be merged across inputs.

    One row per ``cluster_no``, ``grp`` and ``dim``: the count ``n``, that dimension's
    ``coord_sum``, and ``sum_sq``, the sum of squared norms.
    """
    return audit.mergeable_stats(_assign_group_points(spark, data_dir), MEASUREMENT_DIM)


def fair_cluster_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inputs to a fair centre update: each group's share, mean and scatter per cluster.

    One row per ``cluster_no`` and ``dim``. ``alpha`` and ``beta`` are the cluster's shares of all A
    and all B points, and ``gap`` is the distance between its two group means.
    """
    centers = read_centers(spark, data_dir, COARSE_LAYOUT)
    return audit.group_geometry(group_points(spark, data_dir), centers)


def fairness_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group costs per site under one shared layout and identify the higher-cost group.

    A layout that is fair overall can still be unfair locally. One row per ``site_id``; points
    with a null ``site_id`` are excluded.
    """
    site_points = _assign_group_points(spark, data_dir).where(
        F.col("site_id").isNotNull()
    )
    return audit.group_costs(site_points, "site_id").withColumn(
        "worse_grp", audit.higher_cost_group()
    )


def cost_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per label, including labels that the two-group objective ignores.

    One row per non-null ``grp``, without normalising labels. ``cost_ratio`` is the label's cost
    divided by the cost of all points.
    """
    centers = read_centers(spark, data_dir, COARSE_LAYOUT)
    return audit.label_costs(assign_nearest(all_points(spark, data_dir), centers))


def worst_served_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten points farthest from their centre for each cluster and group.

    ``place`` ranks by descending distance, with ties broken by ascending ``point_id``.
    """
    centers = read_centers(spark, data_dir, COARSE_LAYOUT)
    return find_farthest_points(group_points(spark, data_dir), centers, limit=10)


def group_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's median and tail costs, which can differ even when means are equal.

    One row per ``grp`` and ``pct`` of 50, 90 and 99. ``cost`` is approximate, with a rank error
    well under 0.1% of the group's ``n`` points.
    """
    costs = _assign_group_points(spark, data_dir, FINE_LAYOUT).withColumnRenamed(
        "dist2", "cost"
    )
    return estimate_percentiles(costs, ["grp"], "cost", [50, 90, 99])


def group_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score per cluster and group.

    One row per non-empty ``cluster_no`` and ``grp``: the point count and mean ``silhouette`` using
    squared distance, from -1 (misassigned) to 1 (well separated).
    """
    centers = read_centers(spark, data_dir, COARSE_LAYOUT)
    return silhouette_by_group(group_points(spark, data_dir), centers)


def sampled_fair_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fair objective from a stratified sample of 10% of A and 30% of B.

    B is oversampled because it is the minority. One row per ``grp``: its exact size, the sample's
    size and mean cost, and ``phi_estimate``, the larger of the two means.
    """
    centers = read_centers(spark, data_dir, FINE_LAYOUT)
    fractions = {GROUP_A: 0.1, GROUP_B: 0.3}
    return audit.estimate_group_costs(
        group_points(spark, data_dir), centers, fractions, SEED
    )


def _assign_group_points(
    spark: SparkSession, data_dir: str, layout: str = COARSE_LAYOUT
) -> DataFrame:
    return assign_nearest(
        group_points(spark, data_dir), read_centers(spark, data_dir, layout)
    )


def _score_center_sets(
    spark: SparkSession, data_dir: str, points: DataFrame
) -> DataFrame:
    center_sets = read_center_sets(spark, data_dir, F.size("center") == MEASUREMENT_DIM)
    return compute_objectives(points, MEASUREMENT_DIM, center_sets)
