"""Group fairness metrics for a clustering.

``assigned_df`` is the output of ``assign_nearest``. Every report pre-aggregates before shuffling.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_fraction
from fairstream.functions.randomness import uniform
from fairstream.functions.vectors import GROUP_A, GROUP_B, in_group
from fairstream.operators.assignment import as_centers, assign_nearest
from fairstream.sources.centers import COORDINATES_SCHEMA, to_coordinate_records
from fairstream.sources.storage import checkpoint, create_dataframe

SUFFIXES = {"a": GROUP_A, "b": GROUP_B}

# Schema fragments shared across reports.
SIZES_SCHEMA = "n_a bigint, n_b bigint"
COSTS_SCHEMA = "cost_a double, cost_b double, phi double"


def group_sizes() -> list[Column]:
    """Return aggregate expressions for the group counts ``n_a`` and ``n_b``."""
    return [
        F.count_if(in_group(label)).alias(f"n_{s}") for s, label in SUFFIXES.items()
    ]


def group_costs(assigned_df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute both groups' sizes and mean costs (0 if absent), and the larger cost, ``phi``.

    Supports batch and streaming DataFrames.
    """
    cost_exprs = [
        F.coalesce(F.avg(F.when(in_group(label), F.col("dist2"))), F.lit(0.0)).alias(
            f"cost_{s}"
        )
        for s, label in SUFFIXES.items()
    ]
    costs_df = assigned_df.groupBy(*group_cols).agg(*group_sizes(), *cost_exprs)
    return costs_df.withColumn("phi", F.greatest("cost_a", "cost_b"))


def higher_cost_group() -> Column:
    """Return the label with the higher cost in a ``group_costs`` row. Ties resolve to A."""
    return F.when(F.col("cost_b") > F.col("cost_a"), GROUP_B).otherwise(GROUP_A)


def label_costs(assigned_df: DataFrame) -> DataFrame:
    """Compute each label's size, mean cost and the ratio of that cost to the overall mean."""
    costs_df = assigned_df.groupBy("grp").agg(
        F.count("*").alias("n"), F.avg("dist2").alias("cost")
    )
    costs_df = checkpoint(costs_df)
    overall_cost = costs_df.agg(F.sum(F.col("n") * F.col("cost")) / F.sum("n")).scalar()
    labeled_df = costs_df.where(F.col("grp").isNotNull())
    return labeled_df.withColumn("cost_ratio", F.try_divide("cost", overall_cost))


def composition(assigned_df: DataFrame, k: int) -> DataFrame:
    """Compute the group sizes and balance (smaller / larger) of each of the ``k`` clusters."""
    clusters = assigned_df.sparkSession.range(0, k, 1, 1).select(
        F.col("id").cast("int").alias("cluster_no")
    )
    padded = assigned_df.select("cluster_no", "grp").unionByName(
        clusters, allowMissingColumns=True
    )
    sizes = padded.groupBy("cluster_no").agg(*group_sizes())
    return sizes.selectExpr(
        "*", "try_divide(least(n_a, n_b), greatest(n_a, n_b)) AS balance"
    )


def mergeable_stats(assigned_df: DataFrame, dim: int) -> DataFrame:
    """Return count, coordinate sum and sum of squared norms per cluster and group, a row per axis."""
    axes = [f"features[{axis}]" for axis in range(dim)]
    stats_df = assigned_df.groupBy("cluster_no", "grp").agg(
        F.count("*").alias("n"),
        F.array(*(F.expr(f"sum({axis})") for axis in axes)).alias("sums"),
        F.sum(F.expr(" + ".join(f"pow({axis}, 2)" for axis in axes))).alias("sum_sq"),
    )
    exploded_df = stats_df.select("*", F.posexplode("sums").alias("dim", "coord_sum"))
    return exploded_df.select("cluster_no", "grp", "dim", "n", "coord_sum", "sum_sq")


def group_geometry(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Compute group shares, means, scatter and the distance between means per cluster and axis.

    A group that is absent from a cluster has share 0, scatter 0 and the centre as its mean.
    """
    centers = as_centers(centers)
    axis_stats = [
        F.expr(
            f"named_struct('mean', avg(features[{i}]), 'variance', var_pop(features[{i}]))"
        )
        for i in range(centers.shape[1])
    ]
    stats_df = (
        assign_nearest(points, centers)
        .groupBy("cluster_no", "grp")
        .agg(F.count("*").alias("n"), F.array(*axis_stats).alias("axes"))
        .select("cluster_no", "grp", "n", F.posexplode("axes").alias("dim", "axis"))
    )
    centers_df = create_dataframe(
        points.sparkSession, to_coordinate_records(centers), COORDINATES_SCHEMA
    )

    cluster_window = Window.partitionBy("cluster_no")
    axis_window = Window.partitionBy("dim")
    agg_exprs, share, scatter = [], {}, {}
    for s, label in SUFFIXES.items():
        n, mean, variance = (
            F.max(F.when(in_group(label), F.col(name)))
            for name in ("n", "axis.mean", "axis.variance")
        )
        agg_exprs += [
            n.alias(f"n_{s}"),
            F.coalesce(mean, F.max("coord")).alias(f"mean_{s}"),
            F.coalesce(n * variance, F.lit(0.0)).alias(f"spread_{s}"),
        ]
        share[s] = F.coalesce(
            F.col(f"n_{s}") / F.sum(f"n_{s}").over(axis_window), F.lit(0.0)
        )
        scatter[s] = F.sum(f"spread_{s}").over(cluster_window)
    grouped = stats_df.unionByName(centers_df, allowMissingColumns=True).groupBy(
        "cluster_no", "dim"
    )
    return grouped.agg(*agg_exprs).select(
        "cluster_no",
        "dim",
        share["a"].alias("alpha"),
        share["b"].alias("beta"),
        "mean_a",
        "mean_b",
        F.sqrt(
            F.sum((F.col("mean_a") - F.col("mean_b")) ** 2).over(cluster_window)
        ).alias("gap"),
        scatter["a"].alias("scatter_a"),
        scatter["b"].alias("scatter_b"),
    )


def estimate_group_costs(
    points: DataFrame,
    centers: np.ndarray,
    rates: Mapping[str, float],
    seed: int,
    id_column: str = "point_id",
) -> DataFrame:
    """Estimate each group's mean cost, and their maximum, from a stratified sample.

    ``rates`` maps labels to sampling rates. Distances are computed only for sampled points.
    """
    rate = F.coalesce(
        *(
            F.when(in_group(label), require_fraction("rate", rate))
            for label, rate in rates.items()
        )
    )
    is_sampled = uniform(F.col(id_column), seed, "sample") < rate
    sample = points.where(in_group(*rates)).withColumn(
        "features", F.when(is_sampled, F.col("features"))
    )
    assigned_df = assign_nearest(sample, centers)
    estimates_df = assigned_df.groupBy("grp").agg(
        F.count("*").alias("n"),
        F.count("dist2").alias("n_sampled"),
        F.avg("dist2").alias("cost_estimate"),
    )
    estimates_df = checkpoint(estimates_df)
    return estimates_df.withColumn(
        "phi_estimate", estimates_df.agg(F.max("cost_estimate")).scalar()
    )


def count_cluster_transitions(
    points: DataFrame, center_sets: Mapping[str, np.ndarray]
) -> DataFrame:
    """Count points by label and cluster assignment, with one column named after each centre set."""
    for name, centers in center_sets.items():
        points = (
            assign_nearest(points, centers)
            .withColumnRenamed("cluster_no", name)
            .drop("dist2")
        )
    return points.groupBy("grp", *center_sets).agg(F.count("*").alias("n"))
