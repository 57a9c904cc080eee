"""Queries that train and compare standard, fair and balanced clustering models."""

from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.moments import fair_step
from fairstream.functions.parsing import with_parsed_points
from fairstream.functions.vectors import GROUP_A, GROUP_B
from fairstream.jobs.clustering import compare_by_minority_share, compare_on_ring
from fairstream.jobs.models import (
    train_fair_with_restarts,
    train_fair_on_summary,
    train_fair_with_checkpoints,
)
from fairstream.operators import comparison
from fairstream.operators.audit import count_cluster_transitions
from fairstream.operators.balancing import assign_balanced, fit_balanced
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.keyed_training import train_fair_by_key
from fairstream.operators.many_groups import train_for_groups
from fairstream.operators.points import filter_valid_points
from fairstream.operators.seeding import seed_centers
from fairstream.operators.training import (
    FAIR,
    CONVERGENCE_TOLERANCE,
    STANDARD,
    TrainingConfig,
    compute_moments,
    train,
    train_both,
)
from fairstream.plans.inputs import SEED, all_points, group_points
from fairstream.sources.centers import (
    CENTERS_SCHEMA,
    COORDINATES_SCHEMA,
    to_center_records,
    to_coordinate_records,
    read_center_sets,
    read_centers,
)
from fairstream.sources.filesystem import new_scratch_path
from fairstream.sources.point_files import accepted
from fairstream.sources.storage import create_dataframe
from fairstream.sources.tables import (
    EMBEDDING_DIM,
    MAP_DIM,
    MEASUREMENT_DIM,
    read_table,
)


def kmeans_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight well-separated initial centres and compute the mean cost over all points.

    Returns one row per centre. Every point is eligible for sampling, labels are ignored, and the
    result is deterministic for a given set of points.
    """
    records = []
    with _cached_blocks(all_points(spark, data_dir), id_column="point_id") as blocks:
        centers = seed_centers(blocks, 8, SEED)
        if len(centers):
            moments = compute_moments(blocks, centers)
            records = to_center_records(
                centers, n=int(moments.counts.sum()), **moments.scores()
            )
    return create_dataframe(spark, records, f"{CENTERS_SCHEMA}, n bigint, delta double")


def kmeans_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train standard k-means on all points until convergence, for at most 20 iterations.

    Returns one row per ``cluster_no`` and ``dim`` with the final ``coord``, ``steps_run`` and the
    mean cost ``delta``. Labels are ignored.
    """
    config = TrainingConfig(
        STANDARD, read_centers(spark, data_dir, "start_8"), 20, CONVERGENCE_TOLERANCE
    )
    return _train_and_score(
        all_points(spark, data_dir), config, "steps_run int, delta double"
    )


def fair_center_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one fair k-means iteration and return the centres and group A's weight, ``gamma``.

    Each centre is interpolated between its cluster's two group means to equalize the group costs.
    Returns one row per ``cluster_no`` and ``dim``.
    """
    blocks = PointBlocks.pack(group_points(spark, data_dir), MEASUREMENT_DIM)
    centers, gamma = fair_step(
        compute_moments(blocks, read_centers(spark, data_dir, "layout_12"))
    )
    records = to_coordinate_records(centers, gamma=float(gamma))
    return create_dataframe(spark, records, f"{COORDINATES_SCHEMA}, gamma double")


def kmeans_fair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means for ten iterations and return the centres and maximum group cost.

    Returns one row per ``cluster_no`` and ``dim``, with the final ``coord`` and that cost, ``phi``.
    """
    config = TrainingConfig(FAIR, read_centers(spark, data_dir, "start_8"), 10)
    return _train_and_score(group_points(spark, data_dir), config, "phi double")


def fair_kmeans_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means for three iterations on the 64-dimensional ``embeddings``.

    The four vectors with the lowest ids are the initial centres, and labels below 2 map to group B.
    The algorithm and output schema match ``kmeans_fair``.
    """
    embeddings = read_table(spark, data_dir, "embeddings").where(
        F.col("label").isNotNull()
    )
    labelled_points = embeddings.select(
        "vec_id",
        F.col("embedding").cast("array<double>").alias("features"),
        F.when(F.col("label") < 2, GROUP_B).otherwise(GROUP_A).alias("grp"),
    )
    points = filter_valid_points(labelled_points, EMBEDDING_DIM)
    initial_centers = np.array(
        [row.features for row in points.orderBy("vec_id").take(4)]
    )
    if not len(initial_centers):
        return create_dataframe(spark, [], f"{COORDINATES_SCHEMA}, phi double")
    return _train_and_score(
        points, TrainingConfig(FAIR, initial_centers, 3), "phi double"
    )


def fair_kmeans_many_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means for five iterations across groups A, B and the small group C.

    Returns one row per ``step_no`` (0 is the initial state) and ``cluster_no``, with the
    ``center``, each group's size and cost at that iteration, and the maximum cost, ``phi``.
    """
    labels = ["A", "B", "C"]
    initial_centers = read_centers(spark, data_dir, "start_8")
    history = train_for_groups(
        all_points(spark, data_dir), labels, initial_centers, steps=5
    )
    group_columns = (
        F.col(column)[index].alias(f"{prefix}_{label.lower()}")
        for column, prefix in (("sizes", "n"), ("costs", "cost"))
        for index, label in enumerate(labels)
    )
    return history.select("step_no", "cluster_no", "center", *group_columns, "phi")


def fair_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six fair k-means iterations on ``point_lines``, resuming from a checkpoint after three.

    Returns the saved history: one row per ``step_no`` (0 is the initial state) and ``cluster_no``,
    with the centre's ``x`` and ``y`` and that iteration's ``phi``. It matches an uninterrupted run.
    """
    points = with_parsed_points(
        read_table(spark, data_dir, "point_lines"), MAP_DIM
    ).where(accepted())
    initial_centers = read_centers(spark, data_dir, "map_4")
    checkpoint_dir = new_scratch_path(spark, "training")
    with _cached_blocks(points, MAP_DIM) as blocks:
        train_fair_with_checkpoints(blocks, initial_centers, 3, checkpoint_dir)
        history = train_fair_with_checkpoints(
            blocks, initial_centers, 6, checkpoint_dir
        )
    return history.selectExpr(
        "step_no", "cluster_no", "center[0] AS x", "center[1] AS y", "phi"
    )


def fair_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five fair k-means iterations from each ``retry_`` set and save the best model's centres.

    Training only finds a local optimum, so initialization matters. Returns one row per
    ``set_name`` with its final costs; ``is_best`` flags all runs that tie for the lowest ``phi``.
    """
    center_sets = read_center_sets(
        spark, data_dir, F.col("set_name").startswith("retry_")
    )
    with _cached_blocks(group_points(spark, data_dir)) as blocks:
        return train_fair_with_restarts(
            blocks, center_sets, 5, new_scratch_path(spark, "best-model")
        )


def fair_kmeans_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate fair k-means model on each site's points for three iterations.

    Returns one row per ``site_id``, ``cluster_no`` and ``dim``, with the ``coord`` and the site's
    ``phi``.
    """
    initial_centers = read_centers(spark, data_dir, "start_4")
    return (
        train_fair_by_key(
            read_table(spark, data_dir, "labelled_points"),
            "site_id",
            initial_centers,
            3,
        )
        .selectExpr("site_id", "posexplode(centers) AS (cluster_no, center)", "phi")
        .selectExpr(
            "site_id", "cluster_no", "posexplode(center) AS (dim, coord)", "phi"
        )
    )


def fair_kmeans_on_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means on a small weighted summary and evaluate it on all points.

    Iterations are cheap because they do not scan the full dataset. Returns one row per centre,
    with the group sizes, ``summary_size`` and ``phi``.
    """
    initial_centers = read_centers(spark, data_dir, "start_8")
    summary_dir = new_scratch_path(spark, "summary")
    with _cached_blocks(group_points(spark, data_dir)) as blocks:
        return train_fair_on_summary(
            blocks, initial_centers, steps=30, size=900, seed=SEED, folder=summary_dir
        )


def balanced_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign A and B points to eight clusters that each preserve the overall group proportions.

    Fair k-means equalizes costs, whereas this equalizes representation, so a point may not be
    assigned to its nearest centre. ``dist2`` is the squared distance to the assigned centre.
    """
    points = group_points(spark, data_dir)
    with _cached_blocks(points) as blocks:
        model = fit_balanced(blocks, 8, SEED)
    return assign_balanced(points, model, SEED).select(
        "point_id", "grp", "cluster_no", "dist2"
    )


def price_of_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the group proportions and costs of eight balanced and eight unconstrained clusters.

    Returns one row per ``method`` and ``cluster_no``, with the group sizes, ``share_b`` and the
    mean ``cost``.
    """
    points = group_points(spark, data_dir)
    with _cached_blocks(points) as blocks:
        return comparison.compute_price_of_balance(
            points, blocks, k=8, steps=5, seed=SEED
        )


def training_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track both groups' costs over eight iterations each of standard and fair k-means.

    Returns one row per ``method`` and ``step_no`` (0 is the initial state), showing when further
    iterations stop reducing the cost.
    """
    with _cached_blocks(group_points(spark, data_dir)) as blocks:
        return comparison.compute_cost_trace(
            blocks, read_centers(spark, data_dir, "start_4"), 8
        )


def price_of_fairness_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fair and standard k-means after five iterations from each ``start_`` centre set.

    Returns one row per set to help choose ``k``, with both objectives for both methods and
    ``price``, the fair model's mean cost divided by the standard model's.
    """
    center_sets = read_center_sets(
        spark, data_dir, F.col("set_name").startswith("start_")
    )
    with _cached_blocks(group_points(spark, data_dir)) as blocks:
        return comparison.compute_price_of_fairness(blocks, center_sets, 5)


def holdout_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test costs for both methods, holding out the two latest load dates.

    Returns one row per ``method`` and ``subset`` (train or test), showing whether cost parity
    generalizes to unseen points.
    """
    initial_centers = read_centers(spark, data_dir, "start_8")
    with _cached_blocks(group_points(spark, data_dir), part="load_date") as blocks:
        is_holdout = F.col("load_date").isin(blocks.parts()[-2:])
        return comparison.compute_holdout_costs(
            blocks.where(~is_holdout), blocks.where(is_holdout), initial_centers, 5
        )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's cluster reassignments from the standard model to the fair model.

    Both run five iterations from the same initial centres, so their cluster numbers correspond.
    Returns one row per ``grp``, ``standard_cluster`` and ``fair_cluster``, including points whose
    assignment is unchanged.
    """
    points = group_points(spark, data_dir)
    with _cached_blocks(points) as blocks:
        models = train_both(blocks, read_centers(spark, data_dir, "start_8"), 5)
    return count_cluster_transitions(
        points, {f"{method}_cluster": model.centers for method, model in models.items()}
    )


def synthetic_fair_vs_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both methods' group costs on a synthetic ring dataset the size of ``point_lines``.

    The points are written to CSV and read back for training. Standard centres converge on the
    majority group's clusters; fair centres move inwards until the group costs are equal.
    """
    n_points = read_table(spark, data_dir, "point_lines").count()
    return compare_on_ring(
        spark, new_scratch_path(spark, "ring"), n_points, k=4, steps=5, seed=SEED
    ).table


def fairness_by_minority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat ``synthetic_fair_vs_standard`` with 1, 5, 25 and 50 percent of the points in group B.

    Returns one row per ``b_pct`` and ``method``. Standard k-means weights group B in proportion to
    its share, whereas the fair costs are independent of that share.
    """
    n_points = read_table(spark, data_dir, "point_lines").count()
    scratch_dir = new_scratch_path(spark, "rings")
    return compare_by_minority_share(
        spark, scratch_dir, n_points, 4, 5, percents=[1, 5, 25, 50], seed=SEED
    )


def _cached_blocks(
    points: DataFrame, dim: int = MEASUREMENT_DIM, **pack_kwargs: str
) -> AbstractContextManager[PointBlocks]:
    return PointBlocks.pack(points, dim, **pack_kwargs).cached()


def _train_and_score(
    points: DataFrame, config: TrainingConfig, metrics_schema: str
) -> DataFrame:
    """Train a model and return its centre coordinates with the metrics in ``metrics_schema``."""
    with _cached_blocks(points, config.start.shape[1]) as blocks:
        model = train(blocks, config)
        scores = compute_moments(blocks, model.centers).scores()
    records = to_coordinate_records(model.centers, steps_run=model.steps_run, **scores)
    return create_dataframe(
        points.sparkSession, records, f"{COORDINATES_SCHEMA}, {metrics_schema}"
    )
