"""Generate a synthetic dataset on which standard k-means is unfair.

Majority group A forms tight clusters on a ring. Minority group B forms one wide cluster inside it.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.randomness import gaussian_pair
from fairstream.functions.vectors import GROUP_A, GROUP_B, in_group
from fairstream.sources.point_files import write_points

# Dataset parameters: group B's default share, ring radius and per-coordinate standard deviations.
MINORITY_PERCENT = 10
RING_RADIUS = 50.0
MAJORITY_SIGMA = 1.0
MINORITY_SIGMA = 15.0

POINTS_PER_TASK = 5_000_000


def ring_centers(k: int) -> np.ndarray:
    """Return the ground-truth centres: ``k - 1`` evenly spaced ring positions, then the origin."""
    angles = np.linspace(0.0, math.tau, require_int("k", k, 2) - 1, endpoint=False)
    return np.vstack(
        [RING_RADIUS * np.column_stack([np.cos(angles), np.sin(angles)]), [0.0, 0.0]]
    )


def generate_ring_points(
    spark: SparkSession,
    n: int,
    k: int,
    seed: int,
    partitions: int | None = None,
    minority_percent: float = MINORITY_PERCENT,
) -> DataFrame:
    """Generate ``n`` points in ``k`` Gaussian clusters.

    The output is deterministic for a given seed, regardless of partitioning. Group B gets
    ``minority_percent`` percent of the points, rounded down, with a minimum of one point.
    """
    if not 0 < minority_percent < 100:
        raise ValueError(
            f"minority_percent must lie between 0 and 100, got {minority_percent}"
        )
    n_ring = require_int("k", k, 2) - 1
    n_majority = n - max(
        1, require_int("n", n) * Fraction(str(minority_percent)) // 100
    )
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, n // POINTS_PER_TASK
    )

    point_id = F.col("id")
    is_majority = point_id < n_majority
    radius = F.when(is_majority, RING_RADIUS).otherwise(0.0)
    sigma = F.when(is_majority, MAJORITY_SIGMA).otherwise(MINORITY_SIGMA)
    angle = (point_id % n_ring) * (math.tau / n_ring)
    noise_x, noise_y = gaussian_pair(point_id, seed)
    x = radius * F.cos(angle) + sigma * noise_x
    y = radius * F.sin(angle) + sigma * noise_y
    return spark.range(0, n, 1, partitions).select(
        point_id.alias("point_id"),
        F.array(x, y).alias("features"),
        F.when(is_majority, GROUP_A).otherwise(GROUP_B).alias("grp"),
    )


def generate_point_files(
    spark: SparkSession,
    n: int,
    k: int,
    seed: int,
    folder: str,
    minority_percent: float = MINORITY_PERCENT,
) -> str:
    """Publish ``generate_ring_points`` output as shuffled CSV files and return their path."""
    points = generate_ring_points(spark, n, k, seed, minority_percent=minority_percent)
    return write_points(points, folder, seed)


def describe_components(points: DataFrame, k: int) -> DataFrame:
    """Compute the size, mean and standard deviation of each cluster in a ring dataset.

    ``component`` is the index of the nearest ring centre for group A, and 0 for group B.
    """
    x, y = F.col("features")[0], F.col("features")[1]
    ring_index = F.pmod(
        F.rint(F.atan2(y, x) * ((k - 1) / math.tau)).cast("int"), F.lit(k - 1)
    )
    component = F.when(in_group(GROUP_A), ring_index).otherwise(0).alias("component")
    return points.groupBy("grp", component).agg(
        F.count("*").alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.stddev_pop(x).alias("sd_x"),
        F.stddev_pop(y).alias("sd_y"),
    )
