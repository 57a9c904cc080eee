"""Exact silhouette scores under squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to the points of a cluster equals its squared distance to the
cluster's mean plus the cluster's variance, so two passes are enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.functions.geometry import (
    NearestCenter,
    to_coordinate_matrix,
    squared_distances,
)
from fairstream.functions.moments import Moments, lloyd_centers, safe_divide
from fairstream.operators.assignment import as_centers
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.training import compute_moments


def with_silhouette(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add each valid point's ``cluster_no`` and its ``silhouette`` score, between -1 and 1.

    The score is 0 if the point is in a singleton cluster or all other clusters are empty.
    """
    centers = as_centers(centers)
    nearest = NearestCenter(centers)
    dim = centers.shape[1]
    totals = compute_moments(PointBlocks.pack(points, dim), centers).totals
    pooled = Moments(centers, totals.sum(axis=1, keepdims=True))
    sizes = pooled.counts[:, 0]
    means = lloyd_centers(pooled)
    variances = np.where(sizes > 0, safe_divide(pooled.scatter[:, 0], sizes), np.inf)
    has_score = (sizes > 1) & (np.count_nonzero(sizes) > 1)
    leave_one_out_factors = safe_divide(sizes, sizes - 1)

    @F.arrow_udf("cluster_no int, silhouette double")
    def score_points(features: pa.Array) -> pa.Array:
        coords = to_coordinate_matrix(features, dim)
        clusters = nearest(coords)[0].astype(np.int32)
        is_scored = has_score[clusters]
        scores = np.zeros(len(clusters))
        distances = (
            squared_distances(coords.compress(is_scored, axis=1), means)
            + variances[:, None]
        )
        own_cluster_index = clusters[is_scored], np.arange(distances.shape[1])
        intra_dist = (
            distances[own_cluster_index] * leave_one_out_factors[clusters[is_scored]]
        )
        distances[own_cluster_index] = np.inf
        inter_dist = distances.min(axis=0)
        scores[is_scored] = safe_divide(
            inter_dist - intra_dist, np.maximum(intra_dist, inter_dist)
        )
        return pa.StructArray.from_arrays(
            [clusters, scores], ["cluster_no", "silhouette"]
        )

    return points.withColumn("_score", score_points("features")).select(
        *points.columns, "_score.*"
    )


def silhouette_by_group(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Return the point count and mean silhouette for each non-empty (cluster, label) pair."""
    grouped = with_silhouette(points, centers).groupBy("cluster_no", "grp")
    return grouped.agg(F.count("*").alias("n"), F.avg("silhouette").alias("silhouette"))
