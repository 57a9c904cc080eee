"""Assign points to their nearest cluster center without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.batches import coalesce_batches, factorize_groups
from fairstream.functions.geometry import (
    NearestCenter,
    to_coordinate_matrix,
    squared_norms,
)

# Up to this many terms, distance calculations are unrolled in generated code. Longer methods take
# the JVM seconds to JIT-compile, or are too large to JIT-compile at all.
MAX_UNROLLED_TERMS = 32

# Number of points per chunk when a task searches for the farthest points.
POINTS_PER_CHUNK = 50_000


def as_centers(centers: ArrayLike) -> np.ndarray:
    """Convert ``centers`` to a matrix with one row per cluster; it must be non-empty and finite."""
    matrix = np.asarray(centers, dtype=float)
    if matrix.ndim != 2 or matrix.size == 0 or not np.isfinite(matrix).all():
        raise ValueError(
            "centres must be a non-empty list of equally long, finite vectors"
        )
    return matrix


def assign_nearest(points: DataFrame, centers: ArrayLike) -> DataFrame:
    """Add ``cluster_no`` and the squared distance ``dist2``, breaking ties by lowest cluster number.

    ``points`` can be a batch or streaming DataFrame. ``features`` must be a valid vector of the
    centers' dimension, or null, which produces null outputs. Distances are computed in generated
    code for a few centers, and by a matrix product on Arrow batches for many.
    """
    centers = as_centers(centers)
    assign = (
        _assign_by_expressions
        if centers.size <= MAX_UNROLLED_TERMS
        else _assign_by_matrix_product
    )
    return assign(points, centers)


def find_farthest_points(
    points: DataFrame, centers: ArrayLike, limit: int, id_column: str = "point_id"
) -> DataFrame:
    """Return the ``limit`` valid points farthest from their center, per cluster and group label.

    Ties are broken by lowest id. Tasks emit only each chunk's top candidates, so the remaining
    points never reach the final sort.
    """
    centers, limit = as_centers(centers), require_int("limit", limit)
    nearest, (k, dim) = NearestCenter(centers), centers.shape

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, POINTS_PER_CHUNK):
            clusters, offsets = nearest(to_coordinate_matrix(chunk["features"], dim))
            squared_distances = squared_norms(offsets)
            group_keys = factorize_groups(chunk, ["grp"])[0] * k + clusters
            order = np.lexsort(
                (np.asarray(chunk[id_column]), -squared_distances, group_keys)
            )
            rank = np.arange(len(order)) - np.searchsorted(
                group_keys[order], group_keys[order]
            )
            assignments = {
                "cluster_no": clusters.astype(np.int32),
                "dist2": squared_distances,
            }
            batch = pa.record_batch(
                assignments | {name: chunk[name] for name in ("grp", id_column)}
            )
            yield batch.take(order[rank < limit])

    schema = points.selectExpr(
        "0 AS cluster_no", "0D AS dist2", "grp", id_column
    ).schema
    candidates = points.select("features", "grp", id_column).mapInArrow(
        select_candidates, schema
    )
    rank_window = Window.partitionBy("cluster_no", "grp").orderBy(
        F.desc("dist2"), id_column
    )
    row_number = F.row_number().over(rank_window).alias("place")
    ranked = candidates.select("cluster_no", "grp", row_number, id_column, "dist2")
    return ranked.where(F.col("place") <= limit)


def _assign_by_expressions(points: DataFrame, centers: np.ndarray) -> DataFrame:
    # coalesce makes the coordinates non-nullable, which avoids a null check in every term.
    coordinates = (
        f"coalesce(features[{axis}], 0D) AS _x{axis}"
        for axis in range(centers.shape[1])
    )
    distances = ", ".join(
        " + ".join(
            f"pow(_x{axis} - ({value!r}D), 2D)" for axis, value in enumerate(center)
        )
        for center in centers.tolist()
    )
    return (
        points.selectExpr("*", *coordinates)
        .selectExpr("*", f"array({distances}) AS _distances")
        .selectExpr("*", "if(features IS NULL, NULL, array_min(_distances)) AS dist2")
        .withColumn("cluster_no", F.expr("int(array_position(_distances, dist2)) - 1"))
        .select(*points.columns, "cluster_no", "dist2")
    )


def _assign_by_matrix_product(points: DataFrame, centers: np.ndarray) -> DataFrame:
    nearest = NearestCenter(centers)
    dim = centers.shape[1]

    @F.arrow_udf("cluster_no int, dist2 double")
    def assign_clusters(features: pa.Array) -> pa.Array:
        clusters, offsets = nearest(to_coordinate_matrix(features, dim))
        columns = [clusters.astype(np.int32), squared_norms(offsets)]
        assignments = pa.StructArray.from_arrays(columns, ["cluster_no", "dist2"])
        if not features.null_count:
            return assignments
        is_valid = np.asarray(features.is_valid())
        return assignments.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return points.withColumn("_nearest", assign_clusters("features")).select(
        *points.columns, "_nearest.*"
    )
