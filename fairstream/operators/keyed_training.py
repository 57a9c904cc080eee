"""Train one fair model per key, for high-cardinality, heavily skewed keys.

Small keys are shuffled once into buckets of bounded size, and one task runs every training step
for all models in a bucket. Large keys stay distributed: each step joins the current centres to
their point blocks and shuffles only per-cluster sums. The models stay in DataFrames.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.geometry import (
    NearestCenter,
    to_coordinate_matrix,
    squared_norms,
)
from fairstream.functions.moments import Moments, fair_centers, sum_by_cluster
from fairstream.functions.vectors import N_GROUPS, group_index
from fairstream.operators.assignment import as_centers
from fairstream.operators.blocks import PointBlocks, unpack_blocks
from fairstream.operators.joins import lookup_join
from fairstream.operators.points import filter_two_group_points
from fairstream.sources.storage import checkpoint

# Target number of coordinates per bucket, and the maximum that a single key may contribute.
VALUES_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 32
BLOCKS_PER_TASK = 500

# Above this many large keys, repartition first: tasks hold too few points per key to pack well.
MAX_SCATTERED_KEYS = 1_000


def train_fair_by_key(
    rows: DataFrame, key: str, start: np.ndarray, steps: int
) -> DataFrame:
    """Run ``steps`` fair k-means steps from ``start`` on each non-null key's valid A and B points.

    Returns ``key``, its final ``centers`` and their fair objective ``phi``.
    """
    start = as_centers(start)
    steps = require_int("steps", steps, 0)
    k, dim = start.shape
    rows = rows.where(F.col(key).isNotNull())
    points = filter_two_group_points(rows, dim).select(key, "features", "grp")

    # Row counts are an upper bound on point counts and only require scanning the key column.
    size_in_buckets = (F.count("*") + k * N_GROUPS) * (dim / VALUES_PER_BUCKET)
    key_sizes = checkpoint(rows.groupBy(key).agg(size_in_buckets.alias("buckets")))
    n_large, large_buckets, small_buckets = key_sizes.selectExpr(
        "count_if(buckets > 1)",
        "sum(buckets) FILTER (WHERE buckets > 1)",
        "coalesce(sum(buckets) FILTER (WHERE buckets <= 1), 0)",
    ).first()
    if not n_large:
        return _train_small_keys(points, key, start, steps, small_buckets)

    large_keys = checkpoint(key_sizes.where("buckets > 1"))
    joined_df = lookup_join(points, large_keys, [key], "left")
    small_df = joined_df.where("buckets IS NULL")
    large_df = joined_df.where("buckets IS NOT NULL")
    if n_large > MAX_SCATTERED_KEYS:
        salted_df = large_df.withColumn(
            "piece", F.spark_partition_id() % F.ceil("buckets")
        )
        large_df = salted_df.repartition(
            _task_count(points, large_buckets), key, "piece"
        )
    with PointBlocks.pack(large_df, dim, part=key).cached() as blocks:
        models = _train_large_keys(blocks, large_keys.select(key), start, steps)
    return _train_small_keys(small_df, key, start, steps, small_buckets).unionByName(
        models
    )


def _train_small_keys(
    points: DataFrame, key: str, start: np.ndarray, steps: int, n_buckets: float
) -> DataFrame:
    def train_bucket(bucket: pa.Table) -> pa.Table:
        keys = bucket[key].combine_chunks().dictionary_encode()
        model_indices = keys.indices.to_numpy().astype(np.intp)
        coords = to_coordinate_matrix(
            bucket["features"].combine_chunks(), start.shape[1]
        )
        groups = bucket["group"].to_numpy()
        centers = np.broadcast_to(start, (len(keys.dictionary), *start.shape))
        for _ in range(steps):
            centers = fair_centers(
                _compute_moments_by_model(coords, groups, model_indices, centers)
            )
        phi = _compute_moments_by_model(coords, groups, model_indices, centers).phi
        return pa.table({key: keys.dictionary, "centers": centers.tolist(), "phi": phi})

    n_tasks = _task_count(points, n_buckets)
    bucket_id = F.pmod(F.xxhash64(key), F.lit(max(math.ceil(n_buckets), n_tasks))).cast(
        "int"
    )
    df = points.select(
        bucket_id.alias("bucket"), key, "features", group_index().alias("group")
    )
    partitioned_df = df.repartitionById(n_tasks, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(
        train_bucket, _model_schema(points, key)
    )


def _compute_moments_by_model(
    coords: np.ndarray, groups: np.ndarray, owners: np.ndarray, centers: np.ndarray
) -> Moments:
    """Compute moments for a batch of models; ``owners`` holds each point's model index."""
    n_models, k, dim = centers.shape
    center_coords = np.ascontiguousarray(centers.reshape(-1, dim).T)
    base_indices = owners * k
    clusters = base_indices
    min_distances = np.full(len(owners), np.inf)
    for cluster_no in range(k):
        distances = squared_norms(
            coords - center_coords.take(base_indices + cluster_no, axis=1)
        )
        clusters = np.where(
            distances < min_distances, base_indices + cluster_no, clusters
        )
        min_distances = np.minimum(distances, min_distances)
    offsets = coords - center_coords.take(clusters, axis=1)
    totals = sum_by_cluster(offsets, clusters, groups, n_models * k)
    return Moments(centers, totals.reshape(n_models, k, N_GROUPS, dim + 2))


def _train_large_keys(
    blocks: PointBlocks, keys_df: DataFrame, start: np.ndarray, steps: int
) -> DataFrame:
    key, (k, dim) = blocks.part, start.shape

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for block, centers in zip(
                unpack_blocks(batch, dim), batch["centers"].to_pylist()
            ):
                clusters, offsets = NearestCenter(np.array(centers))(block.coords)
                sums.append(sum_by_cluster(offsets, clusters, block.groups, k).ravel())
            yield pa.record_batch({key: batch[key], "sums": sums})

    def score_and_update(model: pa.Table, sums: pa.Table) -> pa.Table:
        totals = np.zeros((k, N_GROUPS, dim + 2))
        totals.flat[sums["pos"].to_numpy()] = sums["total"].to_numpy()
        moments = Moments(np.array(model["centers"][0].as_py()), totals)
        step_columns = {"phi": [moments.phi], "moved": [fair_centers(moments).tolist()]}
        result = pa.table({key: model[key], "centers": model["centers"]} | step_columns)
        return result if len(sums) else result[:0]

    sums_schema = keys_df.selectExpr(key, "array(0D) AS sums").schema
    step_schema = f"{_model_schema(keys_df, key)}, moved array<array<double>>"
    models = keys_df.withColumn(
        "centers", F.lit(start.tolist()).cast("array<array<double>>")
    )
    for _ in range(steps + 1):
        joined_df = lookup_join(
            blocks.frame,
            models,
            [key],
            payload_bytes=2 * start.nbytes,
            task_rows=BLOCKS_PER_TASK,
        )
        partial_sums = joined_df.mapInArrow(sum_blocks, sums_schema).select(
            key, F.posexplode("sums")
        )
        sums = partial_sums.groupBy(key, "pos").agg(F.sum("col").alias("total"))
        cogrouped = models.groupBy(key).cogroup(sums.groupBy(key))
        scored_df = checkpoint(cogrouped.applyInArrow(score_and_update, step_schema))
        models = scored_df.select(key, F.col("moved").alias("centers"))
    return scored_df.drop("moved")


def _task_count(points: DataFrame, n_buckets: float) -> int:
    return max(
        int(n_buckets / BUCKETS_PER_TASK),
        points.sparkSession.sparkContext.defaultParallelism,
    )


def _model_schema(df: DataFrame, key: str) -> str:
    key_type = df.schema[key].dataType.simpleString()
    return f"{key} {key_type}, centers array<array<double>>, phi double"
