"""Score multiple candidate centre sets in one pass over the points."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.functions.geometry import (
    NearestCenter,
    to_coordinate_matrix,
    squared_norms,
)
from fairstream.functions.vectors import N_GROUPS, A, B, group_index
from fairstream.operators.assignment import as_centers
from fairstream.sources.storage import create_dataframe


def compute_objectives(
    points: DataFrame, dim: int, center_sets: Mapping[str, np.ndarray]
) -> DataFrame:
    """Compute the centre count ``k``, valid point count ``n`` and both objectives per ``set_name``.

    ``delta`` is the mean squared distance of all points to their nearest centre. ``cost_a`` and
    ``cost_b`` are the per-group means (0 if the group is absent), and ``phi`` is their maximum.
    """
    assigners = {
        name: NearestCenter(as_centers(centers))
        for name, centers in center_sets.items()
    }

    def sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(N_GROUPS, dtype=np.int64)
        costs = {name: np.zeros(N_GROUPS) for name in assigners}
        for batch in batches:
            coords = to_coordinate_matrix(batch["features"], dim)
            groups = batch["group"].to_numpy()
            sizes += np.bincount(groups, minlength=N_GROUPS)
            for name, find_nearest in assigners.items():
                costs[name] += np.bincount(
                    groups, squared_norms(find_nearest(coords)[1]), N_GROUPS
                )
        for name, cost in costs.items():
            keys = {"set_name": [name] * N_GROUPS, "group": np.arange(N_GROUPS)}
            yield pa.record_batch(keys | {"n": sizes, "cost": cost})

    def mean_cost(group: int) -> Column:
        cost, n = (
            F.sum(F.when(F.col("group") == group, F.col(name)))
            for name in ("cost", "n")
        )
        return F.coalesce(F.try_divide(cost, n), F.lit(0.0))

    df = points.select("features", group_index().alias("group"))
    partial_sums = df.mapInArrow(
        sum_costs, "set_name string, group bigint, n bigint, cost double"
    )
    records = (
        {"set_name": name, "k": len(centers), "n": 0}
        for name, centers in center_sets.items()
    )
    return (
        create_dataframe(
            points.sparkSession, records, "set_name string, k int, n bigint"
        )
        .unionByName(partial_sums, allowMissingColumns=True)
        .groupBy("set_name")
        .agg(
            F.max("k").alias("k"),
            F.sum("n").alias("n"),
            F.try_divide(F.sum("cost"), F.sum("n")).alias("delta"),
            mean_cost(A).alias("cost_a"),
            mean_cost(B).alias("cost_b"),
        )
        .withColumn("phi", F.greatest("cost_a", "cost_b"))
    )
