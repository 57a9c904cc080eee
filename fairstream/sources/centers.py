"""Convert centres between tables and the matrices (one row per cluster) used by operators."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fairstream.sources.storage import collect_bounded
from fairstream.sources.tables import read_table

CENTERS_SCHEMA = "cluster_no int, center array<double>"
COORDINATES_SCHEMA = "cluster_no int, dim int, coord double"

# Cap the number of centres because they are model parameters sent to every task.
MAX_CENTERS = 100_000


def to_center_records(centers: np.ndarray, **extra_fields: object) -> list[dict]:
    """Return one ``CENTERS_SCHEMA`` record per centre, with ``extra_fields`` added to each."""
    return [
        {"cluster_no": cluster_no, "center": center, **extra_fields}
        for cluster_no, center in enumerate(centers.tolist())
    ]


def to_coordinate_records(centers: np.ndarray, **extra_fields: object) -> list[dict]:
    """Return one ``COORDINATES_SCHEMA`` record per centre and dimension, with ``extra_fields``."""
    return [
        {"cluster_no": cluster_no, "dim": dim, "coord": coord, **extra_fields}
        for (cluster_no, dim), coord in np.ndenumerate(centers)
    ]


def collect_centers(df: DataFrame) -> np.ndarray:
    """Collect a single centre set with the ``CENTERS_SCHEMA`` columns into a matrix."""
    return _to_center_matrix(
        collect_bounded(df.select("cluster_no", "center"), MAX_CENTERS, "centres")
    )


def read_centers(spark: SparkSession, data_dir: str, set_name: str) -> np.ndarray:
    """Read the named centre set from the ``center_sets`` table."""
    center_sets = read_center_sets(spark, data_dir, F.col("set_name") == set_name)
    if not center_sets:
        raise ValueError(f"center_sets holds no set named {set_name!r}")
    return center_sets[set_name]


def read_center_sets(
    spark: SparkSession, data_dir: str, condition: Column
) -> dict[str, np.ndarray]:
    """Read the sets matching ``condition`` from the ``center_sets`` table, keyed by name."""
    centers_df = read_table(spark, data_dir, "center_sets").where(condition)
    rows_by_set = defaultdict(list)
    for row in collect_bounded(centers_df, MAX_CENTERS, "centres"):
        rows_by_set[row.set_name].append(row)
    return {name: _to_center_matrix(rows_by_set[name]) for name in sorted(rows_by_set)}


def _to_center_matrix(rows: Iterable[Row]) -> np.ndarray:
    centers = {row.cluster_no: row.center for row in rows}
    if sorted(centers) != list(range(len(centers))):
        raise ValueError("the centres of a set must be numbered from 0 without gaps")
    return np.array(
        [centers[cluster_no] for cluster_no in range(len(centers))], dtype=float
    )
