"""Filter and count labelled points."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.functions.vectors import (
    GROUP_A,
    GROUP_B,
    OTHER,
    A,
    B,
    group_index,
    in_group,
    is_valid_point,
)


def filter_valid_points(df: DataFrame, dim: int) -> DataFrame:
    """Keep rows whose ``features`` are exactly ``dim`` finite numbers, regardless of label."""
    return df.where(is_valid_point("features", dim))


def filter_two_group_points(df: DataFrame, dim: int) -> DataFrame:
    """Keep valid points labelled exactly A or B, the groups the fair objective is defined on."""
    return filter_valid_points(df.where(in_group(GROUP_A, GROUP_B)), dim)


def count_groups(df: DataFrame, dim: int) -> DataFrame:
    """Return one row of counts, classifying each input row as A, B, another label or invalid."""
    group = F.col("position")
    classified = df.select(
        F.when(is_valid_point("features", dim), group_index()).alias("position")
    )
    counts = classified.agg(
        F.count_if(group == A).alias("n_a"),
        F.count_if(group == B).alias("n_b"),
        F.count_if(group == OTHER).alias("n_other"),
        F.count_if(group.isNull()).alias("n_invalid"),
    )
    return counts.select((F.col("n_a") + F.col("n_b")).alias("n"), "*")


def as_ml_vectors(points: DataFrame) -> DataFrame:
    """Drop the label and convert ``features`` to dense vectors for MLlib estimators."""
    return points.drop("grp").withColumn("features", array_to_vector(F.col("features")))
