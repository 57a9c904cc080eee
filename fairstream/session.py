"""Helpers for partitioning and Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Useful when processing a row costs much more than shuffling it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def default_partition_count(df: DataFrame) -> int:
    """Return the larger of the input's partition count and the default parallelism."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def resize_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Resize ``df`` to exactly ``num_partitions``, shuffling only if it has too few partitions."""
    can_coalesce = df.rdd.getNumPartitions() >= num_partitions
    return (
        df.coalesce(num_partitions) if can_coalesce else df.repartition(num_partitions)
    )


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a Spark config value, then restore it on exit, or unset it if it was not set."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
