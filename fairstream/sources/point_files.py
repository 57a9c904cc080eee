"""Read and write points as headerless CSV files in the format ``x1,...,xd,label``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.formatting import format_coordinates
from fairstream.functions.parsing import (
    BAD_NUMBER,
    BLANK,
    DECIMAL,
    RAGGED,
    with_parsed_points,
)
from fairstream.functions.randomness import random_bits
from fairstream.functions.vectors import GROUP_A, GROUP_B, in_group
from fairstream.sources.storage import publish, save_table
from fairstream.sources.text_files import read_lines


class LoadedPoints(NamedTuple):
    """The full input, split into valid points and quarantined lines."""

    points: DataFrame
    quarantine: DataFrame


def infer_dim(lines: DataFrame) -> int:
    """Infer the dimension as the most common coordinate count of lines starting with a number."""
    numeric_lines = lines.where(F.col("line").rlike(rf"\A{DECIMAL},"))
    dim_counts = numeric_lines.groupBy(
        (F.size(F.split("line", ",")) - 1).alias("dim")
    ).count()
    most_common = dim_counts.orderBy(F.desc("count"), "dim").first()
    return most_common.dim if most_common else 1


def read_point_lines(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Return all lines parsed by ``with_parsed_points``, and the given or inferred dimension."""
    lines = read_lines(spark, path, partitions)
    dim = infer_dim(read_lines(spark, path)) if dim is None else require_int("dim", dim)
    return with_parsed_points(lines, dim), dim


def accepted() -> Column:
    """Return a predicate matching lines that parsed as valid points."""
    return F.col("reason").isNull()


def load_points(
    spark: SparkSession, path: str, folder: str, dim: int | None = None
) -> LoadedPoints:
    """Parse point files once into the ``points`` and ``quarantine`` partitions of ``folder``."""
    parsed_df, _ = read_point_lines(spark, path, dim)
    output_df = parsed_df.withColumns(
        {
            "line": F.when(~accepted(), F.col("line")),
            "content": F.when(accepted(), "points").otherwise("quarantine"),
        }
    )
    saved_df = save_table(output_df, folder, partition_by=["content"])
    return LoadedPoints(
        saved_df.where("content = 'points'").select("file_name", "features", "grp"),
        saved_df.where("content = 'quarantine'").select("file_name", "line", "reason"),
    )


def count_line_classes(lines: DataFrame, dim: int) -> DataFrame:
    """Count malformed lines by reason and valid lines by label for each ``file_name``."""
    reason = F.col("reason")
    conditions = {
        "n_blank": reason == BLANK,
        "n_ragged": reason == RAGGED,
        "n_bad_number": reason == BAD_NUMBER,
        "n_a": accepted() & in_group(GROUP_A),
        "n_b": accepted() & in_group(GROUP_B),
        "n_other_label": accepted() & ~in_group(GROUP_A, GROUP_B),
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        with_parsed_points(lines, dim)
        .groupBy("file_name")
        .agg(F.count("*").alias("n_lines"), *counts)
    )


def write_points(
    points: DataFrame, folder: str, seed: int, id_column: str = "point_id"
) -> str:
    """Publish points as CSV with four decimal places, shuffled by ``seed`` and their unique IDs.

    Returns the output path, ``<folder>/current``. A rerun replaces its contents.
    """
    sort_key = random_bits(F.col(id_column), seed, "order").alias("position")
    shuffled_df = (
        points.select(sort_key, "features", "grp")
        .repartition("position")
        .sortWithinPartitions("position")
    )
    line = F.concat(
        format_coordinates("features"), F.lit(","), F.coalesce("grp", F.lit(""))
    )
    return publish(shuffled_df.select(line.alias("line")), folder, "text")
