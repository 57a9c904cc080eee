"""Queries that validate, filter, export and generate points."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.vectors import GROUP_A, GROUP_B, in_group
from fairstream.operators.points import as_ml_vectors, count_groups
from fairstream.plans.inputs import SEED, all_points, group_points
from fairstream.sources.filesystem import new_scratch_path
from fairstream.sources.point_files import (
    count_line_classes,
    read_point_lines,
    write_points,
)
from fairstream.sources.synthetic import describe_components, generate_point_files
from fairstream.sources.tables import MAP_DIM, MEASUREMENT_DIM, read_table
from fairstream.sources.text_files import read_lines


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file in ``point_lines`` for lines that would break or distort a clustering run.

    One row per ``file_name``: ``n_lines``, broken down into blank lines, lines with the wrong field
    count or invalid numbers, and points labelled A, B or otherwise.
    """
    return count_line_classes(read_table(spark, data_dir, "point_lines"), MAP_DIM)


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in groups A and B, and the rows excluded from the fair objective.

    One row: ``n`` is ``n_a + n_b``, ``n_other`` counts points with any other label, and
    ``n_invalid`` counts rows whose features are not eight finite numbers.
    """
    return count_groups(read_table(spark, data_dir, "labelled_points"), MEASUREMENT_DIM)


def filter_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group A's points with all columns; the label predicate is pushed down to the scan."""
    return all_points(spark, data_dir).where(in_group(GROUP_A))


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each point to an unlabelled MLlib vector and return it as an array."""
    vectors = as_ml_vectors(all_points(spark, data_dir))
    return vectors.select(
        "point_id", vector_to_array(F.col("features")).alias("features")
    )


def extract_group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group B's points without their label, ready for training."""
    return (
        all_points(spark, data_dir)
        .where(in_group(GROUP_B))
        .select("point_id", "features")
    )


def write_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the A and B points to CSV files in random order, and return the written lines.

    Each ``line`` has the coordinates to four decimal places followed by the label, which is the
    input format of the clustering jobs.
    """
    path = write_points(
        group_points(spark, data_dir), new_scratch_path(spark, "export"), SEED
    )
    return read_lines(spark, path).select("line")


def generate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ring dataset as large as ``point_lines``, read it back and summarise its clusters.

    One row per ``grp`` and ``component`` with its size, means and standard deviations, to verify
    that the written data has the intended distribution.
    """
    n = read_table(spark, data_dir, "point_lines").count()
    k = 8
    path = generate_point_files(spark, n, k, SEED, new_scratch_path(spark, "ring"))
    return describe_components(read_point_lines(spark, path, dim=2)[0], k)
