"""Input DataFrames shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from fairstream.operators.frequencies import count_items, occurrences
from fairstream.operators.points import filter_two_group_points, filter_valid_points
from fairstream.sources.storage import materialize
from fairstream.sources.tables import MEASUREMENT_DIM, read_table

# Random seed for all built-in queries.
SEED = 7


def all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``labelled_points``, regardless of label."""
    return filter_valid_points(
        read_table(spark, data_dir, "labelled_points"), MEASUREMENT_DIM
    )


def group_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``labelled_points`` that are labelled exactly A or B."""
    return filter_two_group_points(
        read_table(spark, data_dir, "labelled_points"), MEASUREMENT_DIM
    )


def read_recorded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed rows of ``stream_lines``, one row per ``item`` occurrence."""
    return occurrences(read_table(spark, data_dir, "stream_lines"))


def materialize_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each feed's exact item frequencies so that the lines are parsed only once."""
    return materialize(
        count_items(read_recorded_items(spark, data_dir), "feed"), "item-counts"
    )
