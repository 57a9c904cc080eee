"""Bounded random samples for fitting models, drawn from all rows of a table of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstream.sources.storage import collect_bounded

# Oversample in the prefilter to compensate for error in the approximate distinct count.
OVERSAMPLING_FACTOR = 1.25
EXTRA_SAMPLE_ROWS = 30


def bounded_sample(
    df: DataFrame, size: int, seed: int = 0, by: str | None = None, max_groups: int = 1
) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``by``, adding ``draw`` (hash) and ``place`` (rank).

    The rows with the smallest hashes are selected, so duplicates count once and the result is
    independent of partitioning. The first pass estimates each group's distinct count, and the
    second filters down to slightly more rows than requested. A sort with a limit would instead
    shuffle every scan task's top rows to a single partition.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)
    hashed = df.withColumns({"group": F.col(by) if by else F.lit(""), "draw": row_hash})
    group_sizes = hashed.groupBy("group").agg(F.approx_count_distinct("draw"))
    cutoffs = {
        group: 2.0**63
        * (OVERSAMPLING_FACTOR * size + EXTRA_SAMPLE_ROWS)
        / max(1, count)
        for group, count in collect_bounded(group_sizes, max_groups, f"values of {by}")
    }
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    )
    filtered = hashed.where(
        F.col("draw") < cutoff_map.cast("map<string, double>")[F.col("group")]
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    return (
        filtered.distinct()
        .withColumn("place", rank)
        .where(F.col("place") <= size)
        .drop("group")
    )
