"""Approximate distinct counts, frequent values and percentiles using small, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fairstream.functions.summaries import (
    distinct_estimate,
    build_hll_sketch,
    estimate_frequencies,
    build_frequency_sketch,
    merge_frequency_sketches,
)
from fairstream.session import temporary_setting
from fairstream.sources.storage import checkpoint

# A group's partial sketches are first merged within this many salt buckets, so that no single task
# has to merge sketches from hundreds of thousands of upstream tasks.
MERGE_SALT_BUCKETS = 256

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
KLL_SIZE = 16_384

# By default a task falls back to sort-based aggregation at 128 groups. This many HyperLogLog
# sketches fit in 64 MB.
SORT_FALLBACK_CONF = ("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", 4096)


def summarize_distinct(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Compute and checkpoint each group's row count ``n`` and HyperLogLog sketch ``summary``."""
    partials = _group_by_salted_key(df, group_columns).agg(
        F.count("*").alias("n"), build_hll_sketch(value_column).alias("part")
    )
    merged = partials.groupBy(*group_columns).agg(
        F.sum("n").alias("n"), F.hll_union_agg("part").alias("summary")
    )
    with temporary_setting(df.sparkSession, *SORT_FALLBACK_CONF):
        return checkpoint(merged)


def estimate_distinct_counts(
    summaries: DataFrame, per_group_column: str, overall_column: str
) -> DataFrame:
    """Replace ``summary`` with per-group and overall distinct count estimates.

    ``summaries`` is read twice, so it should be materialized.
    """
    overall_estimate = summaries.agg(
        distinct_estimate(F.hll_union_agg("summary"))
    ).scalar()
    estimates = {
        per_group_column: distinct_estimate(F.col("summary")),
        overall_column: overall_estimate,
    }
    return summaries.withColumns(estimates).drop("summary")


def summarize_frequencies(
    df: DataFrame, group_columns: Sequence[str], value_column: str, min_support: float
) -> DataFrame:
    """Return the row count ``n`` and frequency sketch ``estimates`` for each non-empty group."""
    partials = _group_by_salted_key(df, group_columns).agg(
        F.count("*").alias("n"),
        build_frequency_sketch(value_column, min_support).alias("part"),
    )
    # The constant grouping key avoids an output row for empty input, which has no sketch to merge.
    merged = partials.groupBy(*group_columns, F.lit(True)).agg(
        F.sum("n").alias("n"),
        merge_frequency_sketches("part", min_support).alias("summary"),
    )
    return merged.select(
        *group_columns,
        "n",
        estimate_frequencies("summary", min_support).alias("estimates"),
    )


def find_frequent_values(
    summaries: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    min_support: float,
) -> DataFrame:
    """Return every value whose relative frequency in its group is at least ``min_support``.

    False positives are possible, but none below ``0.65 * min_support``. ``estimate`` exceeds the
    true count by at most ``0.35 * min_support * n``.
    """
    estimates = F.inline("estimates").alias(value_column, "estimate")
    exploded = summaries.select(*group_columns, "n", estimates).select(
        *group_columns, value_column, "n", "estimate"
    )
    return exploded.where(F.col("estimate") / F.col("n") >= min_support)


def estimate_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the row count ``n`` and approximate percentile value for each group and ``pct``."""
    partials = _group_by_salted_key(df, group_columns).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double(value_column, KLL_SIZE).alias("part"),
    )
    merged_sketch = F.expr(f"kll_merge_agg_double(part, {KLL_SIZE})")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = partials.groupBy(*group_columns).agg(
        F.sum("n").alias("n"),
        F.kll_sketch_get_quantile_double(merged_sketch, ranks).alias(value_column),
        F.lit(list(percentiles)).alias("pct"),
    )
    exploded = quantiles.select(
        *group_columns, "n", F.inline(F.arrays_zip("pct", value_column))
    )
    return exploded.select(*group_columns, "pct", "n", value_column)


def _group_by_salted_key(df: DataFrame, group_columns: Sequence[str]) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        *group_columns, "_lane"
    )
