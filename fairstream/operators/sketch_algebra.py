"""Estimate frequency changes and join sizes from differences and inner products of sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.functions.hashing import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairstream.operators.estimation import estimate
from fairstream.operators.frequencies import FEED_KEYS
from fairstream.operators.ranking import top_k
from fairstream.operators.sketches import CELL, build_sketches
from fairstream.sources.storage import checkpoint, materialize

FEED_PAIR_KEYS = ("feed_1", "feed_2")


def find_largest_changes(
    items: DataFrame, is_after: Column, spec: SketchSpec, k: int
) -> DataFrame:
    """Return each feed's top ``k`` items by absolute change in frequency between two periods.

    ``change_estimate`` comes from the difference of the periods' Count Sketches, which equals the
    sketch of the changes.
    """
    period_counts = items.groupBy("feed", "item").agg(
        F.count_if(~is_after).alias("freq_before"),
        F.count_if(is_after).alias("freq_after"),
    )
    changes = period_counts.withColumn(
        "freq", F.col("freq_after") - F.col("freq_before")
    )
    changes = materialize(changes.where(F.col("freq") != 0), "changes")
    top_changes = top_k(changes.withColumn("size", F.abs("freq")), FEED_KEYS, "size", k)
    change_sketches = build_sketches(changes, spec, kinds=[COUNT_SKETCH])
    return estimate(top_changes, change_sketches, spec, [COUNT_SKETCH]).selectExpr(
        *period_counts.columns, "freq AS freq_change", "cs_estimate AS change_estimate"
    )


def compute_join_sizes(counts: DataFrame, spec: SketchSpec) -> DataFrame:
    """Compute the size of the join on ``item`` for each pair of feeds, including self-joins.

    The size is the inner product of the feeds' frequencies, given exactly and as estimated by both
    sketches. Individual occurrences are never joined: an item or cell has at most one row per
    feed. ``counts`` should be materialized. With an even depth, ``cs_size`` is the upper median.
    Sizes are 38-digit decimals because squaring a frequency of a few billion overflows 64 bits.
    """
    cells = checkpoint(build_sketches(counts, spec))
    # Add a zero cell to every sketch row so feeds with no common cell still join, with product 0.
    sentinels = cells.selectExpr(
        "feed", "sketch", "row_no", "-1 AS cell_no", "0 AS counter"
    )
    row_products = _compute_inner_products(
        cells.unionByName(sentinels.distinct()), CELL, "counter"
    )

    def product_for_kind(kind: str) -> Column:
        return F.when(F.col("sketch") == kind, F.col("product"))

    estimates = row_products.groupBy(*FEED_PAIR_KEYS).agg(
        F.min(product_for_kind(COUNT_MIN)).alias("cm_size"),
        F.sort_array(F.collect_list(product_for_kind(COUNT_SKETCH)))[
            spec.depth // 2
        ].alias("cs_size"),
    )
    sizes = estimates.join(
        _compute_inner_products(counts, ["item"], "freq"), list(FEED_PAIR_KEYS), "left"
    )
    return sizes.selectExpr(
        *FEED_PAIR_KEYS, "coalesce(product, 0) AS exact_size", "cm_size", "cs_size"
    )


def _compute_inner_products(
    entries: DataFrame, join_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute inner products of the feeds' sparse vectors, summing over the last join key."""
    decimal_value = F.col(value_col).cast("decimal(19, 0)")
    left, right = (
        entries.select(
            *join_keys,
            F.col("feed").alias(feed_col),
            decimal_value.alias(f"{feed_col}_value"),
        )
        for feed_col in FEED_PAIR_KEYS
    )
    pairs = left.join(right, list(join_keys)).where("feed_1 <= feed_2")
    return pairs.groupBy(*FEED_PAIR_KEYS, *join_keys[:-1]).agg(
        F.expr("sum(feed_1_value * feed_2_value) AS product")
    )
