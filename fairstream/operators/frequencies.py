"""Exact item frequencies. ``counts`` has the columns ``feed``, ``item`` and ``freq``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.functions.parsing import with_parsed_items
from fairstream.operators.ranking import top_k

FEED_KEYS = ("feed",)


def occurrences(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed integer ``item``, dropping malformed rows."""
    return with_parsed_items(lines).where(F.col("item").isNotNull()).drop("line")


def count_items(items: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count each ``item`` per group as ``freq``. Partial aggregation avoids skew from hot items."""
    return items.groupBy(*group_cols, "item").agg(F.count("*").alias("freq"))


def find_heavy_hitters_by_feed(counts: DataFrame, k: int) -> DataFrame:
    """Return each feed's top ``k`` items, including ties. ``counts`` should be materialised."""
    return top_k(counts, FEED_KEYS, "freq", k)


def compute_feed_totals(counts: DataFrame) -> DataFrame:
    """Compute each feed's total occurrences, distinct item count and maximum item."""
    return counts.groupBy("feed").agg(
        F.sum("freq").alias("n_processed"),
        F.count("*").alias("n_distinct"),
        F.max("item").alias("max_item"),
    )
