"""Exact top-K with ties, and row numbering, without shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.operators.joins import lookup_join
from fairstream.sources.storage import checkpoint, count_rows, materialize

# Inputs up to this many rows are numbered with a plain window function.
MAX_WINDOW_ROWS = 1_000_000


def rank_from_histogram(by: Sequence[str], score_col: str) -> Column:
    """Return each score's rank (1 plus the rows scoring higher) from ``n_tied`` histogram counts."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc(score_col))
    return F.sum("n_tied").over(rank_window) - F.col("n_tied") + 1


def build_score_histogram(
    rows: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Return the row count (``n_tied``) and rank (``place``) per group and distinct score.

    Frequencies that sum to N have fewer than sqrt(2N) distinct values, so a group's histogram
    stays small regardless of its row count or number of ties.
    """
    histogram = rows.groupBy(*by, score_col).agg(F.count("*").alias("n_tied"))
    return histogram.withColumn("place", rank_from_histogram(by, score_col))


def filter_top_ranks(
    rows: DataFrame, histogram: DataFrame, by: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Keep rows whose rank in ``histogram`` is at most ``k``, adding its columns except ``n_tied``."""
    top_scores = histogram.where(F.col("place") <= require_int("k", k)).drop("n_tied")
    top_scores = checkpoint(top_scores.withColumn("place", F.col("place").cast("int")))
    added_cols = [name for name in top_scores.columns if name not in rows.columns]
    return lookup_join(rows, top_scores, [*by, score_col]).select(
        *rows.columns, *added_cols
    )


def top_k(rows: DataFrame, by: Sequence[str], score_col: str, k: int) -> DataFrame:
    """Return each group's top ``k`` rows by ``score_col``, with their rank in ``place``.

    Tied rows share a rank and are all kept. ``rows`` is read twice, so it should be materialized,
    and its ``by`` and ``score_col`` columns must not contain nulls.
    """
    return filter_top_ranks(
        rows, build_score_histogram(rows, by, score_col), by, score_col, k
    )


def global_top_k(rows: DataFrame, score_col: str, k: int) -> DataFrame:
    """Compute ``top_k`` without grouping. At most ``k`` scores qualify, so they can be broadcast."""
    histogram = (
        rows.groupBy(score_col)
        .agg(F.count("*").alias("n_tied"))
        .orderBy(F.desc(score_col))
    )
    rank = rank_from_histogram([], score_col).alias("place")
    top_scores = (
        histogram.limit(require_int("k", k))
        .select(score_col, rank)
        .where(F.col("place") <= k)
    )
    return rows.join(F.broadcast(top_scores), score_col).select(
        *rows.columns, F.col("place").cast("int")
    )


def add_row_number(
    rows: DataFrame, by: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add the column ``name``, which numbers each group's rows from 1 by ascending ``order_col``.

    Large inputs are range-partitioned, numbered within each partition and then offset.
    """
    rows = checkpoint(rows)
    if count_rows(rows) <= MAX_WINDOW_ROWS:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_col))
        return rows.withColumn(name, row_number.cast("bigint"))

    partitioned = rows.repartitionByRange(*by, order_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = [*by, "_range"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, preceding_count.alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(order_col)
    )
    return partitioned.join(offsets, range_keys).select(
        *rows.columns, row_number.alias(name)
    )
