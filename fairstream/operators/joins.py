"""Join a large table to a lookup table whose size is only known at run time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.sources.storage import checkpoint, table_size

MAX_BROADCAST_BYTES = 64 << 20

# Estimated size of a row of a few keys and numbers in a broadcast hash table, excluding strings.
NARROW_ROW_BYTES = 128

# Default skew threshold: a key with more rows than this is salted across several tasks.
ROWS_PER_TASK = 2_000_000

# The list of salted keys is broadcast. Any key beyond this cap holds under 0.001% of the rows.
MAX_SPLIT_KEYS = 100_000


def can_broadcast(lookup_df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Estimate a materialised table's size and return whether it is small enough to broadcast."""
    size = table_size(lookup_df)
    return size.n_rows * row_bytes + size.text_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    payload_bytes: int = 0,
    task_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df`` with an inner, left or left_semi join.

    ``lookup_df`` is measured first, so it should be materialised; ``payload_bytes`` bounds its array
    data per row. A small lookup table is broadcast to avoid shuffling ``rows``. Otherwise both
    sides are shuffled, with each hot key salted into splits of about ``task_rows`` rows.
    """
    on = list(on)
    if can_broadcast(lookup_df, NARROW_ROW_BYTES + payload_bytes):
        return rows.join(F.broadcast(lookup_df), on, how)

    required_splits = F.ceil(F.count("*") / (task_rows or ROWS_PER_TASK))
    splits_df = rows.groupBy(*on).agg(required_splits.alias("_splits"))
    hot_keys = (
        splits_df.where(F.col("_splits") > 1)
        .orderBy(F.desc("_splits"))
        .limit(MAX_SPLIT_KEYS)
    )
    hot_keys = F.broadcast(checkpoint(hot_keys))
    n_splits = F.coalesce("_splits", F.lit(1))
    # Salting by partition id also spreads duplicate rows and is deterministic across task retries.
    salt = F.spark_partition_id() % n_splits
    all_salts = F.explode(F.sequence(F.lit(0), n_splits - 1))
    salted_rows = (
        rows.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_splits")
    )
    salted_lookup = (
        lookup_df.join(hot_keys, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_splits")
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
