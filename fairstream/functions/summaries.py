"""Wrappers for Spark's fixed-size, mergeable sketches for distinct counts and frequent items."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairstream.arguments import require_fraction

# 2**14 HyperLogLog registers give a standard error of 0.8%.
LOG_REGISTERS = 14

# A frequency sketch tracking m items overestimates by at most 3.5 / m of the total count, so
# tracking this many items per frequent item keeps the error under 0.35 * min_support.
TRACKED_PER_FREQUENT_VALUE = 10


def build_hll_sketch(value_col: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch, hashing values first so that '' is counted."""
    return F.hll_sketch_agg(F.xxhash64(value_col), LOG_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count, independent of input order and duplicates.

    The self-union forces the estimate to use only the registers; an unmerged sketch would
    otherwise use a running estimate that depends on insertion order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_frequency_sketch(value_col: str, min_support: float) -> Column:
    """Aggregate a column into a Misra-Gries sketch that retains all items above ``min_support``."""
    return F.expr(
        f"approx_top_k_accumulate({value_col}, {_max_items_tracked(min_support)})"
    )


def merge_frequency_sketches(sketch_col: str, min_support: float) -> Column:
    """Merge a column of frequency sketches into a single sketch."""
    return F.expr(
        f"approx_top_k_combine({sketch_col}, {_max_items_tracked(min_support)})"
    )


def estimate_frequencies(sketch_col: str, min_support: float) -> Column:
    """Return an array of (``item``, ``count``) structs. Counts are never underestimated."""
    return F.expr(
        f"approx_top_k_estimate({sketch_col}, {_max_items_tracked(min_support)})"
    )


def _max_items_tracked(min_support: float) -> int:
    return math.ceil(
        TRACKED_PER_FREQUENT_VALUE / require_fraction("share", min_support)
    )
