"""Column expressions for points, stored as a ``features`` array of doubles and a ``grp`` label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_A = "A"
GROUP_B = "B"
TWO_GROUPS = (GROUP_A, GROUP_B)

# Group indices in numeric arrays. Any label other than the two above maps to OTHER.
A, B, OTHER = range(3)
N_GROUPS = 3

# Up to this dimension, unrolled per-element checks are faster than the array functions.
MAX_UNROLLED_DIM = 32


def is_valid_point(features_col: str, dim: int) -> Column:
    """Check that ``features_col`` holds exactly ``dim`` finite numbers. Never returns null.

    Spark orders NaN above infinity, so one comparison rules out both.
    """
    if dim <= MAX_UNROLLED_DIM:
        all_finite = " AND ".join(
            f"abs(get({features_col}, {i})) < double('inf')" for i in range(dim)
        )
    else:
        # array_contains returns null, not false, for an array with a null element.
        all_finite = (
            f"array_max({features_col}) < double('inf') "
            f"AND NOT array_contains({features_col}, double('-inf'))"
        )
    return F.expr(f"coalesce(size({features_col}) = {dim} AND {all_finite}, false)")


def in_group(*labels: str) -> Column:
    """Check whether ``grp`` is in ``labels``. Matching is case- and whitespace-sensitive."""
    return F.col("grp").isin(*labels)


def group_index(labels: Sequence[str] = TWO_GROUPS) -> Column:
    """Return the index of ``grp`` in ``labels``, or ``len(labels)`` (OTHER by default) if absent."""
    cases = (F.when(in_group(label), index) for index, label in enumerate(labels))
    return F.coalesce(*cases, F.lit(len(labels))).cast("tinyint")
