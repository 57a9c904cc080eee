"""Fixed-point string formatting for coordinates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 4


def format_coordinates(features: str) -> Column:
    """Format an array of finite doubles as a comma-separated string, matching C's ``%.4f``.

    Spark's built-in formatters round a double's shortest decimal representation rather than its
    exact binary value, so their last digit differs for values such as 0.00015.
    """
    return F.arrow_udf(_format_lists, "string")(features)


def _format_lists(features: pa.Array) -> pa.Array:
    formatted = format_fixed(features.values.to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(features.offsets, formatted), ",")


def format_fixed(values: np.ndarray) -> pa.Array:
    """Format in bulk, falling back to Python for possible rounding ties, huge values and -0."""
    too_large = np.abs(values) > 2.0**52 / 10**DECIMALS
    scaled = np.where(too_large, 0.0, values) * 10**DECIMALS
    rounded = np.rint(scaled)
    needs_fallback = (
        too_large
        | (np.abs(scaled - rounded) == 0.5)
        | ((rounded == 0) & np.signbit(values))
    )
    formatted = (
        pa.array(rounded.astype(np.int64))
        .view(pa.decimal64(18, DECIMALS))
        .cast(pa.string())
    )
    fallback = pa.array(
        [f"{value:.{DECIMALS}f}" for value in values[needs_fallback]], pa.string()
    )
    return pc.replace_with_mask(formatted, needs_fallback, fallback)
