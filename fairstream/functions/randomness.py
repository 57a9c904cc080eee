"""Deterministic pseudorandom numbers derived from a row key and a seed.

Unlike ``rand`` and ``randn``, the values are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column, seed: int, salt: str) -> Column:
    """Return 64 random bits. Different salts give independent values for the same key and seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(key, seed, salt), 12) + 0.5) / 2.0**52


def gaussian_pair(key: Column, seed: int) -> tuple[Column, Column]:
    """Return two independent standard normal samples using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(key, seed, "radius")))
    angle = math.tau * uniform(key, seed, "angle")
    return radius * F.cos(angle), radius * F.sin(angle)
