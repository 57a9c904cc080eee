"""Quality filtering that rejects statistical outliers within each language and source.

Two fixed rules are applied first. The documents that pass are used to fit a minimum covariance
determinant (MCD) estimate, which is robust to low-quality documents among them. No sampling is
used: large groups are hash-partitioned into blocks, each block's outliers are detected in a task,
and the inlier moments are summed across blocks.
"""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_fraction, require_int
from fairstream.llm.mcd import chi_square_quantile, mcd_inliers, whitening
from fairstream.llm.rows import apply_row_udf, utf8
from fairstream.llm.steps import saved
from fairstream.operators.joins import lookup_join
from fairstream.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Approximate number of vectors that a task fits at a time.
BLOCK_ROWS = 20_000

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
]

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
PUNCTUATION = string.punctuation.encode()

# Whitespace and UTF-8 continuation bytes.
NOT_WORD_CHARS = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Ratio features as (numerator, denominator, minimum standard deviation). Each is transformed with
# asin(sqrt(ratio)) to stabilize its variance. When a ratio is zero in most documents, the minimum
# prevents a single date or duplicate line from making a document an outlier.
SHARES = [
    ("n_symbols", "word_chars", 0.04),
    ("n_punctuation", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.16),
    ("n_repeat_words", "n_words", 0.15),
]

# Minimum standard deviation of the first feature, the log of the mean word length.
LEAST_WORD_LENGTH_DEVIATION = 0.05

FLOOR = (
    np.array([LEAST_WORD_LENGTH_DEVIATION, *(min_std for _, _, min_std in SHARES)]) ** 2
)
DIM = len(FLOOR)


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    support: float = 0.7,
    quantile: float = 0.9999,
    min_group: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``base_failed`` flags texts with fewer than 50 words or with over half their words in repeated
    trigrams. All counts are 0 for null and empty texts. Any other text is ``kept`` if its squared
    Mahalanobis ``distance`` from its group is within the chi-square ``quantile``. The estimate
    tolerates an outlier fraction of up to 1 - ``support``.

    Documents are grouped by the ``by`` columns, with null treated as a regular value. Duplicate
    texts and rows count once in an estimate and get the same result. A group with fewer than
    ``min_group`` distinct documents falls back to its parent group, formed by dropping the last
    column of ``by``, and so on up to the whole corpus. If that is also too small, ``distance`` is
    null and only the fixed rules apply. Ids may be null, other columns are ignored, and empty
    input returns an empty result.
    """
    require_fraction("support", support)
    require_int("min_group", min_group)
    cutoff = chi_square_quantile(quantile, DIM) ** 0.5
    stats = _measured(docs, by)
    estimates = _estimates(stats.where(~F.col("base_failed")), support, min_group)
    joined = lookup_join(
        stats, estimates, ["group"], "left", payload_bytes=8 * DIM * (DIM + 2)
    )
    distance = F.when(~F.col("base_failed"), _mahalanobis_distance()).alias("distance")
    scored = joined.withColumn("vector", _feature_vector()).select(
        "doc_id", *COUNTS, "base_failed", distance
    )
    is_inlier = F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)


def text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNTS`` of a text, splitting words on ASCII whitespace and lines on LF."""

    def count_occurrences(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    is_repeat = (
        np.fromiter(map(Counter(trigrams).get, trigrams), np.int64, len(trigrams)) > 1
    )
    n_repeat_words = (
        np.count_nonzero(np.convolve(is_repeat, [1, 1, 1])) if trigrams else 0
    )
    return (
        len(words),
        len(text) - count_occurrences(NOT_WORD_CHARS),
        count_occurrences(SYMBOLS),
        len(lines) - len(set(lines)),
        int(n_repeat_words),
        len(lines),
        *map(count_occurrences, (CAPITALS, DIGITS, PUNCTUATION)),
    )


@saved
def _measured(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each row's counts and ``scopes``, its rollup group hashes from finest to coarsest."""
    group_keys = [F.struct(F.col(name).isNull(), F.col(name)) for name in by]
    scopes = [
        F.xxhash64(F.lit(depth), *group_keys[:depth])
        for depth in range(len(by), -1, -1)
    ]
    counts = apply_row_udf(
        text_counts, ", ".join(f"{name} bigint" for name in COUNTS), utf8()
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    group_columns = scopes[0].alias("group"), F.array(*scopes).alias("scopes")
    stats = docs.select("doc_id", *group_columns, counts.alias("counts"))
    return stats.select(
        "doc_id", "group", "scopes", "counts.*", failed.alias("base_failed")
    )


def _feature_vector() -> Column:
    ratios = (
        F.least(F.try_divide(numer, denom), F.lit(1.0)) for numer, denom, _ in SHARES
    )
    mean_word_length = F.greatest(F.try_divide("word_chars", "n_words"), F.lit(1.0))
    return F.array(
        F.log(mean_word_length), *(F.asin(F.sqrt(ratio)) for ratio in ratios)
    )


def _mahalanobis_distance() -> Column:
    centered = [F.col("vector")[j] - F.col("center")[j] for j in range(DIM)]
    whitened = (
        sum(F.col("whitening")[i * DIM + j] * centered[j] for j in range(i + 1))
        for i in range(DIM)
    )
    return F.sqrt(sum(coordinate**2 for coordinate in whitened))


@saved
def _estimates(valid_stats: DataFrame, support: float, min_group: int) -> DataFrame:
    """Return each ``group``'s ``center`` and ``whitening`` from its finest fitted scope."""
    scope_estimates = materialize(
        _fit_scopes(valid_stats, support, min_group), "scopes"
    )
    groups = valid_stats.select("group", "scopes").distinct()
    candidates = groups.select("group", F.posexplode("scopes").alias("width", "scope"))
    candidates = lookup_join(
        candidates, scope_estimates, ["scope"], payload_bytes=8 * DIM * (DIM + 2)
    )
    finest_estimate = F.min_by("estimate", "width").alias("estimate")
    return (
        candidates.groupBy("group").agg(finest_estimate).select("group", "estimate.*")
    )


def _fit_scopes(valid_stats: DataFrame, support: float, min_group: int) -> DataFrame:
    distinct = materialize(valid_stats.select("scopes", *COUNTS).distinct(), "distinct")
    points = distinct.select(
        F.explode("scopes").alias("scope"), _feature_vector().alias("vector")
    )
    scope_sizes = points.groupBy("scope").count().where(F.col("count") >= min_group)
    block_id = F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / BLOCK_ROWS))
    blocks = lookup_join(points, materialize(scope_sizes, "sizes"), ["scope"]).select(
        "scope", block_id.alias("block"), "vector"
    )

    def fit_block(block: pa.Table) -> pa.Table:
        vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIM)
        vectors = np.unique(vectors, axis=0)
        inliers = np.insert(mcd_inliers(vectors, support, FLOOR), 0, 1.0, axis=1)
        moments = (inliers.T @ inliers).ravel()
        return pa.table(
            {"scope": block["scope"][:1], "n": [len(vectors)], "moments": [moments]}
        )

    block_moments = blocks.groupBy("scope", "block").applyInArrow(
        fit_block, "scope bigint, n bigint, moments array<double>"
    )
    moment_sums = F.array(*(F.sum(F.col("moments")[i]) for i in range((DIM + 1) ** 2)))
    pooled = block_moments.groupBy("scope").agg(
        F.sum("n").alias("n"), moment_sums.alias("moments")
    )
    estimate = apply_row_udf(
        _estimate, "center array<double>, whitening array<double>", F.col("moments")
    )
    return pooled.where(F.col("n") >= min_group).select(
        "scope", estimate.alias("estimate")
    )


def _estimate(moments: list[float]) -> tuple[list[float], list[float]]:
    """Compute the center and whitening matrix from summed outer products of ``[1, *vector]``."""
    means = np.reshape(moments, (DIM + 1, DIM + 1)) / moments[0]
    center = means[0, 1:]
    covariance = means[1:, 1:] - np.outer(center, center) + np.diag(FLOOR)
    return center.tolist(), whitening(covariance).ravel().tolist()
