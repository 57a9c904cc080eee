"""Document quality grading using ordinal regression on hashed text features.

A text's score is the sum of the weights of its features. Given ordered thresholds t1 < t2 < ...,
the cumulative link model defines P(grade > k-th grade) = sigmoid(score - tk), so all grades share
the same weights and their cumulative probabilities never cross.
"""

import string
import zlib
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.llm.adam import Parameters, minimize, sigmoid
from fairstream.llm.rows import apply_row_udf, apply_batch_udf, utf8, with_struct_fields
from fairstream.llm.sampling import bounded_sample
from fairstream.llm.words import tokenize_words

BUCKETS = 1 << 24

# Maps ASCII uppercase to "A", lowercase and non-ASCII bytes to "a", and digits to "0".
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

# Word ratios are thermometer-encoded, with one feature for each eighth reached.
SHARE_LEVELS = 8

# A word is selected only if its mean grade is over this many standard errors from the global mean.
MIN_EVIDENCE = 3.0

# The prior standard deviation of a weight, per standard deviation of grade beyond that margin.
PRIOR_SCALE = 4.0

# Minimum prior standard deviation for style features, which are too few to overfit.
STYLE_PRIOR_SCALE = 1.0

FIT_STEPS = 400

# The sample's feature budget is split evenly across this many salt buckets to run in parallel.
BUDGET_SALT_BUCKETS = 16


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model: ascending ``grades``, their ``thresholds``, and ``weights`` by sorted bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        features = [hashed_features(text) for text in texts]
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, features)))
        features = np.concatenate(features)
        has_weight = np.isin(features, self.buckets)
        weights = self.weights[np.searchsorted(self.buckets, features[has_weight])]
        scores = np.bincount(text_indices[has_weight], weights, len(texts))
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), axis=1, prepend=0, append=1
        )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 6_000_000,
) -> GradeModel:
    """Fit a model on ``ratings`` (``doc_id`` and a numeric ``grade``) joined to their texts.

    Training uses a random sample of at most ``max_examples`` ratings, further capped at
    ``max_features`` features in total. Texts are not truncated. Ratings with a null id, a null
    grade or no text are ignored. Examples are deduplicated by features and grade, so a text with
    several grades counts once per grade.
    """
    require_int("max_examples", max_examples)
    require_int("max_features", max_features)
    valid_ratings = ratings.select("doc_id", F.col("grade").cast("double")).dropna()
    sampled_ratings = bounded_sample(valid_ratings, max_examples)
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_ratings), "doc_id")
    )
    features = apply_row_udf(hashed_features, "array<int>", utf8()).alias("features")
    examples = texts.select("grade", features).distinct()
    salt = F.pmod(F.hash("features"), F.lit(BUDGET_SALT_BUCKETS))
    budget_window = Window.partitionBy(salt).orderBy(F.xxhash64("features"), "grade")
    examples = examples.withColumn(
        "used", F.sum(F.size("features")).over(budget_window)
    )
    return _fit(
        examples.where(F.col("used") <= max_features // BUDGET_SALT_BUCKETS).toArrow()
    )


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

    ``kept`` is true if the tail probability is at least ``min_probability``. Null and blank texts
    get null predictions and are not kept. The same applies to all rows if the model was fitted on
    no ratings. Texts are not truncated. Rows are scored independently, so null ids, duplicate rows
    and empty tables pass through.
    """

    def grade_batch(texts: list[bytes]) -> list[tuple]:
        ungraded = None, None, False
        if not len(model.grades):
            return [ungraded] * len(texts)
        probs = model.probabilities(texts)
        tail_probs = probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        return [
            (
                (expected, tail_prob, tail_prob >= min_probability)
                if text.strip()
                else ungraded
            )
            for text, expected, tail_prob in zip(
                texts, probs @ model.grades, tail_probs.tolist()
            )
        ]

    return_type = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(docs, apply_batch_udf(grade_batch, return_type, utf8()))


def hashed_features(text: bytes) -> np.ndarray:
    """Return the sorted hash buckets of a text's word (non-negative) and style (negative) features.

    Style features encode the fraction of words that repeat the previous word, and the fraction
    with each suffix shape: the shape of a word's last two bytes, such as ``aa``, ``a.`` or ``!!``.
    """
    words = tokenize_words(text)
    shapes = text.translate(WORD_SHAPE_TABLE).split()
    counts = Counter(shape[-2:] for shape in shapes)
    counts[b"echo"] = sum(map(bytes.__eq__, words, words[1:]))
    style_tokens = [
        b"%s %d" % (name, level)
        for name, count in counts.items()
        for level in range(
            min(SHARE_LEVELS, SHARE_LEVELS * count // max(1, len(shapes)))
        )
    ]
    return np.sort(np.append(_hash_tokens(set(words)), ~_hash_tokens(style_tokens)))


def compute_nll_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and threshold gradients of the grade ranks' negative log-likelihood."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[ranks], bounds[ranks + 1]
    cdf_lower = sigmoid(lower - scores)
    cdf_upper = sigmoid(upper - scores)
    gap_term = 1 / np.expm1(upper - lower)
    bound_grad = np.bincount(ranks, cdf_lower + gap_term, len(bounds))
    bound_grad += np.bincount(ranks + 1, cdf_upper - 1 - gap_term, len(bounds))
    return 1 - cdf_lower - cdf_upper, bound_grad[1:-1]


def _hash_tokens(tokens: Collection[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
    return (hashes % BUCKETS).astype(np.int32)


def _fit(sample: pa.Table) -> GradeModel:
    """Compute the maximum a posteriori (MAP) estimate under a Gaussian prior on the weights."""
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))
    features = sample["features"].combine_chunks()
    rows = np.repeat(
        np.arange(len(ranks), dtype=np.int32), features.value_lengths().to_numpy()
    )
    encoded = features.flatten().dictionary_encode()
    buckets, columns = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
    prior_std = _estimate_prior_scales(
        columns, ((ranks - ranks.mean()) / ranks.std())[rows]
    )
    prior_std = np.maximum(prior_std, STYLE_PRIOR_SCALE * (buckets < 0))
    has_weight = (prior_std > 0)[columns]
    selected, columns = np.unique(columns[has_weight], return_inverse=True)
    rows, buckets, prior_std = rows[has_weight], buckets[selected], prior_std[selected]

    def get_thresholds(params: Parameters) -> np.ndarray:
        # Exponentiating keeps the gaps positive, so the thresholds stay ordered.
        return np.cumsum(np.append(params["lowest"], np.exp(params["log_gaps"])))

    def gradient(params: Parameters) -> Parameters:
        scores = np.bincount(rows, (prior_std * params["weights"])[columns], len(ranks))
        score_grad, threshold_grad = compute_nll_gradients(
            scores, get_thresholds(params), ranks
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        weight_grad = np.bincount(columns, score_grad[rows], len(prior_std))
        return {
            "weights": prior_std * weight_grad + params["weights"],
            "lowest": increment_grad[:1],
            "log_gaps": increment_grad[1:] * np.exp(params["log_gaps"]),
        }

    sizes = {"weights": len(prior_std), "lowest": 1, "log_gaps": len(grades) - 2}
    best = minimize(
        gradient, {name: np.zeros(n) for name, n in sizes.items()}, FIT_STEPS, rate=0.2
    )
    order = np.argsort(buckets)
    return GradeModel(
        grades,
        get_thresholds(best),
        buckets[order],
        (prior_std * best["weights"])[order],
    )


def _estimate_prior_scales(
    columns: np.ndarray, standardized_grades: np.ndarray
) -> np.ndarray:
    """Estimate each weight's prior standard deviation, or 0 if its feature is not significant.

    There are far more words than rated texts. With a single shared prior, the model would overfit
    to words that happen to occur in a few low-quality texts and miss the informative ones.
    """
    sqrt_counts = np.sqrt(np.bincount(columns))
    z_scores = np.abs(np.bincount(columns, standardized_grades)) / sqrt_counts
    return PRIOR_SCALE * (z_scores - MIN_EVIDENCE).clip(min=0) / sqrt_counts
