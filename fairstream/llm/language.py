"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share. It
is normalized so that a text's similarity to itself is 1. The Nyström method restricts the
solution to the span of a few landmark passages, so a text's features are its kernel values against
those landmarks. A one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.llm.rows import (
    apply_batch_udf,
    iter_python_slices,
    unused_column_name,
    utf8,
    with_struct_fields,
)
from fairstream.llm.sampling import bounded_sample
from fairstream.llm.words import tokenize_words
from fairstream.sources.filesystem import scratch_scope
from fairstream.sources.storage import materialize

UNDETERMINED = "und"

# The model is serialized to every task, so these limits bound its size regardless of corpus size.
MAX_LANGUAGES = 256
MAX_LANDMARKS = 1024
LANDMARK_CHARS = 1000

# Maximum number of tasks that aggregate the normal equations. Each returns one partial matrix.
FIT_TASKS = 8

# Approximate number of elements in each dense operand of the blocked matrix multiplication.
PANEL_CELLS = 1 << 21

# Weight of the implicit "unknown language" class when normalizing regression outputs to a score.
DOUBT = 0.05

# Prefix length to check first. Most texts contain a letter within this many bytes.
OPENING_BYTES = 64

GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


class LandmarkKernel:
    """Presence kernel on n-grams of 1 to ``max_ngram`` characters, against fixed landmarks."""

    def __init__(self, landmarks: Sequence[str], max_ngram: int):
        self.longest = max_ngram
        self.size = len(landmarks)
        ngrams, counts = self._spectra(landmarks)
        self._landmark = np.repeat(np.arange(self.size), counts)
        self._norms = np.sqrt(counts)
        vocabulary, self._gram = np.unique(ngrams, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        ngram_ids, counts, is_present = self._look_up(texts)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        column_index = np.where(is_present, np.cumsum(is_present) - 1, -1)
        text_columns = column_index[ngram_ids]
        landmark_columns = column_index[self._gram]

        overlap_counts = np.zeros((len(texts), self.size))
        width = max(1, PANEL_CELLS // max(len(texts), self.size))
        for start in range(0, is_present.sum(), width):
            text_block = _presence(text_ids, text_columns - start, len(texts), width)
            landmark_block = _presence(
                self._landmark, landmark_columns - start, self.size, width
            )
            overlap_counts += text_block @ landmark_block.T
        return overlap_counts / np.outer(np.sqrt(counts), self._norms)

    def times(self, texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix of ``texts`` by ``weights``, which has one row per landmark.

        The kernel matrix factors into two sparse matrices, (texts x n-grams) and (n-grams x
        landmarks). Multiplying right to left takes one addition per n-gram and ``weights`` column.
        """
        ngram_ids, counts, is_present = self._look_up(texts)
        offsets = np.cumsum(counts) - counts
        mask = is_present[self._gram]
        shared_ngram_ids = self._gram[mask]
        landmark_ids = self._landmark[mask]
        sums = []
        for landmark_weights in weights.T / self._norms:
            ngram_weights = np.bincount(
                shared_ngram_ids, landmark_weights[landmark_ids], len(is_present)
            )
            sums.append(np.add.reduceat(ngram_weights[ngram_ids], offsets))
        return np.column_stack(sums) / np.sqrt(counts)[:, None]

    def _look_up(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram vocabulary indices, per-text n-gram counts and a vocabulary presence mask.

        Out-of-vocabulary n-grams get index -1, which maps to an extra slot at the end of the mask.
        """
        ngrams, counts = self._spectra(texts)
        ngram_ids = self._vocabulary.get_indexer(ngrams)
        is_present = np.zeros(len(self._vocabulary) + 1, dtype=bool)
        is_present[ngram_ids] = True
        return ngram_ids, counts, is_present

    def _spectra(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-grams, concatenated, and the n-gram count per text."""
        spectra = [self._spectrum(text) for text in texts]
        return np.concatenate(spectra), np.array(
            [len(spectrum) for spectrum in spectra]
        )

    def _spectrum(self, text: str) -> np.ndarray:
        """Return the distinct hashed character n-grams of a text's words.

        The space unigram is uninformative and is excluded.
        """
        normalized = b" ".join(tokenize_words(text.lower().encode())).decode()
        chars = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32)
        hashes = chars
        hashes_by_length = [chars.compress(chars != ord(" "))]
        for length in range(1, self.longest):
            hashes = hashes[:-1] * GRAM_MULTIPLIER ^ chars[length:]
            hashes_by_length.append(hashes)
        ngrams = np.concatenate(hashes_by_length)
        ngrams.sort()
        # Deduplicate with compress, which is faster than boolean indexing on an irregular mask.
        return ngrams.compress(np.concatenate([[True], ngrams[1:] != ngrams[:-1]]))


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier. ``weights`` has shape (landmarks, languages)."""

    languages: tuple[str, ...] = ()
    kernel: LandmarkKernel | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's top language, scored by its smoothed share of all positive outputs."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        outputs = self.kernel.times(texts, self.weights)
        positive_outputs = outputs.clip(min=0)
        scores = positive_outputs.max(axis=1) / (positive_outputs.sum(axis=1) + DOUBT)
        return [
            (
                (self.languages[best], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best, score in zip(texts, outputs.argmax(axis=1), scores.tolist())
        ]


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    landmarks_per_language: int = 32,
    longest_gram: int = 4,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model on the full ``text`` of at most ``examples_per_language`` rows per ``lang``.

    Rows are sampled from the whole input by a hash of the text, so duplicates count once and row
    order does not matter. Rows with a null language or no letters are ignored. If no rows remain,
    the model predicts ``und`` for every text. ``ridge`` is the regularization penalty per example.
    """
    require_int("examples_per_language", examples_per_language)
    require_int("landmarks_per_language", landmarks_per_language)
    require_int("longest_gram", longest_gram, minimum=2)
    valid_df = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & _has_letter()
    )
    with scratch_scope(docs.sparkSession):
        sample_df = bounded_sample(
            valid_df, examples_per_language, by="lang", max_groups=MAX_LANGUAGES
        )
        examples = materialize(sample_df, "examples")
        language_rows = examples.where(F.col("place") == 1).select("lang").collect()
        languages = tuple(sorted(row.lang for row in language_rows))
        if not languages:
            return LanguageModel()
        landmarks = _sample_landmarks(
            examples, min(landmarks_per_language, MAX_LANDMARKS // len(languages))
        )
        kernel = LandmarkKernel(landmarks, longest_gram)
        gram_matrix = _compute_gram_matrix(examples, kernel, languages)

    size = kernel.size
    penalty = ridge * np.trace(gram_matrix[size:, size:]) * kernel(landmarks)
    inverse = np.linalg.pinv(
        gram_matrix[:size, :size] + penalty, rtol=1e-12, hermitian=True
    )
    return LanguageModel(languages, kernel, inverse @ gram_matrix[:size, size:])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, predicted from the full ``text`` only.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
    sorts first. Rows are processed independently, so null ids, duplicate rows and empty DataFrames
    pass through.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] = (),
    min_score: float = 0.2,
) -> DataFrame:
    """Return, unchanged, the rows in one of ``languages`` (default: all the model's languages).

    The default ``min_score`` rejects texts unlike any known language but keeps short, ambiguous
    ones. A threshold of 0.5 requires the top language to outscore all others combined. If the model
    has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    temp_col = unused_column_name(docs)
    language = F.col(temp_col)["lang_pred"]
    score = F.col(temp_col)["score"]
    is_accepted = language.isin(*(languages or model.languages)) & (score >= min_score)
    return (
        docs.withColumn(temp_col, _predict_language(model))
        .where(is_accepted)
        .drop(temp_col)
    )


def _predict_language(model: LanguageModel) -> Column:
    def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
        return model.predict([text.decode(errors="replace") for text in texts])

    return apply_batch_udf(predict_batch, "lang_pred string, score double", utf8())


def _has_letter() -> Column:
    """Return a predicate for whether ``text`` contains a letter.

    ``rlike`` decodes its entire input, so a short prefix is checked before the full text.
    """
    prefix = F.substring(utf8(), 1, OPENING_BYTES).cast("string")
    return prefix.rlike(r"\p{L}") | F.col("text").rlike(r"\p{L}")


def _presence(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Build an indicator matrix from row and column indices, ignoring out-of-range columns."""
    in_bounds = (columns >= 0) & (columns < width)
    matrix = np.zeros((height, width), dtype=np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _sample_landmarks(examples: DataFrame, landmarks_per_language: int) -> list[str]:
    """Sample a passage at a random offset from each of the first few examples per language."""
    text = F.make_valid_utf8("text")
    start = (
        F.pmod("draw", F.greatest(F.length(text) - LANDMARK_CHARS + 1, F.lit(1))) + 1
    )
    passages_df = examples.where(F.col("place") <= landmarks_per_language).select(
        F.substring(text, start.cast("int"), LANDMARK_CHARS)
    )
    return sorted(passage for (passage,) in passages_df.collect())


def _compute_gram_matrix(
    examples: DataFrame, kernel: LandmarkKernel, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute ``M.T @ M``, where each row of M is an example's kernel values and one-hot label."""
    size = kernel.size + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for labels, texts in iter_python_slices(batch.columns):
                targets = np.eye(len(languages))[list(map(languages.index, labels))]
                rows = np.hstack([kernel(texts), targets])
                total += rows.T @ rows
        yield pa.record_batch({"total": [total.tobytes()]})

    repartitioned_df = examples.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).repartition(FIT_TASKS)
    partial_sums = repartitioned_df.mapInArrow(
        aggregate_partition, "total binary"
    ).collect()
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(size, size)
