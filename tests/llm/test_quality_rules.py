"""Tests for text statistics and minimum covariance determinant (MCD) outlier detection."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairstream.llm import quality_rules, queries
from fairstream.llm.mcd import chi_square_quantile, mcd_inliers, mcd_subset
from fairstream.llm.quality_rules import evaluate_quality, text_counts
from tests.llm.support import (
    collect_by_id,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, frame

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(re.search(WORD_PATTERN, line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    )


def get_keep_flags(spark, rows) -> list[bool]:
    docs_df = frame(
        spark, [(i, *row) for i, row in enumerate(rows)], DOCS_SCHEMA
    ).repartition(3)
    return [
        row.kept for _, row in sorted(collect_by_id(evaluate_quality(docs_df)).items())
    ]


@given(st.text("ab#é😀 \n\r\x0b\x1c\xa0", max_size=40))
def test_text_counts_match_reference(text):
    assert text_counts(text.encode())[:5] == reference_counts(text)


def test_query_matches_reference_counts_and_quality_labels(spark):
    rows_by_id = collect_by_id(queries.quality_rules(spark, data_dir("sf0.01")))
    for doc in load_sample_table("documents", "sf0.01"):
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert row[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)
    rated_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in load_sample_table("labels", "sf0.01")
    ]
    for quality in (0, 1):
        keep_flags = [
            row.kept
            for row, rating in rated_rows
            if rating == quality and not row.base_failed
        ]
        assert np.mean(keep_flags) == pytest.approx(quality, abs=0.02)


def test_mcd_subset_has_minimum_covariance_determinant():
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(9, 2)) @ [[1, 1], [0, 0.2]], rng.normal(3, 4, size=(4, 2))]
    )
    floor = np.full(2, 1e-6)
    best_indices = min(
        combinations(range(13), 9),
        key=lambda indices: np.linalg.det(np.cov(points[indices,].T)),
    )
    np.testing.assert_array_equal(
        mcd_subset(points, 0.69, floor), points[best_indices,]
    )


def test_mcd_estimate_is_robust_to_25_percent_outliers():
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 1]])
    clean_points = rng.multivariate_normal(np.zeros(3), covariance, 6000)
    correlation_outliers = rng.normal([2, -2, 0], 0.5, size=(2000, 3))
    inliers = mcd_inliers(
        np.vstack([clean_points, correlation_outliers]), 0.7, np.full(3, 1e-6)
    )
    np.testing.assert_allclose(inliers.mean(axis=0), 0, atol=0.05)
    np.testing.assert_allclose(np.cov(inliers.T), covariance, atol=0.07)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.346, rel=0.01)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.32, rel=0.02)


def test_outliers_are_detected_per_source(spark, monkeypatch, either_join):
    monkeypatch.setattr(quality_rules, "BLOCK_ROWS", 60)
    rng = random.Random(2)

    def generate_table_text() -> str:
        return generate_text(rng, 80).replace(" ", " | ")

    stories = [(generate_text(rng, 80), "en", "stories") for _ in range(300)]
    tables = [(generate_table_text(), "en", None) for _ in range(60)]
    duplicate_outliers = [(generate_table_text(), "en", "stories")] * 400
    unique_outliers = [
        (generate_text(rng, 80), "en", None),
        (generate_table_text(), "en", "small"),
        (generate_table_text(), None, "small"),
    ]
    small_group_inliers = [
        (generate_text(rng, 80), "en", "small"),
        (generate_text(rng, 80), None, None),
    ]
    accepted = stories + tables + small_group_inliers
    rejected = duplicate_outliers + unique_outliers
    assert get_keep_flags(spark, accepted + rejected) == [True] * len(accepted) + [
        False
    ] * len(rejected)


def test_rejects_only_high_digit_or_repeated_line_ratios(spark):
    rng = random.Random(4)

    # These helpers generate deliberately corrupted synthetic prose.
    def generate_with_digits(percent: int) -> str:
        chars = list(generate_text(rng, 400))
        letter_indices = [index for index, char in enumerate(chars) if char.islower()]
        for index in rng.sample(
            letter_indices, (len(chars) - chars.count(" ")) * percent // 100
        ):
            chars[index] = str(rng.randrange(10))
        return "".join(chars)

    def generate_with_repeated_lines(percent: int) -> str:
        repeats = percent // 10
        return "\n".join(
            [generate_text(rng, 200) for _ in range(9 - repeats)]
            + ["More"] * (repeats + 1)
        )

    accepted = [generate_text(rng, 400) for _ in range(100)] + [
        generate_with_digits(12),
        generate_with_repeated_lines(30),
    ]
    rejected = [generate_with_digits(22), generate_with_repeated_lines(70)]
    rows = [(text, "en", "stories") for text in accepted + rejected]
    assert get_keep_flags(spark, rows) == [True] * len(accepted) + [False] * len(
        rejected
    )


def test_falls_back_to_fixed_rules_when_corpus_is_too_small_for_mcd(spark):
    fifty_words = " ".join(map(str, range(50)))
    long_text = generate_text(random.Random(3), 200_000)
    half_repeated = "a " * 25 + " ".join(map(str, range(25)))
    texts = [
        None,
        "",
        fifty_words[2:],
        fifty_words,
        fifty_words,
        half_repeated,
        "a " + half_repeated,
        long_text,
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text, None, None) for text in texts], DOCS_SCHEMA)
    )
    word_counts = [0, 0, 49, 50, 50, 50, 51, 200_000]
    expected = [
        (n, n not in (50, 200_000), None, n in (50, 200_000)) for n in word_counts
    ]
    assert_rows_equal(
        evaluate_quality(docs_df).select("n_words", "base_failed", "distance", "kept"),
        expected,
    )
