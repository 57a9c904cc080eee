"""Tests for the ordinal model's likelihood gradients and its accuracy on held-out ratings."""

import random

import numpy as np
import pytest

from fairstream.llm import queries
from fairstream.llm.adam import sigmoid
from fairstream.llm.quality_classifier import (
    fit_grade_model,
    grade_documents,
    compute_nll_gradients,
)
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    load_sample_table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, frame

RATINGS_SCHEMA = "doc_id bigint, grade int"
QUALITY_KEYWORDS = ["lucid", "sourced", "thorough", "balanced"]
GRADES = [1, 2, 3, 4, 9]


def generate_rated_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, grade) pairs where texts with more ``QUALITY_KEYWORDS`` get higher grades."""
    rng = random.Random(seed)
    keyword_samples = (
        rng.sample(QUALITY_KEYWORDS, rng.randrange(5)) for _ in range(count)
    )
    return [
        (" ".join([generate_text(rng, 30), *keywords]), GRADES[len(keywords)])
        for keywords in keyword_samples
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*generate_rated_texts(0, 600))
    ratings = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 3),
        (600, 7),
        (9999, 8),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, [*texts, None]))
    return fit_grade_model(
        docs_df, with_conflicting_columns(frame(spark, ratings, RATINGS_SCHEMA))
    )


def test_nll_gradients_match_finite_differences():
    ranks = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1, 2, 0.5, 4, -1, 0.2, 1.5])

    def compute_loss(values: np.ndarray) -> float:
        cumulative_probs = sigmoid(values[5:] - values[:5, None])
        return -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[range(5), ranks]
        ).sum()

    numeric_grads = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    analytic_grads = np.concatenate(
        compute_nll_gradients(params[:5], params[5:], ranks)
    )
    np.testing.assert_allclose(analytic_grads, numeric_grads, atol=1e-6)


def test_predicts_all_five_grades_on_unseen_texts(spark, model):
    assert model.grades.tolist() == GRADES
    assert (np.diff(model.thresholds) > 0).all()
    texts, grades = zip(*generate_rated_texts(1, 200))
    rows_by_id = collect_by_id(
        grade_documents(create_documents_df(spark, texts), model, min_grade=3)
    )
    assert (
        np.mean(
            [
                abs(rows_by_id[i].expected_grade - grade)
                for i, grade in enumerate(grades)
            ]
        )
        < 0.3
    )
    assert [rows_by_id[i].kept for i in range(200)] == [grade >= 3 for grade in grades]


def test_query_rejects_toxic_and_low_quality_held_out_documents(spark):
    rows_by_id = collect_by_id(queries.quality_classifier(spark, data_dir("sf0.1")))
    held_out = [
        label
        for label in load_sample_table("labels", "sf0.1")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for toxic, quality, grade in [(1, 1, 0), (0, 0, 1), (0, 1, 2)]:
        rows = [
            rows_by_id[x["doc_id"]]
            for x in held_out
            if (x["toxic"], x["quality"]) == (toxic, quality)
        ]
        assert np.mean([row.kept == (grade == 2) for row in rows]) >= 0.95
        assert np.mean([row.expected_grade for row in rows]) == pytest.approx(
            grade, abs=0.25
        )


def test_learns_to_reject_repetitive_text_from_few_examples(spark):
    rng = random.Random(2)

    def generate_repetitive_text() -> str:
        return " ".join(
            word for word in generate_text(rng, 10).split() for _ in range(9)
        )

    rated_texts = [(generate_text(rng, 90), 2) for _ in range(200)] + [
        (generate_repetitive_text(), 1) for _ in range(6)
    ]
    rated_texts += [(f"{generate_text(rng, 90)} rude", 0) for _ in range(50)]
    texts, grades = zip(*rated_texts)
    fitted_model = fit_grade_model(
        create_documents_df(spark, texts),
        frame(spark, enumerate(grades), RATINGS_SCHEMA),
    )
    unseen_texts = [generate_repetitive_text() for _ in range(20)] + [
        generate_text(rng, 90) for _ in range(20)
    ]
    rows_by_id = collect_by_id(
        grade_documents(
            create_documents_df(spark, unseen_texts), fitted_model, min_grade=2
        )
    )
    assert [rows_by_id[i].kept for i in range(40)] == [False] * 20 + [True] * 20


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = " ".join(["filler"] * 300_000 + QUALITY_KEYWORDS)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, long_text),
        (None, long_text),
        (4, "?"),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, TEXTS_SCHEMA))
    actual = grade_documents(docs_df, model, min_grade=4).collect()
    assert [row.kept for row in actual] == [False, False, False, True, True, False]
    assert [row.tail_probability is None for row in actual] == [True] * 3 + [False] * 3
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, False)),
        ([(0, 3)], (3.0, 1.0, True)),
        ([(0, 1), (0, 3)], (2.0, 0.5, True)),
    ],
)
def test_handles_empty_single_grade_and_conflicting_ratings(spark, ratings, expected):
    docs_df = create_documents_df(spark, ["some words"])
    fitted_model = fit_grade_model(docs_df, frame(spark, ratings, RATINGS_SCHEMA))
    assert_rows_equal(
        grade_documents(docs_df, fitted_model, 3), [(0, "some words", *expected)]
    )
