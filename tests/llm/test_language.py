"""Tests for the n-gram string kernel and language classification on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from fairstream.llm import language, queries
from fairstream.llm.language import (
    LandmarkKernel,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from fairstream.sources.storage import materialize
from tests.llm.support import (
    SYLLABLES,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    load_sample_table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, frame, get_physical_plan

LABELLED_SCHEMA = "text string, lang string"


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (generate_text(rng, rng.randint(5, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    return rows + [
        (None, "xx"),
        ("12 34", "xx"),
        ("", "xx"),
        (generate_text(rng, 9), None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        frame(spark, make_labelled_rows(), LABELLED_SCHEMA), examples_per_language=30
    )


def test_kernel_matches_cosine_similarity_of_ngram_sets(monkeypatch):
    monkeypatch.setattr(language, "PANEL_CELLS", 50)
    rng = random.Random(1)
    texts = [generate_text(rng, 12, lang).replace(".", "") for lang in [*SYLLABLES] * 2]

    def extract_ngrams(text: str) -> set:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        } - {" "}

    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:4]]
        for a in ngram_sets
    ]
    np.testing.assert_allclose(LandmarkKernel(texts[:4], 3)(texts), expected)


@pytest.mark.parametrize("columns", [1, 40])
def test_sparse_product_matches_dense_kernel_product(columns):
    rng = random.Random(5)
    landmarks = [generate_text(rng, 30, lang) for lang in [*SYLLABLES] * 3]
    kernel = LandmarkKernel(landmarks + landmarks[:1], 4)
    weights = np.random.default_rng(5).normal(size=(kernel.size, columns))
    edge_cases = [
        "",
        " \n",
        "?!",
        "a",
        "\0",
        "天气很好",
        "İß 😀",
        "ab " * 9000,
        *landmarks[:1] * 2,
    ]
    texts = edge_cases + [generate_text(rng, 60, lang) + " 天气" for lang in SYLLABLES]
    product = kernel.times(texts, weights)
    np.testing.assert_allclose(product, kernel(texts) @ weights, rtol=0, atol=1e-13)
    assert not product[texts.index("天气很好")].any()
    np.testing.assert_array_equal(
        product, [kernel.times([text], weights)[0] for text in texts]
    )


def test_predict_does_not_build_dense_ngram_matrix(model, monkeypatch):
    monkeypatch.delattr(language, "_presence")
    texts = [generate_text(random.Random(6), 20, lang) for lang in SYLLABLES]
    assert [lang for lang, _ in model.predict([*texts, ""])] == [*SYLLABLES, "und"]


def test_fit_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    rng = random.Random(2)
    rows = sorted((generate_text(rng, 20, lang), lang) for lang in [*SYLLABLES] * 4)
    fitted_model = fit_language_model(frame(spark, rows, LABELLED_SCHEMA), ridge=0.01)
    kernel_matrix = fitted_model.kernel([text for text, _ in rows])
    targets = [
        [lang == model_lang for model_lang in fitted_model.languages]
        for _, lang in rows
    ]
    exact_weights = np.linalg.solve(
        kernel_matrix + 0.01 * len(rows) * np.eye(len(rows)), targets
    )
    np.testing.assert_allclose(fitted_model.weights, exact_weights, atol=1e-8)


def test_query_is_accurate_on_held_out_documents(spark):
    rows_by_id = collect_by_id(queries.language_id(spark, data_dir("sf0.01")))
    docs = load_sample_table("documents", "sf0.01")
    held_out = [doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0]
    assert len(rows_by_id) == len(docs)
    assert {i for i, row in rows_by_id.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())


def test_fit_is_invariant_to_duplicates_and_row_order(spark, model):
    rows = make_labelled_rows()
    shuffled_df = frame(
        spark, rows[::-1] + rows[:1] * 500, LABELLED_SCHEMA
    ).repartition(5)
    refitted_model = fit_language_model(
        with_conflicting_columns(shuffled_df), examples_per_language=30
    )
    assert refitted_model.languages == model.languages == ("de", "en", "ru")
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-6)


def test_identify_languages_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    mostly_russian = generate_text(rng, 2, "de") * 3000 + generate_text(
        rng, 100_000, "ru"
    )
    texts = [
        None,
        "",
        "12 + 3 …",
        generate_text(rng, 9, "de").upper(),
        mostly_russian,
        "天气很好",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts)
    ).withColumnRenamed("key", "Score")
    actual = [
        row
        for _, row in sorted(collect_by_id(identify_languages(docs_df, model)).items())
    ]
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "de", "ru", "de"]
    assert [row.score > 0 for row in actual] == [False, False, False, True, True, False]


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    en_text = generate_text(random.Random(4), 9)
    ru_text = generate_text(random.Random(4), 9, "ru")
    rows = [
        (1, en_text),
        (1, en_text),
        (None, ru_text),
        (2, None),
        (3, "?!"),
        (4, "天气很好"),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, TEXTS_SCHEMA))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[:3])
    assert_conflicting_columns_preserved(filtered_df.collect())
    assert_rows_equal(
        filter_by_language(docs_df, model, ["ru"]).select("text"), [(ru_text,)]
    )


def test_letter_check_scans_prefix_then_falls_back_to_full_text(spark):
    # Synthetic texts; some are deliberately invalid UTF-8.
    digits = b"1" * (language.OPENING_BYTES - 1)
    with_letters = [
        b"a",
        digits + "é".encode(),
        digits + "𠀀".encode(),
        digits * 99 + b"z",
        b"\xffa",
    ]
    without_letters = [None, b"", digits * 99, digits + "€".encode(), b"1\xc3", b"\xa9"]
    binary_df = frame(
        spark, enumerate(with_letters + without_letters), "doc_id bigint, text binary"
    )
    docs_df = binary_df.repartition(2).selectExpr(
        "doc_id", "CAST(text AS string) AS text"
    )
    filtered_df = filter_by_language(
        materialize(docs_df, "docs"), LanguageModel()
    ).select("doc_id")
    assert_rows_equal(filtered_df, [(n,) for n in range(len(with_letters))])
    assert "RLIKE(cast(substring(" in get_physical_plan(filtered_df)


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained_model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    docs_df = create_documents_df(spark, ["words", "1"])
    assert_rows_equal(
        identify_languages(docs_df, untrained_model).drop("text"),
        [(0, "und", 0.0), (1, "und", 0.0)],
    )
    assert_rows_equal(filter_by_language(docs_df, untrained_model), [(0, "words")])
