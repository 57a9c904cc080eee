"""Tests for word counts on a small corpus and for approximate queries against exact counts."""

from collections import Counter

import numpy as np
import pytest

from fairstream.operators import approximate
from fairstream.operators.words import (
    corpus_stats,
    count_terms,
    count_words,
    vocabulary,
)
from fairstream.plans import words
from fairstream.sources.tables import read_table
from tests.support import (
    assert_frequent_items,
    assert_rows_equal,
    data_dir,
    frame,
    collect_sorted_rows,
)


@pytest.fixture
def corpus(spark):
    return frame(
        spark, enumerate(["to be  to", "To be,", "", None]), "line_id int, line string"
    )


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def count_words_by_file(spark, folder) -> dict[str, Counter]:
    counts_by_file = {}
    for row in (
        read_table(spark, folder, "text_lines").where("line IS NOT NULL").collect()
    ):
        counts_by_file.setdefault(row.file_name, Counter()).update(row.line.split(" "))
    return counts_by_file


def test_preserves_case_punctuation_and_empty_tokens(corpus):
    assert_rows_equal(
        count_words(corpus), [("to", 2), ("be", 1), ("To", 1), ("be,", 1), ("", 2)]
    )
    assert_rows_equal(corpus_stats(corpus), [(3, 7, 5, 1.8)])
    assert_rows_equal(vocabulary(corpus).where("freq = 2"), [("to", 2, 1), ("", 2, 2)])


def test_counts_all_tokens_in_long_document(spark):
    tokens = [f"w{i % 30_011}" for i in range(100_000)]
    document_df = frame(spark, [(" ".join(tokens),)], "line string")
    assert dict(count_terms(document_df).collect()) == Counter(tokens)


def test_vocabulary_estimates_are_within_five_percent(spark, folder):
    counts_by_file = count_words_by_file(spark, folder)
    rows = words.approx_vocabulary_size(spark, folder).collect()
    assert {row.file_name: row.n_words for row in rows} == {
        f: c.total() for f, c in counts_by_file.items()
    }
    for row in rows:
        assert row.vocabulary_estimate == pytest.approx(
            len(counts_by_file[row.file_name]), rel=0.05
        )
        assert row.corpus_estimate == pytest.approx(
            len(set().union(*counts_by_file.values())), rel=0.05
        )


def test_distinct_estimates_ignore_order_and_duplicates(spark):
    values_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "int(log10(id + 1)) AS size", "id"
    )

    def collect_estimates(df):
        summaries_df = approximate.summarize_distinct(df, ["size"], "id")
        return collect_sorted_rows(
            approximate.estimate_distinct_counts(summaries_df, "each", "all").drop("n")
        )

    assert collect_estimates(values_df) == collect_estimates(
        values_df.sortWithinPartitions("id", ascending=False)
    )
    assert collect_estimates(values_df) == collect_estimates(
        values_df.union(values_df).repartition(5)
    )


def test_frequent_words_are_within_error_bounds(spark, folder):
    exact_counts = sum(count_words_by_file(spark, folder).values(), Counter())
    assert_frequent_items(
        words.approx_frequent_words(spark, folder).collect(), exact_counts, 0.001
    )


def test_reports_value_exactly_at_support_threshold_among_many_rare_values(spark):
    values = [-1] * 500 + [-2] * 249 + np.arange(49_251).tolist()
    values_df = frame(spark, [(value,) for value in values], "value bigint")
    summary_df = approximate.summarize_frequencies(values_df, [], "value", 0.01)
    frequent_rows = approximate.find_frequent_values(
        summary_df, [], "value", 0.01
    ).collect()
    assert_frequent_items(frequent_rows, Counter(values), 0.01)
