"""Tests that lookup joins and rankings return the same rows under each size-based strategy."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fairstream.operators import joins, ranking
from fairstream.operators.joins import can_broadcast, lookup_join
from fairstream.sources.storage import materialize
from tests.support import assert_rows_equal, frame, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with over a third of its rows on one hot key and mostly tied scores."""
    rows = [
        (0 if i % 3 == 0 else i % 7, i, 1 if i % 10 else i % 70) for i in range(300)
    ]
    return frame(spark, rows, "key int, id int, score int")


@pytest.mark.parametrize(
    ("key", "fits"), [(None, True), ("é" * 100, True), ("é" * 500, False)]
)
def test_key_size_counts_towards_broadcast_threshold(spark, monkeypatch, key, fits):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = frame(spark, [(key, 1)], "`feed.name` string, n int")
    assert (
        can_broadcast(lookup_df)
        == can_broadcast(materialize(lookup_df, "lookup"))
        == fits
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_join, how):
    left_df = skewed.union(skewed).union(
        frame(spark, [(None, 1, 1)], "key int, id int, score int")
    )
    lookup_df = frame(spark, zip([0, 0, 1, 99, None], "abcde"), "key int, tag string")
    joined_df = lookup_join(left_df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, left_df.join(lookup_df, "key", how).collect())
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
        either_join == "shuffle"
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("k", [1, 12, 1000])
def test_top_k_matches_window_rank(skewed, either_join, by, k):
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc("score")))
    expected_df = skewed.withColumn("place", rank).where(F.col("place") <= k)
    assert_rows_equal(ranking.top_k(skewed, by, "score", k), expected_df.collect())
    if not by:
        assert_rows_equal(
            ranking.global_top_k(skewed, "score", k), expected_df.collect()
        )


def test_top_k_requires_positive_k(skewed):
    with pytest.raises(ValueError, match="k must be at least 1"):
        ranking.top_k(skewed, [], "score", 0)


@pytest.mark.parametrize("window_rows", [1000, 0])
def test_add_row_number_matches_window_row_number(skewed, monkeypatch, window_rows):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", window_rows)
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        ranking.add_row_number(skewed, ["key"], "id", "n"), expected_df.collect()
    )
