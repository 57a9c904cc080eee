"""Tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from fairstream.operators.assignment import assign_nearest
from fairstream.plans import audits, frequencies, point_data, words
from tests.support import get_physical_plan, create_points_df


@pytest.mark.parametrize(
    "query",
    [
        audits.assign_nearest_center,
        frequencies.count_min_estimate,
        words.top_words_per_file,
        words.term_counts_per_doc,
    ],
)
def test_large_table_is_not_shuffled(spark, odd_dir, query):
    assert not re.search(r"\bExchange\b", get_physical_plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    "query",
    [
        audits.cluster_composition,
        audits.cluster_group_stats,
        audits.fairness_by_site,
        point_data.validate_point_files,
        words.word_count,
        words.word_count_partitioned,
    ],
)
def test_one_scan_and_one_shuffle_of_partial_aggregates(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan)


def test_heavy_hitters_scans_once_and_reuses_exchange(spark, odd_dir):
    plan = get_physical_plan(frequencies.heavy_hitters(spark, odd_dir))
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1


def test_extract_group_vectors_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir
):
    plan = get_physical_plan(point_data.extract_group_vectors(spark, odd_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(grp,B\)", plan)
    assert (
        "ReadSchema: struct<point_id:bigint,features:array<double>,grp:string>" in plan
    )


def test_worst_served_points_applies_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(audits.worst_served_points(spark, odd_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_assign_nearest_uses_no_udf_for_small_k_and_one_udf_for_large_k(spark):
    points_df = create_points_df(spark, [[0, 0]]).repartition(1)
    assert "Python" not in get_physical_plan(
        assign_nearest(points_df, [[i, i] for i in range(4)])
    )
    assert (
        get_physical_plan(assign_nearest(points_df, [[i, i] for i in range(99)])).count(
            "locate("
        )
        == 1
    )
