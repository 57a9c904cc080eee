"""Tests that each query's result matches its DuckDB reference SQL, where one exists."""

import importlib

import pytest

from fairstream.cli import get_builtin_queries
from fairstream.sources.centers import read_centers
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

QUERIES = get_builtin_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]
GENERATORS = {
    "generate_points",
    "synthetic_fair_vs_standard",
    "fairness_by_minority_share",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, name):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(QUERIES[name](spark, input_dir), SQL_STATEMENTS[name], input_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - GENERATORS))
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if SQL_STATEMENTS[name]:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    elif name == "fair_kmeans_on_summary":
        initial_centers = read_centers(spark, empty_dir, "start_8").tolist()
        assert_rows_equal(
            result_df, [(*entry, 0, 0, 0, 0.0) for entry in enumerate(initial_centers)]
        )
    elif name == "fair_kmeans_many_groups":
        initial_centers = list(
            enumerate(read_centers(spark, empty_dir, "start_8").tolist())
        )
        assert_rows_equal(
            result_df,
            [
                (step, *entry, *[0] * 7)
                for step in range(6)
                for entry in initial_centers
            ],
        )
    else:
        assert result_df.collect() == []
