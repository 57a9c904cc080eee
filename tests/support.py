"""Helpers for comparing results and inspecting query plans."""

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairstream.sources.storage import create_dataframe
from fairstream.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    """Return the directory of the standard tables for a scale factor such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return create_dataframe(spark, (dict(zip(columns, row)) for row in rows), schema)


def create_points_df(spark, points, labels=None) -> DataFrame:
    """Create a DataFrame of points with sequential IDs from 0. Labels default to A."""
    labels = ["A"] * len(points) if labels is None else list(labels)
    rows = zip(range(len(points)), np.asarray(points, dtype=float).tolist(), labels)
    return frame(spark, rows, "point_id bigint, features array<double>, grp string")


def write_parquet(path: Path, rows, schema: str) -> None:
    """Write tuples to a single Parquet file."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with 1e-9 float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view of each standard table in ``tables_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` on ``tables_dir``."""
    with connect_duckdb(tables_dir) as conn:
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def assert_frequent_items(rows, true_counts: Counter, min_support: float) -> None:
    """Check (value, total, estimate) rows against the exact counts.

    The rows must include every value that reaches ``min_support`` and none below half of it.
    """
    n = true_counts.total()
    assert {row[0] for row in rows} >= {
        x for x, freq in true_counts.items() if freq / n >= min_support
    }
    for value, total, estimate in rows:
        assert total == n
        assert true_counts[value] >= min_support / 2 * n
        assert abs(estimate - true_counts[value]) <= min_support / 2 * n


def get_physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(element) for element in value]
    return (0, 0) if value is None else (1, value)


def _values_equal(actual, wanted) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(actual) == len(wanted) and all(map(_values_equal, actual, wanted))
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
