"""Shared fixtures."""

from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from fairstream.operators import joins
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
    )
    # Start in a temporary directory so that workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small standard tables with nulls, duplicates, ties and malformed lines."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of standard tables that are empty except for the settings and lookup tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch) -> str:
    """Run a test once with the default broadcast lookup joins and once with forced shuffle joins."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    return request.param
