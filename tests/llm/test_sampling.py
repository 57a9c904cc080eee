"""Tests that bounded sampling selects the rows with the smallest hashes."""

import pytest

from fairstream.llm.sampling import bounded_sample
from tests.support import assert_rows_equal


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a tiny group and a large group that is one-third duplicates."""
    return spark.range(30_000).selectExpr(
        "if(id < 5, 'tiny', 'large') AS kind", "least(id, 20000) n"
    )


def test_prefilter_keeps_rows_with_smallest_hashes(rows):
    all_ranked_df = bounded_sample(rows, 10**6, by="kind", max_groups=2)
    sample_df = bounded_sample(rows.repartition(3), 100, by="kind", max_groups=2)
    assert_rows_equal(sample_df, all_ranked_df.where("place <= 100").collect())
    assert_rows_equal(sample_df.groupBy("kind").count(), [("tiny", 5), ("large", 100)])


def test_rejects_too_many_groups(rows):
    with pytest.raises(ValueError, match="at most 1 values of kind"):
        bounded_sample(rows, 100, by="kind")
