"""Tests for sketches against a small hand-computed example and their general invariants."""

from dataclasses import replace

import numpy as np
import pytest

from fairstream.functions.hashing import LARGE_PRIME, Coefficients, SketchSpec
from fairstream.jobs.sketches import merge_saved_sketches
from fairstream.operators import sketches
from fairstream.operators.estimation import estimate
from fairstream.operators.frequencies import count_items
from fairstream.operators.sketch_accuracy import run_experiments
from fairstream.operators.sketches import build_sketches, densify_sketches
from fairstream.plans import frequencies, frequencies_sql
from fairstream.sources.sketch_tables import Experiment, load_sketches, save_sketches
from tests.support import assert_matches_sql, assert_rows_equal, frame

SPEC = SketchSpec(
    prime=8191,
    width=4,
    rows=(
        Coefficients(1543, 17, 2749, 101, 4099, 7),
        Coefficients(6007, 911, 3571, 2024, 1237, 555),
    ),
)
ITEMS = [1, 1, 2, 3, 1, 2, 2, 4, 3, 5, 1, 8192]

# Item, true frequency, Count-Min estimate and Count Sketch estimate. 8192 always collides with 1.
EXPECTED_ESTIMATES = [
    (1, 4, 6, 3),
    (2, 3, 3, 1),
    (3, 2, 2, 2),
    (4, 1, 1, -2),
    (5, 1, 1, 2),
    (8192, 1, 6, 3),
]


def create_feed_df(spark, items, feed="f"):
    return frame(spark, [(feed, item) for item in items], "feed string, item bigint")


@pytest.mark.parametrize("dense_cells", [1000, 0])
def test_counters_match_hand_computed_values(spark, monkeypatch, dense_cells):
    monkeypatch.setattr(sketches, "MAX_DENSE_CELLS", dense_cells)
    dense_df = densify_sketches(
        build_sketches(create_feed_df(spark, ITEMS), SPEC), SPEC
    )
    rows = dense_df.orderBy("row_no", "cell_no").collect()
    assert [row.cm_counter for row in rows] == [6, 1, 2, 3, 0, 1, 11, 0]
    assert [row.cs_counter for row in rows] == [0, -2, 4, 4, 0, 0, 2, 2]


def test_estimates_match_hand_computed_values(spark, either_join):
    counts_df = count_items(create_feed_df(spark, ITEMS), "feed")
    sketch_df = build_sketches(counts_df, SPEC)
    assert_rows_equal(
        estimate(counts_df, sketch_df, SPEC).drop("feed"), EXPECTED_ESTIMATES
    )


def test_estimate_preserves_duplicates_null_items_and_unknown_feeds(spark, either_join):
    queries_df = create_feed_df(spark, [2, 2, None]).union(
        create_feed_df(spark, [2, None], "unknown")
    )
    estimates_df = estimate(
        queries_df, build_sketches(create_feed_df(spark, ITEMS), SPEC), SPEC
    )
    null_item_rows = [(feed, None, None, None) for feed in ("f", "unknown")]
    assert_rows_equal(
        estimates_df,
        [("f", 2, 3, 1), ("f", 2, 3, 1), ("unknown", 2, 0, 0), *null_item_rows],
    )


def test_estimate_uses_null_safe_join_on_feed(spark, either_join):
    sketch_df = build_sketches(create_feed_df(spark, [2, 2], None), SPEC)
    queries_df = create_feed_df(spark, [2], None).union(create_feed_df(spark, [2], ""))
    assert_rows_equal(
        estimate(queries_df, sketch_df, SPEC), [(None, 2, 2, 2), ("", 2, 0, 0)]
    )


def test_estimation_errors_match_hand_computed_values(spark, either_join):
    counts_df = count_items(create_feed_df(spark, ITEMS), "feed")
    errors_df = run_experiments(
        counts_df, {"two": Experiment(SPEC, 2), "ties": Experiment(SPEC, 4)}
    )
    assert_rows_equal(
        errors_df, [("two", "f", 2, 1 / 4, 11 / 24), ("ties", "f", 6, 11 / 12, 83 / 72)]
    )


def test_count_min_never_underestimates_and_each_row_sums_to_total_count(spark):
    items = (np.random.default_rng(0).zipf(1.3, 5000) - 50).tolist()
    spec = SketchSpec.draw(3, 33, seed=0, prime=LARGE_PRIME)
    counts_df = count_items(create_feed_df(spark, items), "feed")
    sketch_df = build_sketches(counts_df, spec)
    assert estimate(counts_df, sketch_df, spec).where("cm_estimate < freq").isEmpty()
    row_sums_df = densify_sketches(sketch_df, spec).groupBy("row_no").sum("cm_counter")
    assert_rows_equal(row_sums_df, [(row_no, 5000) for row_no in range(3)])


def test_merge_saved_sketches_matches_sketch_of_union(spark, tmp_path):
    sketch_dirs = [
        save_sketches(
            build_sketches(create_feed_df(spark, items, feed), SPEC),
            SPEC,
            f"{tmp_path}/{feed}",
        )
        for feed, items in {"early": ITEMS[:5], "late": ITEMS[5:]}.items()
    ]
    merge_saved_sketches(spark, sketch_dirs, f"{tmp_path}/merged")
    merged_df, spec = load_sketches(spark, [f"{tmp_path}/merged"])
    assert spec == SPEC
    assert_rows_equal(
        merged_df, build_sketches(create_feed_df(spark, ITEMS), SPEC, by=[]).collect()
    )


@pytest.mark.parametrize(
    "change",
    [{"width": 8}, {"rows": SPEC.rows[:1]}, {"rows": SPEC.rows[::-1]}, {"prime": 8209}],
)
def test_merge_rejects_mismatched_specs(spark, tmp_path, change):
    sketch_dirs = [
        save_sketches(
            build_sketches(create_feed_df(spark, ITEMS), spec),
            spec,
            f"{tmp_path}/{index}",
        )
        for index, spec in enumerate([SPEC, replace(SPEC, **change)])
    ]
    with pytest.raises(ValueError, match="same shape and coefficients"):
        merge_saved_sketches(spark, sketch_dirs, f"{tmp_path}/merged")


@pytest.mark.parametrize(
    "change", [{"width": 0}, {"rows": ()}, {"prime": 7}, {"prime": 2**61 - 1}]
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        replace(SPEC, **change)


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
@pytest.mark.parametrize("name", ["count_min_range_estimate", "sketch_top_k_recall"])
def test_queries_match_sql_with_broadcast_disabled(spark, odd_dir, either_join, name):
    result_df = getattr(frequencies, name)(spark, odd_dir)
    assert_matches_sql(result_df, getattr(frequencies_sql, name.upper()), odd_dir)
