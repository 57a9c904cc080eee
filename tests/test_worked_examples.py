"""Tests for reports on small inputs with hand-calculated expected values."""

from dataclasses import replace
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from fairstream.functions.hashing import (
    COUNT_MIN,
    COUNT_SKETCH,
    Coefficients,
    SketchSpec,
)
from fairstream.operators import audit, sketch_accuracy, sketch_algebra
from fairstream.operators.assignment import assign_nearest
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.comparison import compute_holdout_costs
from fairstream.operators.range_estimation import estimate_in_range
from fairstream.operators.sketches import build_sketches
from tests.support import assert_rows_equal, frame, create_points_df

# Single-row sketch in which an item hashes to cell item % width and odd items have sign -1.
NARROW_SPEC = SketchSpec(8191, 2, (Coefficients(1, 0, 1, 0, 1, 0),))
WIDE_SPEC = replace(NARROW_SPEC, width=4)

# Items 1 and 3 collide under NARROW_SPEC, so both sketches estimate 9 for each. WIDE_SPEC is exact.
COUNTS = [("f", 1, 8), ("f", 2, 10), ("f", 3, 1)]

# Two clusters centered at 0 and 10 on the first axis, plus a third, empty cluster.
POINTS = [[-1, 0], [1, 0], [3, 4], [9, 2]]
LABELS = "AABA"
CENTERS = np.array([[0.0, 0.0], [10.0, 0.0], [50.0, 50.0]])


def create_counts_df(spark, rows=COUNTS):
    return frame(spark, rows, "feed string, item bigint, freq bigint")


def make_rows_for_both_sketches(*values) -> list[tuple]:
    return [("f", sketch_type, *values) for sketch_type in (COUNT_MIN, COUNT_SKETCH)]


def test_largest_changes(spark):
    items_by_period = {False: [1, 1, 1, 2, 3], True: [2, 2, 3, 3, 3]}
    rows = [
        ("f", item, is_after)
        for is_after, items in items_by_period.items()
        for item in items
    ]
    items_df = frame(spark, rows, "feed string, item bigint, after boolean")
    changes_df = sketch_algebra.find_largest_changes(
        items_df, F.col("after"), NARROW_SPEC, k=2
    )
    assert_rows_equal(changes_df, [("f", 1, 3, 0, -3, -1.0), ("f", 3, 1, 3, 2, -1.0)])


def test_collision_error_floor(spark):
    error_floors_df = sketch_accuracy.compute_collision_error_floor(
        create_counts_df(spark, [*COUNTS, ("f", -1, 3)]), 2, k=2
    )
    assert_rows_equal(
        error_floors_df, [("f", 1, 8, 1, 2, 4, 0.5), ("f", 2, 10, 0, 0, 0, 0.0)]
    )


def test_range_estimates(spark, either_join):
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    rows = [
        (None, day1, 1, 5),
        (None, day2, 3, 2),
        (None, day2, 2, 9),
        (None, day3, 1, 10),
    ]
    counts_df = frame(
        spark, rows, "feed string, batch_time timestamp_ntz, item bigint, freq bigint"
    )
    cells_df = build_sketches(counts_df, NARROW_SPEC, ["feed", "batch_time"])
    ranges = [(None, None), (day2, None), (day1, day3), (None, day1), (day3, day1)]
    lookups_df = frame(
        spark,
        [(lookup_id, None, 1, *bounds) for lookup_id, bounds in enumerate(ranges)],
        "lookup_id long, feed string, item long, from_time timestamp_ntz, to_time timestamp_ntz",
    )
    assert_rows_equal(
        estimate_in_range(lookups_df, cells_df, NARROW_SPEC),
        enumerate([17, 12, 7, 0, 0]),
    )


def test_join_sizes_support_values_beyond_int64(spark):
    large_freq = 3_100_000_000
    sizes_df = sketch_algebra.compute_join_sizes(
        create_counts_df(spark, [*COUNTS, ("g", 3, large_freq)]), NARROW_SPEC
    )
    expected = [
        ("f", "f", 165, 181, 181),
        ("f", "g", large_freq, 9 * large_freq, 9 * large_freq),
    ]
    assert_rows_equal(
        sizes_df, [*expected, ("g", "g", large_freq**2, large_freq**2, large_freq**2)]
    )
    assert {dtype for _, dtype in sizes_df.dtypes[2:]} == {"decimal(38,0)"}


def test_min_width(spark):
    for target_error, expected in [
        (0.0625, (2, 0.0625)),
        (0.06, (4, 0.0)),
        (-1, (None, None)),
    ]:
        min_width_df = sketch_accuracy.find_min_width(
            create_counts_df(spark), [WIDE_SPEC, NARROW_SPEC], 2, target_error
        )
        assert_rows_equal(min_width_df, make_rows_for_both_sketches(*expected))


def test_error_stats(spark):
    stats_df = sketch_accuracy.compute_error_stats(
        create_counts_df(spark), [NARROW_SPEC, WIDE_SPEC], k=2
    )
    assert_rows_equal(stats_df, make_rows_for_both_sketches(2, 1 / 32, 0.0, 1 / 16))


def test_error_by_band(spark):
    errors_df = sketch_accuracy.compute_error_by_band(
        create_counts_df(spark), NARROW_SPEC
    )
    assert_rows_equal(
        errors_df, [("f", 1, 2, 65 / 16, 65 / 16), ("f", 10, 1, 0.0, 0.0)]
    )


def test_top_k_precision_recall(spark):
    metrics_df = sketch_accuracy.compute_top_k_precision_recall(
        create_counts_df(spark), {"narrow": NARROW_SPEC}, k=2
    )
    assert_rows_equal(
        metrics_df.drop("hash_set"), make_rows_for_both_sketches(2, 3, 2, 2 / 3, 1.0)
    )


def test_mergeable_stats(spark):
    stats_df = audit.mergeable_stats(
        assign_nearest(create_points_df(spark, POINTS, LABELS), CENTERS), 2
    )
    groups = [(0, "A", 2, (0, 0), 2), (0, "B", 1, (3, 4), 25), (1, "A", 1, (9, 2), 85)]
    expected = [
        (c, grp, dim, n, sums[dim], sum_sq)
        for c, grp, n, sums, sum_sq in groups
        for dim in (0, 1)
    ]
    assert_rows_equal(stats_df, expected)


def test_group_geometry(spark):
    geometry_df = audit.group_geometry(create_points_df(spark, POINTS, LABELS), CENTERS)
    expected = [
        (0, 0, 2 / 3, 1, 0, 3, 5, 2, 0),
        (0, 1, 2 / 3, 1, 0, 4, 5, 2, 0),
        (1, 0, 1 / 3, 0, 9, 10, 5**0.5, 0, 0),
        (1, 1, 1 / 3, 0, 2, 0, 5**0.5, 0, 0),
        (2, 0, 0, 0, 50, 50, 0, 0, 0),
        (2, 1, 0, 0, 50, 50, 0, 0, 0),
    ]
    assert_rows_equal(geometry_df, expected)


def test_cluster_transitions(spark):
    center_sets = {"old": CENTERS, "new": np.array([[-1.0, 0.0], [2.0, 0.0]])}
    transitions_df = audit.count_cluster_transitions(
        create_points_df(spark, POINTS, LABELS), center_sets
    )
    assert_rows_equal(
        transitions_df, [("A", 0, 0, 1), ("A", 0, 1, 1), ("B", 0, 1, 1), ("A", 1, 1, 1)]
    )


def test_holdout_costs(spark):
    # The standard center is the mean (2); the fair center is the midpoint between the groups (3).
    train_blocks = PointBlocks.pack(create_points_df(spark, [[0], [0], [6]], "AAB"), 1)
    holdout_blocks = PointBlocks.pack(create_points_df(spark, [[1], [7]], "AB"), 1)
    expected = [
        ("standard", "train", 2, 1, 4, 16, 16),
        ("fair", "train", 2, 1, 9, 9, 9),
        ("standard", "test", 1, 1, 1, 25, 25),
        ("fair", "test", 1, 1, 4, 16, 16),
    ]
    assert_rows_equal(
        compute_holdout_costs(
            train_blocks, holdout_blocks, np.array([[-5.0]]), steps=1
        ),
        expected,
    )
