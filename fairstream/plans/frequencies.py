"""Queries over the recorded item streams: heavy hitters, sketch lookups and sketch accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.hashing import COUNT_MIN, COUNT_SKETCH, SMALL_PRIME
from fairstream.jobs.sketches import merge_saved_sketches
from fairstream.operators import sketch_accuracy, sketch_algebra
from fairstream.operators.estimation import ESTIMATE_COLUMNS, estimate
from fairstream.operators.frequencies import (
    count_items,
    find_heavy_hitters_by_feed,
    occurrences,
)
from fairstream.operators.range_estimation import estimate_in_range
from fairstream.operators.ranking import global_top_k
from fairstream.operators.sketches import build_sketches, densify_sketches
from fairstream.plans.inputs import materialize_feed_counts, read_recorded_items
from fairstream.sources.filesystem import new_scratch_path
from fairstream.sources.sketch_tables import (
    load_sketches,
    read_experiments,
    read_hash_sets,
    read_spec,
    save_sketches,
)
from fairstream.sources.tables import read_table

# Default sketch depth (number of rows) and number of heavy hitters per feed.
DEPTH = 5
TOP_K = 10


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 100 items across all feeds, including ties.

    ``place`` is the rank: 1 plus the number of items with a larger ``freq``.
    """
    return global_top_k(count_items(read_recorded_items(spark, data_dir)), "freq", 100)


def heavy_hitter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's heavy hitters with their exact frequencies and Count-Min estimates.

    Heavy hitters are the top ten items, including ties; ``list_no`` numbers them in item order.
    """
    counts = materialize_feed_counts(spark, data_dir)
    spec = read_spec(spark, data_dir, "main", DEPTH, 64)
    cells = build_sketches(counts, spec, kinds=[COUNT_MIN])
    return sketch_accuracy.list_heavy_hitters(
        find_heavy_hitters_by_feed(counts, TOP_K), cells, spec
    )


def heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items whose frequency changed most between the two halves of the time range.

    Returns each feed's top ten by absolute ``freq_change``, including ties. ``change_estimate`` is
    computed from the difference of the two halves' Count Sketches.
    """
    lines = read_table(spark, data_dir, "stream_lines")
    # Halving an odd number of microseconds rounds up, so the result never exceeds the true midpoint.
    min_time = F.min("batch_time")
    max_time = F.max("batch_time")
    midpoint = lines.agg(max_time - (max_time - min_time) / 2).scalar()
    items = occurrences(lines).withColumn("after", F.col("batch_time") > midpoint)
    spec = read_spec(spark, data_dir, "main", DEPTH, 1024)
    return sketch_algebra.find_largest_changes(items, F.col("after"), spec, TOP_K)


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Count-Min error floor on heavy hitters due to collisions modulo the small prime.

    Items with the same ``residue`` collide in every row, at any depth and width. ``error_floor`` is
    the total frequency of the other colliding items divided by the heavy hitter's frequency.
    """
    return sketch_accuracy.compute_collision_error_floor(
        materialize_feed_counts(spark, data_dir), SMALL_PRIME, TOP_K
    )


def count_min_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency for each ``item_lookups`` row from its feed's Count-Min sketch.

    The ``estimate`` covers all batches and is never below the true frequency. It is null for a null
    item and 0 for an unknown feed.
    """
    return _estimate_lookups(spark, data_dir, COUNT_MIN, DEPTH)


def count_sketch_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency for each ``item_lookups`` row from its feed's depth-4 Count Sketch.

    The ``estimate`` covers all batches, has two-sided error and may be negative. It is null for a
    null item and 0 for an unknown feed.
    """
    return _estimate_lookups(spark, data_dir, COUNT_SKETCH, 4)


def count_min_range_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Count-Min sketch per feed and batch, and use them for time-range lookups.

    One ``estimate`` per ``lookup_id``, covering the batches from ``from_time`` (inclusive) to
    ``to_time`` (exclusive).
    """
    spec = read_spec(spark, data_dir, "main", DEPTH, 1024)
    items = read_recorded_items(spark, data_dir)
    sketch_dir = new_scratch_path(spark, "batch-sketches")
    save_sketches(
        build_sketches(items, spec, ["feed", "batch_time"], [COUNT_MIN]),
        spec,
        sketch_dir,
    )
    lookups = read_table(spark, data_dir, "item_lookups")
    return estimate_in_range(lookups, *load_sketches(spark, [sketch_dir]))


def sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each feed's Count-Min sketch and Count Sketch, then merge them across feeds.

    One row per ``row_no`` and ``cell_no`` with both counters. The result is equivalent to sketching
    the union of all feeds, without rescanning them.
    """
    spec = read_spec(spark, data_dir, "main", DEPTH, 1024)
    sketch_dir = new_scratch_path(spark, "sketches")
    save_sketches(
        build_sketches(read_recorded_items(spark, data_dir), spec),
        spec,
        f"{sketch_dir}/feeds",
    )
    return densify_sketches(
        *merge_saved_sketches(spark, [f"{sketch_dir}/feeds"], f"{sketch_dir}/merged"),
        by=[],
    )


def sketch_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and sketch-estimated cardinality of joining any two feeds on ``item``.

    One row per pair of feeds. A feed's self-join size is its second frequency moment, a measure of
    its skew.
    """
    spec = read_spec(spark, data_dir, "wide", DEPTH, 4096)
    return sketch_algebra.compute_join_sizes(
        materialize_feed_counts(spark, data_dir), spec
    )


def sketch_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sketches' mean relative error on heavy hitters per ``sketch_configs`` row.

    One row per ``config_name`` and ``feed``: ``n_heavy`` heavy hitters, ``cm_error`` and
    ``cs_error``.
    """
    experiments = read_experiments(spark, data_dir)
    return sketch_accuracy.run_experiments(
        materialize_feed_counts(spark, data_dir), experiments
    )


def sketch_error_across_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the error varies across the hash sets that use the small prime.

    One row per ``feed`` and ``sketch`` with the mean, minimum and maximum error on heavy hitters,
    to distinguish real differences from random variation due to the hash coefficients.
    """
    hash_sets = read_hash_sets(spark, data_dir).values()
    specs = [
        hash_set.spec(DEPTH, 256)
        for hash_set in hash_sets
        if hash_set.prime == SMALL_PRIME
    ]
    return sketch_accuracy.compute_error_stats(
        materialize_feed_counts(spark, data_dir), specs, TOP_K
    )


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sketches' error on all items by frequency band, to show where they are reliable.

    One row per ``feed`` and ``band``, the item frequency rounded down to a power of ten.
    """
    spec = read_spec(spark, data_dir, "wide", DEPTH, 4096)
    return sketch_accuracy.compute_error_by_band(
        materialize_feed_counts(spark, data_dir), spec
    )


def sketch_width_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest power-of-two width from 16 to 16384 with at most 5% error on heavy hitters.

    One row per ``feed`` and ``sketch``; ``best_width`` and its ``mean_error`` are null if no width
    meets the target.
    """
    hash_set = read_hash_sets(spark, data_dir)["wide"]
    specs = [hash_set.spec(DEPTH, 2**exponent) for exponent in range(4, 15)]
    return sketch_accuracy.find_min_width(
        materialize_feed_counts(spark, data_dir), specs, TOP_K, target=0.05
    )


def sketch_top_k_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimated top-k with the true heavy hitters, for the small and large primes.

    One row per ``feed``, ``hash_set`` and ``sketch``: the sizes of the true and the reported top
    ten and of their intersection, with precision and recall.
    """
    hash_sets = read_hash_sets(spark, data_dir)
    specs = {name: hash_sets[name].spec(DEPTH, 1024) for name in ("main", "wide")}
    return sketch_accuracy.compute_top_k_precision_recall(
        materialize_feed_counts(spark, data_dir), specs, TOP_K
    )


def _estimate_lookups(
    spark: SparkSession, data_dir: str, kind: str, depth: int
) -> DataFrame:
    spec = read_spec(spark, data_dir, "main", depth, 1024)
    cells = build_sketches(read_recorded_items(spark, data_dir), spec, kinds=[kind])
    lookups = read_table(spark, data_dir, "item_lookups").select(
        "lookup_id", "feed", "item"
    )
    estimates = estimate(lookups, cells, spec, [kind])
    return estimates.withColumnRenamed(ESTIMATE_COLUMNS[kind], "estimate")
