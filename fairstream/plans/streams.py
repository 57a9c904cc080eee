"""Queries that run a streaming job over a whole table and return the job's final result.

Each call starts with empty state in a new scratch directory. To persist state across runs, create
the job from ``fairstream.streaming`` with your own directory.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fairstream.functions.hashing import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairstream.sources.centers import read_centers
from fairstream.sources.filesystem import new_scratch_path, total_bytes
from fairstream.sources.sketch_tables import read_spec
from fairstream.sources.streams import files_are_in_order, stream_table
from fairstream.sources.tables import read_table, table_path
from fairstream.streaming import (
    counts,
    fairness,
    ingest,
    sketches,
    threshold,
    top_items,
)
from fairstream.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

# Jobs with a threshold stop after processing this percentage of each feed's occurrences.
THRESHOLD_PERCENT = 60
TOP_K = 10

# Micro-batch size per core when processing a backlog. If a job requires ordered input and the files
# are out of order, it reads them in a single micro-batch and handles the ordering itself.
BATCH_BYTES_PER_CORE = 1 << 30


def read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream and return the typed item table; malformed lines are quarantined.

    One row per line that contains a 64-bit integer, including duplicates.
    """
    return _run_job(spark, data_dir, ingest.ItemIngest).items()


def stream_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact item frequencies per feed.

    One row per ``feed`` and ``item``. Items are compared numerically, so 7, +7 and 007 are equal.
    """
    return _run_job(spark, data_dir, counts.ItemCounts).counts()


def stream_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each item once per feed."""
    return _run_job(spark, data_dir, counts.DistinctItems).items()


def stream_distinct_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new items in each batch to show how fast the state for exact counting grows.

    One row per ``feed`` and ``batch_time``: ``n_distinct`` items in the batch, ``n_new`` among
    them, and the cumulative distinct count ``n_seen``.
    """
    return _run_job(spark, data_dir, counts.DistinctGrowth).growth()


def stream_redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts deduplicated by message ID, along with redelivery counts.

    One row per ``feed`` and ``item``: ``n_messages`` distinct message IDs, and ``n_repeats``
    duplicate deliveries, which raw counts include.
    """
    return _run_job(spark, data_dir, counts.MessageCounts).counts()


def stream_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of each feed's Count-Min sketch.

    One ``counter`` per ``feed``, ``row_no`` and ``cell_no``; each sketch row sums to the feed's
    total occurrence count.
    """
    job = _run_job(
        spark,
        data_dir,
        sketches.FeedSketches,
        _read_default_spec(spark, data_dir),
        [COUNT_MIN],
    )
    return job.grid().withColumnRenamed("cm_counter", "counter")


def stream_count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of each feed's signed Count Sketch.

    One ``counter``, possibly negative, per ``feed``, ``row_no`` and ``cell_no``.
    """
    job = _run_job(
        spark,
        data_dir,
        sketches.FeedSketches,
        _read_default_spec(spark, data_dir),
        [COUNT_SKETCH],
    )
    return job.grid().withColumnRenamed("cs_counter", "counter")


def stream_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct item count per feed and across all feeds, using fixed-size state.

    One row per ``feed``, with its exact occurrence count. The estimates have a standard error
    under 1%.
    """
    return _run_job(spark, data_dir, sketches.ApproxDistinct).estimates()


def stream_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that make up at least 1% of their feed, using fixed-size state.

    There are no false negatives. Each ``estimate`` exceeds the true frequency by at most 0.35% of
    the feed's occurrence count ``n``, so a few false positives are possible.
    """
    return _run_job(spark, data_dir, sketches.FrequentItems, 0.01).frequent()


def stream_running_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's exact running top ten after every batch.

    One row per ``feed``, ``batch_time`` and top ``item``, with its cumulative ``freq`` and its rank
    ``place``. Ties are included.
    """
    return _run_job(spark, data_dir, top_items.RunningTopItems, TOP_K).history()


def stream_windowed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten per ten-minute event-time window, sliding every five minutes.

    A late row updates the two windows that contain it; rows with a null ``sent_at`` are excluded.
    """
    job = _run_job(
        spark, data_dir, top_items.WindowedTopItems, TOP_K, "10 minutes", "5 minutes"
    )
    return job.lists()


def stream_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole batches of each feed up to its threshold, and report where each feed stopped.

    One row per ``feed``. The batch that reaches the ``threshold`` is processed in full, so
    ``n_processed`` may exceed it.
    """
    return _run_job(
        spark, data_dir, threshold.AdmittedItems, _compute_thresholds(spark, data_dir)
    ).progress()


def stream_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and size of each non-empty batch processed up to the threshold.

    One row per ``feed`` and ``batch_time``, with its ``n`` occurrences and the ``running_total``.
    """
    return _run_job(
        spark, data_dir, threshold.BatchLog, _compute_thresholds(spark, data_dir)
    ).batch_sizes()


def stream_distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's total count, exact distinct count and largest item, up to the threshold."""
    return _run_job(
        spark, data_dir, threshold.DistinctSummary, _compute_thresholds(spark, data_dir)
    ).summary()


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sketch each feed up to the threshold, and evaluate sketch accuracy on its top ten.

    One row per ``feed``: counts of occurrences, distinct items and heavy hitters (including ties),
    and the mean relative errors ``cm_error`` and ``cs_error``.
    """
    return _run_heavy_hitters_job(spark, data_dir).summary()


def stream_heavy_hitter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's top ten at its threshold in item order, with exact and Count-Min counts."""
    return _run_heavy_hitters_job(spark, data_dir).listing()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ``text_lines`` and return the stored occurrence and document counts per word."""
    return _run_job(spark, data_dir, counts.WordCounts, table="text_lines").words()


def stream_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point streamed from ``point_lines`` to its nearest stored centre.

    One row per well-formed line, regardless of label; malformed lines are quarantined.
    """
    centers = read_centers(spark, data_dir, "map_4")
    return _run_job(
        spark, data_dir, ingest.PointScoring, centers, table="point_lines"
    ).assignments()


def stream_fairness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both groups' daily cost under the deployed centres, including late-arriving points.

    One row per ``observed_day``. A growing gap between ``cost_a`` and ``cost_b`` indicates that the
    model needs retraining.
    """
    centers = read_centers(spark, data_dir, "layout_12")
    job = _run_job(
        spark, data_dir, fairness.FairnessMonitor, centers, table="labelled_points"
    )
    return job.results()


def stream_fair_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one fair centre update per daily load, and return the centres and objective values.

    One row per ``load_date``, ``cluster_no`` and ``dim``; ``phi_before`` and ``phi_after`` are
    measured on that day's points.
    """
    initial_centers = read_centers(spark, data_dir, "start_4")
    job = _run_job(
        spark, data_dir, fairness.FairRefresh, initial_centers, table="labelled_points"
    )
    return job.history().selectExpr(
        "load_date",
        "cluster_no",
        "posexplode(center) AS (dim, coord)",
        "phi_before",
        "phi_after",
    )


def _run_job(
    spark: SparkSession,
    data_dir: str,
    job: type[Job],
    *settings: object,
    table: str = "stream_lines",
) -> Job:
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {"maxBytesPerTrigger": max_batch_bytes}
    if (
        job.ordered_by
        and total_bytes(spark, table_path(data_dir, table)) > max_batch_bytes
    ):
        if not files_are_in_order(read_table(spark, data_dir, table), job.ordered_by):
            options = {}
    stream = stream_table(spark, data_dir, table, **options)
    return job(spark, new_scratch_path(spark, job.__name__), *settings).run(stream)


def _run_heavy_hitters_job(
    spark: SparkSession, data_dir: str
) -> threshold.HeavyHitters:
    settings = (
        _compute_thresholds(spark, data_dir),
        _read_default_spec(spark, data_dir),
        TOP_K,
    )
    return _run_job(spark, data_dir, threshold.HeavyHitters, *settings)


def _read_default_spec(spark: SparkSession, data_dir: str) -> SketchSpec:
    return read_spec(spark, data_dir, "main", depth=5, width=64)


def _compute_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "stream_lines")
    return threshold.compute_percent_thresholds(lines, THRESHOLD_PERCENT)
