"""Jobs that ingest whole batches from each feed until an item count threshold is reached."""

from abc import abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairstream.arguments import require_int
from fairstream.functions.hashing import SketchSpec
from fairstream.operators.estimation import estimate
from fairstream.operators.frequencies import (
    FEED_KEYS,
    count_items,
    compute_feed_totals,
    find_heavy_hitters_by_feed,
    occurrences,
)
from fairstream.operators.joins import lookup_join
from fairstream.operators.ranking import filter_top_ranks, build_score_histogram
from fairstream.operators.sketch_accuracy import list_heavy_hitters, compute_mean_errors
from fairstream.operators.sketches import CELL, build_sketches
from fairstream.sources.batch_table import sum_by
from fairstream.sources.storage import create_dataframe, materialize
from fairstream.sources.streams import is_single_feed
from fairstream.streaming.counts import COUNTS_SCHEMA, ITEM_KEYS
from fairstream.streaming.job import StreamJob, validate_batch_time
from fairstream.streaming.sketches import CELLS_SCHEMA

# One row per feed batch per micro-batch, with its occurrence count and whether it was admitted.
BATCH_LOG_SCHEMA = "feed string, batch_time timestamp_ntz, n bigint, threshold bigint, admitted boolean"

# A single threshold for all feeds, or a table with the ``threshold`` of each ``feed`` to be read.
Threshold = int | DataFrame


def build_uniform_thresholds(
    spark: SparkSession, feeds: Collection[str], threshold: int
) -> DataFrame:
    """Build a threshold table that limits a job to ``feeds``, all with the same ``threshold``."""
    require_int("threshold", threshold)
    records = ({"feed": feed, "threshold": threshold} for feed in set(feeds))
    return create_dataframe(spark, records, "feed string, threshold bigint")


def compute_percent_thresholds(lines: DataFrame, percent: int) -> DataFrame:
    """Compute each recorded feed's threshold as ``percent`` of its occurrences, rounded up."""
    threshold = F.expr(f"(count(*) * {require_int('percent', percent)} + 99) div 100")
    return occurrences(lines).groupBy("feed").agg(threshold.alias("threshold"))


class BatchLog(StreamJob):
    """Admits each feed's batches in time order until ``threshold`` occurrences are reached.

    The batch that reaches the threshold is admitted in full and later ones are ignored. A batch
    may span micro-batches, so it stays open until its feed delivers a later one.

    The job stops early only if no further input could be admitted: when all feeds in a threshold
    table are past their last admitted batch, or when a single-feed source reaches its threshold.
    Otherwise a new feed could still appear, so the job reads to the end of the input.
    """

    ordered_by = ("feed", "batch_time")

    # Optional callback that receives the ``feed``, ``batch_time`` and size ``n`` of admitted input.
    on_admitted: Callable[[Row], None] | None = None

    def __init__(
        self, spark: SparkSession, folder: str, threshold: Threshold, **settings: object
    ):
        self._is_single_feed, self._n_feeds = False, None
        if isinstance(threshold, DataFrame):
            self._threshold, fingerprint = _snapshot_thresholds(threshold)
            self._n_feeds = fingerprint["n_feeds"]
        else:
            self._threshold = fingerprint = require_int("threshold", threshold)
        super().__init__(spark, folder, threshold=fingerprint, **settings)
        self._ledger = self._table("batches", BATCH_LOG_SCHEMA)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._is_single_feed = is_single_feed(stream)
        return super().start(stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return occurrences(stream).select("feed", "batch_time", "item")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._admit(batch_df, batch_id)

    def has_enough(self) -> bool:
        if self._ledger.next_batch == 0:
            return False
        batch_log = self._read(self._ledger).where(F.col("threshold").isNotNull())
        if self._is_single_feed:
            return bool(batch_log.agg(F.sum("n") >= F.max("threshold")).first()[0])
        completed_feeds = batch_log.where(~F.col("admitted")).select("feed").distinct()
        return bool(self._n_feeds) and completed_feeds.count() == self._n_feeds

    def batch_sizes(self) -> DataFrame:
        """Return the time, size and running total of every non-empty admitted batch."""
        running_total = F.sum("n").over(
            Window.partitionBy("feed").orderBy("batch_time")
        )
        return self._batches(admitted=True).withColumn("running_total", running_total)

    def ignored(self) -> DataFrame:
        """Return batches read after the threshold was reached, or whose feed has no threshold."""
        return self._batches(admitted=False)

    def progress(self) -> DataFrame:
        """Return each feed's threshold and a summary of its admitted batches and occurrences."""
        by_feed = self._read(self._ledger).where("admitted").groupBy("feed")
        return by_feed.agg(
            F.max("threshold").alias("threshold"),
            F.count_distinct("batch_time").alias("n_batches"),
            F.max("batch_time").alias("last_batch_time"),
            F.sum("n").alias("n_processed"),
        )

    def _batches(self, admitted: bool) -> DataFrame:
        log_entries = self._read(self._ledger).where(F.col("admitted") == admitted)
        return log_entries.groupBy("feed", "batch_time").agg(F.sum("n").alias("n"))

    def _admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log which feed batches in a micro-batch are admitted, and return the new log entries."""
        sizes = batch_df.groupBy("feed", "batch_time").agg(F.count("*").alias("n"))
        if isinstance(self._threshold, DataFrame):
            sizes = sizes.join(self._threshold, "feed", "left")
        else:
            sizes = sizes.withColumn("threshold", F.lit(self._threshold))
        by_feed = self._ledger.read(before=batch_id).where("admitted").groupBy("feed")
        previous_totals = by_feed.agg(
            F.sum("n").alias("earlier"), F.max("batch_time").alias("open_time")
        )

        running_total = F.sum("n").over(
            Window.partitionBy("feed").orderBy("batch_time")
        )
        is_below_threshold = F.coalesce("earlier", F.lit(0)) + running_total - F.col(
            "n"
        ) < F.col("threshold")
        is_open_batch = validate_batch_time(F.col("open_time")) == F.col("open_time")
        admitted = F.coalesce(is_open_batch | is_below_threshold, F.lit(False))
        log_entries = sizes.join(previous_totals, "feed", "left").withColumn(
            "admitted", admitted
        )
        log_entries = self._ledger.add(batch_id, log_entries)
        if self.on_admitted:
            for row in (
                log_entries.where("admitted")
                .orderBy(*self.ordered_by)
                .toLocalIterator()
            ):
                self.on_admitted(row)
        return log_entries


class ThresholdJob(BatchLog):
    """A ``BatchLog`` that also stores data derived from the admitted occurrences."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Both ``_admit`` and ``keep`` use the parsed items, so materialize to read the input once.
        items = materialize(batch_df, "occurrences")
        flagged_items = lookup_join(
            items, self._admit(items, batch_id), self.ordered_by
        )
        self.keep(flagged_items.where("admitted").select(*items.columns), batch_id)

    @abstractmethod
    def keep(self, admitted: DataFrame, batch_id: int) -> None:
        """Update the job's tables from a micro-batch's ``admitted`` occurrences."""


class AdmittedItems(ThresholdJob):
    """Stores every admitted occurrence."""

    def __init__(self, spark: SparkSession, folder: str, threshold: Threshold):
        super().__init__(spark, folder, threshold)
        self._items = self._table(
            "items", "feed string, batch_time timestamp_ntz, item bigint"
        )

    def keep(self, admitted: DataFrame, batch_id: int) -> None:
        self._items.add(batch_id, admitted)

    def items(self) -> DataFrame:
        """Return one row per admitted occurrence."""
        return self._read(self._items)


class DistinctSummary(ThresholdJob):
    """Stores each feed's distinct admitted items with their frequencies."""

    def __init__(self, spark: SparkSession, folder: str, threshold: Threshold):
        super().__init__(spark, folder, threshold)
        self._counts = self._table("counts", COUNTS_SCHEMA, sum_by(*ITEM_KEYS))

    def keep(self, admitted: DataFrame, batch_id: int) -> None:
        self._counts.add(batch_id, count_items(admitted, "feed"))

    def summary(self) -> DataFrame:
        """Return each feed's occurrence count, exact distinct count and largest item."""
        return compute_feed_totals(self._read(self._counts))


class HeavyHitters(ThresholdJob):
    """Stores exact counts and both sketches per feed, and measures sketch error on the top ``k``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Threshold,
        spec: SketchSpec,
        k: int,
    ):
        self.spec, self.k = spec, require_int("k", k)
        super().__init__(spark, folder, threshold, spec=spec.to_json())
        self._counts = self._table("counts", COUNTS_SCHEMA, sum_by(*ITEM_KEYS))
        self._cells = self._table(
            "sketches", CELLS_SCHEMA, sum_by("feed", *CELL), bounded=True
        )

    def keep(self, admitted: DataFrame, batch_id: int) -> None:
        counts = self._counts.add(batch_id, count_items(admitted, "feed"))
        self._cells.add(batch_id, build_sketches(counts, self.spec))

    def summary(self) -> DataFrame:
        """Return per-feed total, distinct and heavy hitter counts, and both mean relative errors."""
        counts = self._read(self._counts)
        feed_window = Window.partitionBy("feed")
        totals = {
            "n_processed": F.sum(F.col("freq") * F.col("n_tied")).over(feed_window),
            "n_distinct": F.sum("n_tied").over(feed_window),
        }
        histogram = build_score_histogram(counts, FEED_KEYS, "freq").withColumns(totals)
        heavy_hitters = filter_top_ranks(counts, histogram, FEED_KEYS, "freq", self.k)
        estimates = estimate(heavy_hitters, self._read(self._cells), self.spec)
        return compute_mean_errors(estimates, ["feed", *totals], "n_heavy")

    def listing(self) -> DataFrame:
        """Return the heavy hitters numbered in item order, with exact and Count-Min frequencies."""
        heavy_hitters = find_heavy_hitters_by_feed(self._read(self._counts), self.k)
        return list_heavy_hitters(heavy_hitters, self._read(self._cells), self.spec)


def _snapshot_thresholds(thresholds: DataFrame) -> tuple[DataFrame, dict]:
    """Return a validated snapshot of a threshold table and metrics that identify it on restart."""
    observation = Observation()
    observed = thresholds.select("feed", F.col("threshold").cast("bigint")).observe(
        observation,
        F.count("*").alias("n_feeds"),
        F.coalesce(F.min(F.coalesce("threshold", F.lit(0))), F.lit(1)).alias("lowest"),
        F.bit_xor(F.xxhash64("feed", "threshold")).alias("checksum"),
    )
    snapshot = materialize(observed, "thresholds")
    require_int("threshold", observation.get["lowest"])
    return snapshot, observation.get
