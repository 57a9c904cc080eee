"""Exact top-K lists, including ties, maintained incrementally over a stream.

Counts only increase, so a new list can contain only items from the previous list and items whose
count has just changed. Only those items are read, regardless of how long the stream has run.
"""

from heapq import nlargest
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.operators.frequencies import FEED_KEYS, count_items, occurrences
from fairstream.operators.joins import lookup_join
from fairstream.operators.ranking import top_k
from fairstream.sources.batch_table import latest_by
from fairstream.sources.storage import materialize
from fairstream.streaming.counts import ITEM_KEYS
from fairstream.streaming.job import KeyedStateJob, validate_batch_time

BATCH_KEYS = ("feed", "batch_time")
WINDOW_KEYS = ("feed", "window_start")
TOP_ITEM_SCHEMA = "item bigint, freq bigint, place int, revision bigint"

# Identifies a feed's batch by ``turn``, its zero-based index within a micro-batch.
BATCH_INDEX_KEYS = ("feed", "turn")


class RunningTopItems(KeyedStateJob):
    """Appends each feed's running top ``k`` to a history table, once per batch of the feed.

    Batches must arrive in order. The latest batch may continue in the next micro-batch, which
    then updates its top ``k``.
    """

    ordered_by = BATCH_KEYS

    def __init__(self, spark: SparkSession, folder: str, k: int):
        self.k = require_int("k", k)
        super().__init__(spark, folder, k=k)
        schema = f"feed string, batch_time timestamp_ntz, {TOP_ITEM_SCHEMA}"
        self._history = self._table("history", schema, latest_by(*BATCH_KEYS))
        self._latest = self._table("latest", schema, latest_by("feed"), bounded=True)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count each item per batch and overall. Overall counts have a null ``batch_time``."""
        rollup_time = F.explode(F.array("batch_time", F.lit(None)))
        return count_items(
            occurrences(stream).withColumn("batch_time", rollup_time), *BATCH_KEYS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_times = batch_df.select(*BATCH_KEYS).dropna().distinct()
        previous_top_items = self._latest.read(before=batch_id).join(
            batch_times, "feed", "left_semi"
        )
        batch_index = materialize(
            _index_batches(batch_times, previous_top_items), "turns"
        )
        totals = _compute_running_totals(batch_df).unionByName(
            previous_top_items.select(*BATCH_KEYS, "item", "freq")
        )
        candidates = _compute_top_k_per_batch(
            lookup_join(totals, batch_index, BATCH_KEYS), self.k
        )
        top_items = lookup_join(
            top_k(candidates, BATCH_INDEX_KEYS, "freq", self.k),
            batch_index,
            BATCH_INDEX_KEYS,
        )
        top_items = top_items.withColumn("revision", F.lit(batch_id))
        self._history.add(batch_id, top_items.where("has_arrived"))
        self._latest.add(batch_id, top_items.where("is_last"))

    def history(self) -> DataFrame:
        """Return the top items per feed and batch, with cumulative ``freq`` and rank (``place``)."""
        return self._read(self._history).drop("revision")


class WindowedTopItems(KeyedStateJob):
    """Maintains each feed's top ``k`` over sliding windows of ``sent_at``.

    Windows never expire: a micro-batch increments the counts of the windows it affects, regardless
    of their age, and recomputes the top ``k`` for only those windows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int, length: str, slide: str
    ):
        self.k = require_int("k", k)
        self.length = length
        self.slide = slide
        super().__init__(spark, folder, k=k, length=length, slide=slide)
        schema = f"feed string, window_start timestamp_ntz, {TOP_ITEM_SCHEMA}"
        self._lists = self._table("lists", schema, latest_by(*WINDOW_KEYS))

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = F.window("sent_at", self.length, self.slide)["start"]
        return count_items(
            occurrences(stream).withColumn("window_start", window_start), *WINDOW_KEYS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._lists.starts_before(batch_id):
            candidates = batch_df.unionByName(self._listed_before(batch_df, batch_id))
            counts = candidates.groupBy(*WINDOW_KEYS, "item").agg(
                F.max("freq").alias("freq")
            )
            batch_df = materialize(counts, "contenders")
        top_items = top_k(batch_df, WINDOW_KEYS, "freq", self.k)
        self._lists.add(batch_id, top_items.withColumn("revision", F.lit(batch_id)))

    def lists(self) -> DataFrame:
        """Return the current top items of every window, with ``freq`` and rank (``place``)."""
        return self._read(self._lists).drop("revision")

    def _listed_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the affected windows' previous top items. The range filter enables data skipping."""
        affected_windows = materialize(
            batch_df.select(*WINDOW_KEYS).distinct(), "windows"
        )
        bounds = (agg_fn("window_start").cast("string") for agg_fn in (F.min, F.max))
        min_start, max_start = (
            F.lit(ts).cast("timestamp_ntz")
            for ts in affected_windows.agg(*bounds).first()
        )
        previous_top_items = self._lists.read(before=batch_id).where(
            F.col("window_start").between(min_start, max_start)
        )
        return lookup_join(
            previous_top_items, affected_windows, WINDOW_KEYS, "left_semi"
        ).select(*batch_df.columns)


def _index_batches(batch_times: DataFrame, previous_top_items: DataFrame) -> DataFrame:
    """Assign an index (``turn``) to each feed's last processed batch and its incoming batches."""
    previous_batches = previous_top_items.select(
        *BATCH_KEYS, F.lit(False).alias("is_new")
    )
    batches = previous_batches.union(
        batch_times.withColumn("is_new", F.lit(True))
    ).groupBy(*BATCH_KEYS)
    feed_window = Window.partitionBy(*FEED_KEYS)
    open_time = F.max(F.when(~F.col("is_new"), F.col("batch_time"))).over(feed_window)
    return (
        batches.agg(
            F.max("is_new").alias("has_arrived"), F.min("is_new").alias("is_new")
        )
        .withColumn("open_time", open_time)
        .withColumn("turn", F.row_number().over(feed_window.orderBy("batch_time")) - 1)
        .withColumn(
            "is_last", F.col("batch_time") == F.max("batch_time").over(feed_window)
        )
        .withColumn("batch_time", validate_batch_time(F.col("open_time")))
        .drop("is_new", "open_time")
    )


def _compute_running_totals(counts: DataFrame) -> DataFrame:
    """Compute an item's running total at each of its batches: overall count minus later counts."""
    latest_first = Window.partitionBy(*ITEM_KEYS).orderBy(
        F.desc_nulls_first("batch_time")
    )
    is_overall = F.col("batch_time").isNull()
    delta = F.when(is_overall, F.col("freq")).otherwise(-F.col("freq"))
    running_total = F.sum(delta).over(latest_first) + F.col("freq")
    return counts.withColumn("freq", running_total).where(~is_overall)


def _compute_top_k_per_batch(totals: DataFrame, k: int) -> DataFrame:
    """Compute every batch's top ``k`` items from the batches in which their totals changed.

    A total is forward-filled until it changes or drops out of the top ``k``, so the cost scales
    with the output size instead of quadratically with the number of batches.
    """
    changes = totals.groupBy(*BATCH_INDEX_KEYS, "item").agg(F.max("freq").alias("freq"))
    next_change = F.lead("turn").over(Window.partitionBy(*ITEM_KEYS).orderBy("turn"))
    changes = materialize(changes.withColumn("changed", next_change), "changes")
    rank = F.row_number().over(
        Window.partitionBy(*BATCH_INDEX_KEYS).orderBy(F.desc("freq"), "item")
    )
    top_changes = (
        changes.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("feed")
    )
    lifetimes = top_changes.applyInArrow(
        lambda table: _compute_top_k_lifetimes(table, k),
        "feed string, turn int, freq bigint, overtaken bigint",
    )
    top_items = lookup_join(
        changes, materialize(lifetimes, "lifetimes"), [*BATCH_INDEX_KEYS, "freq"]
    )
    batch_range = F.sequence("turn", F.least("changed", "overtaken").cast("int") - 1)
    return materialize(
        top_items.select(*ITEM_KEYS, "freq", F.explode(batch_range).alias("turn")),
        "standings",
    )


def _compute_top_k_lifetimes(top_changes: pa.Table, k: int) -> pa.Table:
    """Find the batch where each total leaves the top ``k``, given each batch's top updated totals."""
    top_changes, top_items, cutoffs = top_changes.sort_by("turn"), {}, []
    entries = zip(*(top_changes[name].to_pylist() for name in ("turn", "item", "freq")))
    for _, batch_entries in groupby(entries, itemgetter(0)):
        top_items.update(entry[1:] for entry in batch_entries)
        top_items = dict(nlargest(k, top_items.items(), key=itemgetter(1)))
        cutoffs.append(min(top_items.values()) if len(top_items) == k else 0)
    totals = top_changes.group_by([*BATCH_INDEX_KEYS, "freq"]).aggregate([])
    eviction_indices = np.searchsorted(cutoffs, totals["freq"].to_numpy(), "right")
    totals = totals.append_column("overtaken", pa.array(eviction_indices))
    return totals.filter(eviction_indices > totals["turn"].to_numpy())
