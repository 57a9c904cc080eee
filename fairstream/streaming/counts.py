"""Exact running counts and distinct sets, with no state expiration.

The cost of a micro-batch depends only on its size. Rows are pre-aggregated within each task to
avoid skew from hot keys, then appended to a merge-on-read table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairstream.operators.frequencies import count_items, occurrences
from fairstream.operators.words import vocabulary
from fairstream.sources.batch_table import sum_by
from fairstream.streaming.job import KeyedStateJob, StreamJob

ITEM_KEYS = ("feed", "item")
MESSAGE_KEYS = (*ITEM_KEYS, "msg_id")
COUNTS_SCHEMA = "feed string, item bigint, freq bigint"


class ItemCounts(StreamJob):
    """Maintains a running count of each item per feed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self._table("counts", COUNTS_SCHEMA, sum_by(*ITEM_KEYS))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return occurrences(stream).select(*ITEM_KEYS)

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        self._counts.add(batch_no, count_items(batch, "feed"))

    def counts(self) -> DataFrame:
        """Return the running ``freq`` for each ``feed`` and ``item``."""
        return self._read(self._counts)


class WordCounts(StreamJob):
    """Maintains running word counts for a stream of documents."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "word string, freq bigint, n_docs bigint"
        self._words = self._table("words", schema, sum_by("word"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line")

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        self._words.add(batch_no, vocabulary(batch))

    def words(self) -> DataFrame:
        """Return each ``word`` with its total count ``freq`` and document frequency ``n_docs``."""
        return self._read(self._words)


class DistinctItems(KeyedStateJob):
    """Deduplicates items per feed, appending each to a table when it is first seen."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._items = self._table("items", "feed string, item bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines rows for a hot key before the shuffle.
        # current_timestamp is the micro-batch timestamp, which stays the same on replay.
        timestamped_df = occurrences(stream).withColumn(
            "received", F.current_timestamp()
        )
        is_new = F.min("received") == F.max("received")
        return (
            timestamped_df.groupBy(*ITEM_KEYS)
            .agg(is_new.alias("is_new"))
            .where("is_new")
        )

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        self._items.add(batch_no, batch)

    def items(self) -> DataFrame:
        """Return one row per ``feed`` and ``item``."""
        return self._read(self._items)


class DistinctGrowth(StreamJob):
    """Counts the distinct and first-seen items in each batch, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feed string, item bigint, batch_time timestamp_ntz"
        self._sightings = self._table("sightings", schema, lambda df: df.distinct())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return occurrences(stream).select(*ITEM_KEYS, "batch_time")

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        self._sightings.add(batch_no, batch.distinct())

    def growth(self) -> DataFrame:
        """Return ``n_distinct``, ``n_new`` and cumulative ``n_seen`` for each feed and batch."""
        batch_items_df = self._read(self._sightings)
        first_seen_df = batch_items_df.groupBy(*ITEM_KEYS).agg(
            F.min("batch_time").alias("batch_time")
        )
        distinct_counts, new_counts = (
            df.groupBy("feed", "batch_time").agg(F.count("*").alias(name))
            for df, name in ((batch_items_df, "n_distinct"), (first_seen_df, "n_new"))
        )
        growth_df = distinct_counts.join(
            new_counts, ["feed", "batch_time"], "left"
        ).fillna(0)
        cumulative_window = Window.partitionBy("feed").orderBy("batch_time")
        return growth_df.withColumn("n_seen", F.sum("n_new").over(cumulative_window))


class MessageCounts(StreamJob):
    """Counts each message once, regardless of how often or how late it is redelivered.

    Messages are deduplicated on ``feed``, ``msg_id`` and ``item``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feed string, item bigint, msg_id bigint, deliveries bigint"
        self._messages = self._table("messages", schema, sum_by(*MESSAGE_KEYS))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return occurrences(stream).select(*MESSAGE_KEYS)

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        self._messages.add(
            batch_no, batch.groupBy(*MESSAGE_KEYS).agg(F.count("*").alias("deliveries"))
        )

    def counts(self) -> DataFrame:
        """Return the number of unique messages and duplicate deliveries per feed and item."""
        by_item = self._read(self._messages).groupBy(*ITEM_KEYS)
        n_duplicates = F.sum(F.col("deliveries") - 1)
        return by_item.agg(
            F.count("*").alias("n_messages"), n_duplicates.alias("n_repeats")
        )
