"""Streaming sketches whose size does not grow with the number of distinct items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.arguments import require_fraction
from fairstream.functions.hashing import SKETCH_KINDS, SketchSpec
from fairstream.functions.summaries import (
    build_hll_sketch,
    estimate_frequencies,
    build_frequency_sketch,
)
from fairstream.operators.approximate import (
    estimate_distinct_counts,
    find_frequent_values,
)
from fairstream.operators.frequencies import FEED_KEYS, occurrences
from fairstream.operators.sketches import CELL, build_sketches, densify_sketches
from fairstream.sources.batch_table import sum_by
from fairstream.sources.sketch_tables import save_sketches
from fairstream.streaming.job import AggregateJob, StreamJob

CELLS_SCHEMA = "feed string, sketch string, row_no int, cell_no int, counter bigint"


class FeedSketches(StreamJob):
    """Maintains a Count-Min sketch and/or a Count Sketch per feed, saved with their spec."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: SketchSpec,
        kinds: Sequence[str] = SKETCH_KINDS,
    ):
        super().__init__(spark, folder, spec=spec.to_json(), kinds=list(kinds))
        self.spec, self.kinds = spec, kinds
        self._cells = self._table(
            "sketches", CELLS_SCHEMA, sum_by("feed", *CELL), bounded=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return occurrences(stream).select("feed", "item")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.add(batch_id, build_sketches(batch_df, self.spec, kinds=self.kinds))

    def cells(self) -> DataFrame:
        """Return the populated cells in the sparse format that the sketch operators expect."""
        return self._read(self._cells)

    def publish(self, folder: str) -> str:
        """Save the current sketches to ``folder`` for ``load_sketches`` and for merging."""
        return save_sketches(self.cells(), self.spec, folder)

    def grid(self) -> DataFrame:
        """Return dense sketches, including empty cells, with one counter column per kind."""
        return densify_sketches(self.cells(), self.spec, kinds=self.kinds)


class ApproxDistinct(AggregateJob):
    """Maintains a HyperLogLog sketch per feed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, "feed", "feed string, n_processed bigint, summary binary"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sketch = build_hll_sketch("item").alias("summary")
        return (
            occurrences(stream)
            .groupBy("feed")
            .agg(F.count("*").alias("n_processed"), sketch)
        )

    def estimates(self) -> DataFrame:
        """Return each feed's exact count and distinct estimate, plus the all-feeds estimate."""
        return estimate_distinct_counts(
            self.results(), "distinct_estimate", "all_feeds_estimate"
        )


class FrequentItems(AggregateJob):
    """Finds each feed's items with a relative frequency of at least ``share`` using Misra-Gries."""

    def __init__(self, spark: SparkSession, folder: str, share: float):
        self._share = require_fraction("share", share)
        schema = "feed string, n bigint, estimates array<struct<item: bigint, count: bigint>>"
        super().__init__(spark, folder, "feed", schema, share=share)

    def prepare(self, stream: DataFrame) -> DataFrame:
        sketch = build_frequency_sketch("item", self._share).alias("summary")
        feed_sketches = (
            occurrences(stream).groupBy("feed").agg(F.count("*").alias("n"), sketch)
        )
        estimates = estimate_frequencies("summary", self._share).alias("estimates")
        return feed_sketches.select("feed", "n", estimates)

    def frequent(self) -> DataFrame:
        """Return the frequent items. See ``find_frequent_values`` for the error bounds."""
        return find_frequent_values(self.results(), FEED_KEYS, "item", self._share)
