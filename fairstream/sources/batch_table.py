"""An append-only Parquet table of numbered batches with exactly-once semantics."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairstream.sources.filesystem import (
    list_complete_subfolders,
    writer_with_success_marker,
    remove_owned_folder,
)
from fairstream.sources.storage import save_with_metrics

PREFIX = "batches-"
SETTINGS_KEY = "fairstream.settings"

# Number of same-generation segments that are compacted into one segment of the next generation.
FAN_IN = 16

# Number of segments that triggers a full compaction of a bounded table.
BOUNDED_FAN_IN = 3

MergeFn = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A directory containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    generation: int
    name: str


class BatchTable:
    """A single-writer table with atomic, idempotent batch appends.

    Each batch is written to a new segment directory and is committed once that directory is
    complete, so partial writes are never visible and replayed batches are ignored. An append costs
    only the size of its batch: the optional ``merge`` combines rows across batches at read time,
    and older segments are periodically compacted so that reads scan few directories. If the merged
    data is ``bounded`` in size, as with a sketch, all segments are compacted into one, which also
    bounds storage.

    Superseded segments written by this instance are deleted at the next compaction, giving
    in-flight reads time to finish. Those from earlier runs are kept; ``superseded`` lists them for
    a retention job.

    ``settings`` describes how the rows are produced. It is stored in each file's schema metadata,
    and opening a table written with different settings raises ``ValueError``. Each segment is
    partitioned by the ``partition_by`` columns, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: MergeFn | None = None,
        settings: str = "",
        bounded: bool = False,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._merge = merge
        self._settings = settings
        self._bounded = bounded
        self._partition_by = partition_by
        self._parts: list[_Segment] = []
        self._written: dict[_Segment, DataFrame] = {}
        segment_names = list_complete_subfolders(spark, folder, PREFIX)
        segments = [
            _Segment(*map(int, name.split("-")[1:4]), name) for name in segment_names
        ]
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if segment.first >= self.next_batch:
                self._parts.append(segment)
        if self._parts and self.read().inputFiles():
            saved_metadata = self._scan(spark.read, self._parts).schema[0].metadata
            if saved_metadata.get(SETTINGS_KEY) != settings:
                raise ValueError(
                    f"{folder} was written with other settings: {saved_metadata}"
                )

    @property
    def next_batch(self) -> int:
        """The lowest batch number that ``add`` still accepts."""
        return self._parts[-1].last + 1 if self._parts else 0

    def add(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows.

        If the table has a ``merge`` function, ``rows`` must already be merged within the batch.
        """
        if batch_no >= self.next_batch:
            self._fold()
            self._parts.append(self._write(rows, batch_no, batch_no, 0))
        return self._union(
            [
                segment
                for segment in self._parts
                if segment.first == segment.last == batch_no
            ]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, excluding the latest batch if its number is at least ``before``."""
        return self._union(
            [
                segment
                for segment in self._parts
                if before is None or segment.last < before
            ]
        )

    def starts_before(self, batch_no: int) -> bool:
        """Return whether any batch numbered below ``batch_no`` has been committed."""
        return bool(self._parts) and self._parts[0].first < batch_no

    def superseded(self) -> list[str]:
        """List the segment directories that were replaced by compaction and are no longer read."""
        active_names = {segment.name for segment in self._parts}
        segment_names = list_complete_subfolders(self.spark, self.folder, PREFIX)
        return [
            f"{self.folder}/{name}"
            for name in segment_names
            if name not in active_names
            and int(name.split("-")[2]) < self.next_batch - 1
        ]

    def _fold(self) -> None:
        stale_segments = self._written.keys() - self._parts
        fan_in = min(FAN_IN, BOUNDED_FAN_IN) if self._bounded else FAN_IN
        while len(tail := self._parts[-fan_in:]) == fan_in:
            if tail[0].generation != tail[-1].generation and not self._bounded:
                return
            segment_args = tail[0].first, tail[-1].last, tail[0].generation + 1
            self._parts[-fan_in:] = [self._write(self._union(tail), *segment_args)]
            while stale_segments:
                del self._written[segment := stale_segments.pop()]
                remove_owned_folder(self.spark, f"{self.folder}/{segment.name}")

    def _write(
        self, rows: DataFrame, first: int, last: int, generation: int
    ) -> _Segment:
        name = f"{PREFIX}{first:09d}-{last:09d}-{generation}-{uuid.uuid4().hex[:8]}"
        segment = _Segment(first, last, generation, name)

        def write_segment(observed_df: DataFrame) -> DataFrame:
            writer = writer_with_success_marker(observed_df).partitionBy(
                *self._partition_by
            )
            writer.parquet(f"{self.folder}/{name}")
            return self._union([segment])

        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed_df = typed_df.withMetadata(
            typed_df.columns[0], {SETTINGS_KEY: self._settings}
        )
        self._written[segment] = save_with_metrics(typed_df, write_segment)
        return segment

    def _union(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        if len(segments) == 1 and segments[0] in self._written:
            return self._written[segments[0]]
        rows = self._scan(self.spark.read.schema(self.schema), segments)
        if self._merge and len(segments) > 1:
            return self._merge(rows).select(*self.schema.names)
        return rows

    def _scan(self, reader: DataFrameReader, segments: list[_Segment]) -> DataFrame:
        # Without this option, partition discovery fails when there are multiple root paths.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(
            *(f"{self.folder}/{segment.name}" for segment in segments)
        )


def sum_by(*keys: str) -> MergeFn:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in rows.columns if name not in keys
        )
        return rows.groupBy(*keys).agg(*sum_exprs)

    return merge


def latest_by(*keys: str) -> MergeFn:
    """Return a merge function that upserts on ``keys``, keeping the highest ``revision``."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_revisions = rows.groupBy(*keys).agg(F.max("revision").alias("revision"))
        return rows.join(latest_revisions, [*keys, "revision"], "left_semi")

    return merge
