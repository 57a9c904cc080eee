"""Base classes for streaming jobs: state directory, restart handling and stop conditions."""

import json
import time
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairstream.session import temporary_setting
from fairstream.sources.batch_table import BatchTable, MergeFn, latest_by
from fairstream.sources.filesystem import scratch_scope
from fairstream.sources.storage import materialize

POLL_SECONDS = 0.05
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Keep state on the executors' disks, and upload only a micro-batch's changes when it commits.
ROCKSDB_PROVIDER_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)
ROCKSDB_CHANGELOG_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
    "true",
)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder.

    Recreating the job with the same folder resumes it. Spark replays the interrupted micro-batch,
    and each table skips batches it has already committed, so no data is lost or duplicated.
    ``settings`` are saved with the tables, and resuming with different settings fails.
    """

    output_mode = "append"

    # For jobs that require ordered input: the source key columns, followed by the column that must
    # be non-decreasing across micro-batches. Order within a micro-batch never matters.
    ordered_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self.spark = spark
        self.folder = folder
        self.finished = False
        self._settings = json.dumps(
            {"job": type(self).__name__, **settings}, sort_keys=True
        )
        self._tables: list[BatchTable] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``absorb``."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to each of the job's tables."""

    def has_enough(self) -> bool:
        """Return whether the stop condition is met, after which further input is ignored."""
        return False

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or uses ``availableNow`` if unset."""
        self.finished = self.has_enough()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        stream: DataFrame,
        interval: str | None = None,
        timeout: float | None = None,
    ) -> Self:
        """Run until the input ends, the stop condition is met, or ``timeout`` seconds pass."""
        deadline = float("inf") if timeout is None else time.monotonic() + timeout
        query = self.start(stream, interval)
        try:
            while not query.awaitTermination(POLL_SECONDS):
                if self.finished or time.monotonic() > deadline:
                    break
        finally:
            query.stop()
        return self

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.finished:
            with scratch_scope(self.spark):
                self.absorb(batch_df, batch_id)
            self.finished = self.has_enough()

    def _table(
        self, name: str, schema: str, merge_fn: MergeFn | None = None, **options
    ) -> BatchTable:
        folder = f"{self.folder}/{name}"
        table = BatchTable(
            self.spark, folder, schema, merge_fn, self._settings, **options
        )
        self._tables.append(table)
        return table

    def _read(self, table: BatchTable) -> DataFrame:
        """Read a table as of the last micro-batch committed to all of the job's tables."""
        return table.read(
            before=min(job_table.next_batch for job_table in self._tables)
        )


class KeyedStateJob(StreamJob):
    """A job whose ``prepare`` is a stateful aggregation with unbounded key cardinality.

    State is stored in RocksDB, so a micro-batch reads and writes only the keys it contains, and
    ``absorb`` receives just those keys' updated rows, already materialized. Partial aggregation
    before the shuffle prevents skew from hot keys.
    """

    output_mode = "update"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        spark = stream.sparkSession
        with temporary_setting(spark, *ROCKSDB_PROVIDER_CONF), temporary_setting(
            spark, *ROCKSDB_CHANGELOG_CONF
        ):
            return super().start(stream, interval)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must run exactly once, even on replay.
        with scratch_scope(self.spark):
            super()._on_batch(materialize(batch_df, "updates"), batch_id)


class AggregateJob(StreamJob):
    """A job whose ``prepare`` is a stateful aggregation with a small result, e.g. one row per day.

    Spark's state store holds the aggregates, and the rows that a micro-batch changes are upserted
    into a result table. There is no watermark, so late data is never dropped.
    """

    output_mode = "update"
    state_partitions = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        schema: str,
        **settings: object,
    ):
        super().__init__(spark, folder, **settings)
        schema = f"{schema}, revision bigint"
        self._results = self._table("results", schema, latest_by(key), bounded=True)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start with few state partitions: each costs a commit per micro-batch, even if empty."""
        with temporary_setting(
            stream.sparkSession, SHUFFLE_PARTITIONS_KEY, self.state_partitions
        ):
            return super().start(stream, interval)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows. A replayed batch must still run to update the state store."""
        if batch_id < self._results.next_batch:
            batch_df.write.format("noop").mode("append").save()
        self._results.add(batch_id, batch_df.withColumn("revision", F.lit(batch_id)))

    def results(self) -> DataFrame:
        """Return the latest rows for all keys."""
        return self._read(self._results).drop("revision")


def validate_batch_time(open_time: Column) -> Column:
    """Return ``batch_time``, failing the query if it precedes the feed's open batch, if any.

    Results that depend on the order of batches would otherwise be silently wrong.
    """
    error_message = F.format_string(
        "batches must arrive in order, but feed '%s' delivered rows of %s after those of %s",
        "feed",
        F.col("batch_time").cast("string"),
        open_time.cast("string"),
    )
    is_late = F.col("batch_time") < open_time
    return F.when(is_late, F.raise_error(error_message)).otherwise(F.col("batch_time"))
