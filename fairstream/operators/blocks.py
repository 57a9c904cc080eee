"""Points packed into dense blocks for iterative jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.geometry import to_coordinate_matrix
from fairstream.functions.vectors import N_GROUPS, TWO_GROUPS, group_index
from fairstream.session import temporary_setting
from fairstream.sources.storage import collect_bounded, count_rows, materialize

# Partial sums are collected directly to the driver only if known to hold at most this many values.
MAX_FETCHED_VALUES = 2_000_000

# Partition values, such as days, are processed sequentially, so their number is capped.
MAX_PARTS = 100_000

# Blocks transfer to Python twice as fast in Arrow batches that fit the CPU cache.
SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class Block(NamedTuple):
    """A batch of points as arrays. ``coords`` has one row per axis, and ``ids`` may be empty."""

    coords: np.ndarray
    groups: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class PointBlocks:
    """A DataFrame with one serialised ``Block`` per row.

    Centres change with every training step, so distance expressions would be replanned and
    recompiled each time. A pass over blocks takes a few matrix operations per block, for any number
    of centres, models and dimensions. Neither packing nor scanning shuffles the points.
    """

    frame: DataFrame
    dim: int
    part: str | None = None
    n_groups: int = N_GROUPS
    # Populated when the blocks are cached.
    max_blocks: int | None = None
    n_skipped: int | None = None

    @classmethod
    def pack(
        cls,
        points: DataFrame,
        dim: int,
        part: str | None = None,
        id_column: str | None = None,
        labels: Sequence[str] = TWO_GROUPS,
    ) -> PointBlocks:
        """Pack valid points; rows with null ``features`` are skipped and counted.

        Each block covers and retains a single value of the partition column ``part``. With
        ``id_column``, duplicate points can be sampled independently. Groups are indexed by their
        position in ``labels``, with all other labels mapped to one final group.
        """
        keys = [part] if part else []
        id_cols = [F.xxhash64(id_column).alias("id")] if id_column else []
        df = points.select(
            "features", group_index(labels).alias("group"), *id_cols, *keys
        )
        if part:
            df = df.sortWithinPartitions(part)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = (
                    pc.run_end_encode(batch[part]).run_ends.to_pylist()
                    if part
                    else [len(batch)]
                )
                for start, end in zip([0, *ends], ends):
                    run = batch[start:end]
                    yield pa.record_batch(
                        _pack_rows(run, dim) | {key: run[key][:1] for key in keys}
                    )

        fields = [f"{name} binary" for name in Block._fields] + ["skipped bigint"]
        fields += [f"{key} {df.schema[key].dataType.simpleString()}" for key in keys]
        return cls(
            df.mapInArrow(pack_partition, ", ".join(fields)), dim, part, len(labels) + 1
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.frame.sparkSession

    @contextmanager
    def cached(self) -> Iterator[PointBlocks]:
        """Persist the blocks until the context exits; lost blocks are recomputed from lineage."""
        with temporary_setting(self.spark, *SMALL_BATCHES):
            self.frame.persist()
            try:
                n_blocks, n_skipped = self.frame.selectExpr(
                    "count(*)", "sum(skipped)"
                ).first()
                yield replace(self, max_blocks=n_blocks, n_skipped=n_skipped or 0)
            finally:
                self.frame.unpersist()

    def saved(self) -> PointBlocks:
        """Materialise the blocks as a table partitioned by ``part`` to allow partition pruning."""
        df = materialize(self.frame, "blocks", partition_by=[self.part])
        return replace(self, frame=df, max_blocks=count_rows(df))

    def parts(self) -> list:
        """Return the distinct values of the ``part`` column in ascending order."""
        values_df = self.frame.select(self.part).distinct()
        return sorted(row[0] for row in collect_bounded(values_df, MAX_PARTS, "parts"))

    def where(self, condition: Column) -> PointBlocks:
        """Filter the blocks by a ``condition`` on the ``part`` column."""
        return replace(self, frame=self.frame.where(condition))

    def per_task(
        self, reduce_fn: Callable[[Iterator[Block]], dict], schema: str
    ) -> DataFrame:
        """Aggregate each non-empty partition with ``reduce_fn``, which returns a dict of columns."""
        dim = self.dim

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block
                for batch in batches
                for block in unpack_blocks(batch, dim)
                if len(block.groups)
            )
            if first := next(blocks, None):
                yield pa.record_batch(reduce_fn(chain([first], blocks)))

        return self.frame.mapInArrow(reduce_partition, schema)

    def total(self, map_fn: Callable[[Block], np.ndarray], size: int) -> np.ndarray:
        """Apply ``map_fn`` to every block and sum the resulting vectors of length ``size``."""
        partials = self.per_task(
            lambda blocks: {"sums": [sum(map(map_fn, blocks), np.zeros(size))]},
            "sums array<double>",
        )
        if self.max_blocks is not None and self.max_blocks * size <= MAX_FETCHED_VALUES:
            return sum(
                (np.array(row.sums) for row in partials.collect()), np.zeros(size)
            )
        merged = (
            partials.select(F.posexplode("sums"))
            .groupBy("pos")
            .agg(F.sum("col"))
            .toArrow()
        )
        return np.bincount(merged[0].to_numpy(), merged[1].to_numpy(), size).astype(
            float
        )


def _pack_rows(rows: pa.RecordBatch, dim: int) -> dict[str, list]:
    n_skipped = rows["features"].null_count
    if n_skipped:
        rows = rows.filter(rows["features"].is_valid())
    ids = rows["id"].to_numpy() if "id" in rows.schema.names else np.empty(0)
    block = Block(
        to_coordinate_matrix(rows["features"], dim), rows["group"].to_numpy(), ids
    )
    columns = {name: [values.tobytes()] for name, values in block._asdict().items()}
    return columns | {"skipped": [n_skipped]}


def unpack_blocks(batch: pa.RecordBatch, dim: int) -> Iterator[Block]:
    """Yield a zero-copy ``Block`` for each row in a batch of ``PointBlocks.frame``."""
    for coords, groups, ids in zip(*(batch[name] for name in Block._fields)):
        yield Block(
            np.frombuffer(coords.as_buffer()).reshape(dim, -1),
            np.frombuffer(groups.as_buffer(), np.int8),
            np.frombuffer(ids.as_buffer(), np.uint64),
        )
