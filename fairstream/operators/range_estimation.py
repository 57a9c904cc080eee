"""Estimate item frequencies over time ranges from Count-Min sketches stored per feed and batch.

Each cell's counters are converted to prefix sums over its batches, so a range query costs two
binary searches per sketch row regardless of the range's length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairstream.functions.hashing import COUNT_MIN, SketchSpec
from fairstream.operators.cell_index import (
    broadcast_index,
    feed_join_key,
    can_broadcast_index,
)
from fairstream.operators.joins import lookup_join
from fairstream.sources.storage import materialize


def estimate_in_range(
    lookups: DataFrame, batch_cells: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Return the frequency ``estimate`` of ``item`` in ``feed`` for each unique ``lookup_id``.

    The estimate comes from merging the saved sketches with ``from_time <= batch_time <
    to_time``, where a null bound means unbounded. A null item has a null estimate.
    """
    cells = batch_cells.where(F.col("sketch") == COUNT_MIN)
    estimator = (
        _estimate_by_broadcast if can_broadcast_index(cells) else _estimate_by_join
    )
    return estimator(lookups, cells, spec)


def _estimate_by_broadcast(
    lookups: DataFrame, cells: DataFrame, spec: SketchSpec
) -> DataFrame:
    # Safe to collect: batch times cannot outnumber the cells, whose count was already checked.
    times = np.sort(cells.select("batch_time").distinct().toArrow()[0].to_numpy())
    batch_numbers = pa.table({"batch_time": times, "batch_no": np.arange(len(times))})
    batch_numbers = cells.sparkSession.createDataFrame(
        batch_numbers, "batch_time timestamp_ntz, batch_no long"
    )

    def cell_offset(row_no, cell_no):
        return (row_no * spec.width + cell_no) * len(times)

    slots = cell_offset(F.col("row_no").cast("bigint"), F.col("cell_no")) + F.col(
        "batch_no"
    )
    numbered_cells = cells.join(F.broadcast(batch_numbers), "batch_time")
    get_index = broadcast_index(numbered_cells, slots, cell_offset(spec.depth, 0))

    @F.arrow_udf("bigint")
    def estimate_ranges(
        feed: pa.Array, item: pa.Array, from_time: pa.Array, to_time: pa.Array
    ) -> pa.Array:
        index = get_index()
        feed_offsets = index.origins(feed)
        values = item.fill_null(0).to_numpy()
        low = np.where(
            from_time.is_null(), 0, times.searchsorted(np.asarray(from_time))
        )
        high = np.where(
            to_time.is_null(), len(times), times.searchsorted(np.asarray(to_time))
        )
        counters = []
        for row_no, row_hash in enumerate(spec.hashes(COUNT_MIN)):
            offsets = feed_offsets + cell_offset(row_no, row_hash.cells(values))
            counters.append(
                index.below(offsets + np.maximum(low, high))
                - index.below(offsets + low)
            )
        return pa.array(np.min(counters, axis=0), mask=np.asarray(item.is_null()))

    estimate = estimate_ranges("feed", "item", "from_time", "to_time")
    return lookups.select("lookup_id", estimate.alias("estimate"))


def _estimate_by_join(
    lookups: DataFrame, cells: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Join each lookup to the histories of its cells, which hold one prefix sum per batch."""
    cell_keys = ["feed", "row_no", "cell_no"]
    lookups = lookups.withColumn("feed", feed_join_key())
    cells = cells.withColumn("feed", feed_join_key())
    prefix_sum = F.sum("counter").over(
        Window.partitionBy(*cell_keys).orderBy("batch_time")
    )
    histories = materialize(
        cells.select(
            *cell_keys, F.struct("batch_time", prefix_sum.alias("total")).alias("entry")
        )
        .groupBy(*cell_keys)
        .agg(F.sort_array(F.collect_list("entry")).alias("history"))
        .select(*cell_keys, "history.batch_time", "history.total"),
        "cell-histories",
    )
    max_entries = histories.agg(F.max(F.size("total"))).first()[0] or 1

    hash_sql = ", ".join(
        row_hash.cell_sql("item") for row_hash in spec.hashes(COUNT_MIN)
    )
    probes = lookups.selectExpr(
        "*", f"posexplode(array({hash_sql})) AS (row_no, cell_no)"
    )
    joined = lookup_join(
        probes, histories, cell_keys, "left", payload_bytes=16 * max_entries
    )

    # Unrolled binary search: low and high end up as the number of entries before each bound.
    joined = joined.selectExpr(
        "*", "0 AS low", "if(to_time IS NULL, size(total), 0) AS high"
    )
    for step in (1 << bit for bit in reversed(range(max_entries.bit_length()))):
        for index_col, bound_col in (("low", "from_time"), ("high", "to_time")):
            increment_sql = f"if(get(batch_time, {index_col} + {step - 1}) < {bound_col}, {step}, 0)"
            joined = joined.withColumn(
                index_col, F.expr(f"{index_col} + {increment_sql}")
            )
    range_sum_sql = (
        "greatest(get(total, high - 1) - coalesce(get(total, low - 1), 0), 0)"
    )
    estimate = F.expr(f"min(if(item IS NULL, NULL, {range_sum_sql}))")
    return joined.groupBy("lookup_id").agg(estimate.alias("estimate"))
