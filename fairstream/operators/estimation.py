"""Estimate item frequencies from the sketches of each ``feed``.

``cm_estimate`` is the minimum of an item's Count-Min counters, and ``cs_estimate`` is the median of
its sign-adjusted Count Sketch counters. Both are null for a null item and 0 for an unknown feed. A
null feed is treated as a regular feed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.functions.hashing import (
    SKETCH_KINDS,
    COUNT_MIN,
    COUNT_SKETCH,
    PREFIXES,
    RowHash,
    SketchSpec,
    list_row_hashes,
    structs_sql,
)
from fairstream.operators.cell_index import (
    broadcast_index,
    feed_join_key,
    can_broadcast_index,
)
from fairstream.operators.joins import lookup_join
from fairstream.operators.sketches import CELL
from fairstream.sources.storage import checkpoint, materialize

ESTIMATE_COLUMNS = {kind: f"{prefix}_estimate" for kind, prefix in PREFIXES.items()}
ESTIMATE_TYPES = {COUNT_MIN: "bigint", COUNT_SKETCH: "double"}


def estimate(
    items: DataFrame,
    cells: DataFrame,
    spec: SketchSpec,
    kinds: Sequence[str] = SKETCH_KINDS,
) -> DataFrame:
    """Add frequency estimates for the ``feed`` and ``item`` of every row."""
    cells_with_spec = cells.withColumn("spec_no", F.lit(0))
    return estimate_many(items, cells_with_spec, [spec], kinds).drop("spec_no")


def estimate_many(
    items: DataFrame,
    cells: DataFrame,
    specs: Sequence[SketchSpec],
    kinds: Sequence[str] = SKETCH_KINDS,
) -> DataFrame:
    """Estimate frequencies from ``build_many`` cells, returning each row once per ``spec_no``.

    If the cells are small enough to broadcast, ``items`` is not shuffled. Otherwise the lookup keys
    are deduplicated and joined to their cells.
    """
    cells = checkpoint(cells.where(F.col("sketch").isin(*kinds)))
    estimate_fn = (
        _estimate_by_broadcast if can_broadcast_index(cells) else _estimate_by_join
    )
    result_df = estimate_fn(items, cells, specs, kinds)
    return result_df.select(
        *items.columns, "spec_no", *(ESTIMATE_COLUMNS[kind] for kind in kinds)
    )


def _estimate_by_broadcast(
    items: DataFrame,
    cells: DataFrame,
    specs: Sequence[SketchSpec],
    kinds: Sequence[str],
) -> DataFrame:
    depth = max(spec.depth for spec in specs)
    width = max(spec.width for spec in specs)

    def to_slot(spec_no, kind_no, row_no, cell_no):
        return ((spec_no * len(kinds) + kind_no) * depth + row_no) * width + cell_no

    kind_index = F.array_position(F.lit(list(kinds)), F.col("sketch")) - 1
    slots = to_slot(F.col("spec_no"), kind_index, F.col("row_no"), F.col("cell_no"))
    get_index = broadcast_index(cells, slots, to_slot(len(specs), 0, 0, 0))
    fields = ", ".join(
        f"{ESTIMATE_COLUMNS[kind]}: {ESTIMATE_TYPES[kind]}" for kind in kinds
    )

    @F.arrow_udf(f"array<struct<{fields}>>")
    def lookup_estimates(feed: pa.Array, item: pa.Array) -> pa.Array:
        index = get_index()
        feed_offsets = index.origins(feed)
        values = item.fill_null(0).to_numpy()
        null_mask = np.repeat(np.asarray(item.is_null()), len(specs))
        columns = []
        for kind_no, kind in enumerate(kinds):
            spec_estimates = []
            for spec_no, spec in enumerate(specs):
                row_estimates = [
                    index.at(
                        feed_offsets
                        + to_slot(spec_no, kind_no, row_no, row_hash.cells(values))
                    )
                    * row_hash.signs(values)
                    for row_no, row_hash in enumerate(spec.hashes(kind))
                ]
                spec_estimates.append(
                    (np.min if kind == COUNT_MIN else np.median)(row_estimates, axis=0)
                )
            columns.append(
                pa.array(np.column_stack(spec_estimates).ravel(), mask=null_mask)
            )
        estimates = pa.StructArray.from_arrays(
            columns, [ESTIMATE_COLUMNS[kind] for kind in kinds]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(item) + 1) * len(specs), estimates
        )

    exploded_estimates = F.posexplode(
        lookup_estimates("feed", F.col("item").cast("bigint"))
    )
    return items.select("*", exploded_estimates.alias("spec_no", "_answer")).select(
        "*", "_answer.*"
    )


def _estimate_by_join(
    items: DataFrame,
    cells: DataFrame,
    specs: Sequence[SketchSpec],
    kinds: Sequence[str],
) -> DataFrame:
    join_keys = ["_feed", "item", "spec_no"]
    items = items.withColumn("_feed", feed_join_key())
    cells = cells.withColumn("_feed", feed_join_key())
    hashes = structs_sql(
        label | row_hash._asdict() for label, row_hash in list_row_hashes(specs, kinds)
    )
    row_hash = RowHash(*RowHash._fields)
    probes_df = (
        items.select("_feed", "item")
        .dropna()
        .distinct()
        .selectExpr("*", f"inline({hashes})")
        .selectExpr(
            "*",
            f"{row_hash.cell_sql('item')} AS cell_no",
            f"{row_hash.sign_sql('item')} AS sign",
        )
    )
    agg_exprs = []
    for kind in kinds:
        row_estimate = F.when(
            F.col("sketch") == kind, F.col("sign") * F.coalesce("counter", F.lit(0))
        )
        agg_exprs.append(
            (F.min if kind == COUNT_MIN else F.median)(row_estimate).alias(
                ESTIMATE_COLUMNS[kind]
            )
        )
    joined_df = probes_df.join(cells, ["_feed", "spec_no", *CELL], "left")
    estimates_df = materialize(
        joined_df.groupBy(*join_keys).agg(*agg_exprs), "estimates"
    )
    items_by_spec = items.selectExpr(
        "*", f"explode(sequence(0, {len(specs) - 1})) AS spec_no"
    )
    return lookup_join(items_by_spec, estimates_df, join_keys, "left")
