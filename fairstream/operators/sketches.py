"""Build and merge Count-Min sketches and Count Sketches, stored as sparse tables of cells.

A ``cells`` table has the grouping columns, ``sketch`` (the kind), ``row_no``, ``cell_no`` and
``counter``; a missing cell is 0. Both kinds are linear: an item's total count can be applied in one
update, and sketches with the same spec are merged by summing their cells.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.functions.batches import coalesce_batches, factorize_groups
from fairstream.functions.hashing import (
    SKETCH_KINDS,
    PREFIXES,
    RowHash,
    SketchSpec,
    list_row_hashes,
    structs_sql,
)
from fairstream.operators.frequencies import FEED_KEYS

CELL = ("sketch", "row_no", "cell_no")

# For primes up to this value, pre-aggregate items by residue, since the hashes depend only on it.
MAX_RESIDUES = 1 << 16

# Number of items a task sketches at a time, and the maximum dense array size per sketch row.
ITEMS_PER_CHUNK = 500_000
MAX_DENSE_CELLS = 4_000_000


def build_sketches(
    items: DataFrame,
    spec: SketchSpec,
    by: Sequence[str] = FEED_KEYS,
    kinds: Sequence[str] = SKETCH_KINDS,
) -> DataFrame:
    """Build one sketch per group and kind, weighting rows by ``freq`` if present, otherwise by 1.

    Items are sketched map-side, so the shuffle is bounded by the size of the sketches.
    """
    return build_many(items, [spec], by, kinds).drop("spec_no")


def build_many(
    items: DataFrame,
    specs: Sequence[SketchSpec],
    by: Sequence[str] = FEED_KEYS,
    kinds: Sequence[str] = SKETCH_KINDS,
    cells_of: np.ndarray | None = None,
) -> DataFrame:
    """Build sketches for several specs in one pass, with each spec's index in ``spec_no``.

    If given, ``cells_of`` lists the only items that will be estimated; all other cells are dropped.
    """
    labels_by_hash = defaultdict(list)
    for label, row_hash in list_row_hashes(specs, kinds):
        labels_by_hash[row_hash].append(label)
    hashes = list(labels_by_hash)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, ITEMS_PER_CHUNK):
            yield from _sketch_chunk(chunk, by, hashes, cells_of)

    weighted_items = _select_weighted_items(items, by, {spec.prime for spec in specs})
    schema = weighted_items.selectExpr(
        *by, "0L AS hash_no", "0L AS cell_no", "0L AS counter"
    ).schema
    labels_sql = (
        f"array({', '.join(map(structs_sql, labels_by_hash.values()))})[int(hash_no)]"
    )
    return (
        weighted_items.mapInArrow(sketch_partition, schema)
        .groupBy(*by, "hash_no", "cell_no")
        .agg(F.sum("counter").alias("counter"))
        .selectExpr(*by, f"inline({labels_sql})", "int(cell_no) AS cell_no", "counter")
    )


def merge_sketches(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge sketches with the same spec into one per group and kind by summing their counters."""
    return cells.groupBy(*by, *CELL).agg(F.sum("counter").alias("counter"))


def densify_sketches(
    cells: DataFrame,
    spec: SketchSpec,
    by: Sequence[str] = FEED_KEYS,
    kinds: Sequence[str] = SKETCH_KINDS,
) -> DataFrame:
    """Return ``cm_counter`` and/or ``cs_counter`` for every group, ``row_no`` and ``cell_no``."""
    groups = (
        cells.select(*by).distinct()
        if by
        else cells.sparkSession.range(0, 1, 1, 1).select()
    )
    grid = groups.selectExpr(
        "*",
        f"explode(sequence(0, {spec.depth - 1})) AS row_no",
        f"explode(sequence(0, {spec.width - 1})) AS cell_no",
    )
    counters = (
        F.expr(f"sum(if(sketch = '{kind}', counter, 0L)) AS {PREFIXES[kind]}_counter")
        for kind in kinds
    )
    padded = cells.unionByName(grid, allowMissingColumns=True)
    return padded.groupBy(*by, "row_no", "cell_no").agg(*counters)


def _select_weighted_items(
    items: DataFrame, by: Sequence[str], primes: set[int]
) -> DataFrame:
    freq = (F.col("freq") if "freq" in items.columns else F.lit(1)).cast("bigint")
    item = F.col("item").cast("bigint")
    if len(primes) == 1 and max(primes) <= MAX_RESIDUES:
        residue = F.pmod(item, F.lit(max(primes))).alias("item")
        return items.groupBy(*by, residue).agg(F.sum(freq).alias("freq"))
    return items.select(*by, item, freq.alias("freq"))


def _sketch_chunk(
    chunk: pa.RecordBatch,
    by: Sequence[str],
    hashes: Sequence[RowHash],
    cells_of: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the cells updated by a chunk of weighted items, one batch per sketch row."""
    groups, group_row_indices = factorize_groups(chunk, by)
    items = chunk["item"].to_numpy()
    freq = chunk["freq"].to_numpy()
    residue_sums = {
        prime: _sum_by_group_and_key(groups, items % prime, prime, freq)
        for prime in {h.prime for h in hashes}
    }
    for hash_no, row_hash in enumerate(hashes):
        group_ids, residues, weights = residue_sums[row_hash.prime]
        cells = _sum_by_group_and_key(
            group_ids,
            row_hash.cells(residues),
            row_hash.width,
            weights * row_hash.signs(residues),
        )
        if cells_of is not None:
            cells = cells[:, np.isin(cells[1], row_hash.cells(cells_of))]
        group_ids, cell_no, counter = cells
        group_keys = {
            name: chunk[name].take(group_row_indices[group_ids]) for name in by
        }
        cell_keys = {"hash_no": np.full_like(group_ids, hash_no), "cell_no": cell_no}
        yield pa.record_batch(group_keys | cell_keys | {"counter": counter})


def _sum_by_group_and_key(
    groups: np.ndarray, keys: np.ndarray, n_keys: int, values: np.ndarray
) -> np.ndarray:
    """Sum integers by group and key (below ``n_keys``), returning rows of groups, keys and sums."""
    slots = groups * n_keys + keys
    dense_size = (groups.max() + 1) * n_keys
    if dense_size <= min(MAX_DENSE_CELLS, 16 * len(slots)):
        unique_slots = np.flatnonzero(np.bincount(slots))
        totals = np.zeros(dense_size, dtype=np.int64)
        np.add.at(totals, slots, values)
        totals = totals[unique_slots]
    else:
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        totals = np.zeros(len(unique_slots), dtype=np.int64)
        np.add.at(totals, inverse, values)
    return np.stack([*np.divmod(unique_slots, n_keys), totals])
