"""Exact Hamming-distance search over 64-bit fingerprints using multi-index hashing.

Fingerprints are split into segments, each with a search radius, such that any pair within the
maximum distance is within the radius in at least one segment. Each segment has a table of all
fingerprints, which is probed with every value in the Hamming ball around a query's segment value
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Each table is sharded by its segment's leading bits. Spark enumerates flips of those bits and sends
a probe to each shard that intersects the ball. The shard's task enumerates the remaining flips.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.llm.components import EDGE_SCHEMA, contract_to_stars
from fairstream.operators.joins import lookup_join
from fairstream.sources.storage import materialize

BITS = 64

# Approximate per-task limit on table entries, and on probes. Larger shards are split into tiles.
TILE_ROWS = 1 << 16

# Approximate number of candidate matches verified per batch.
MATCHES_IN_MEMORY = 1 << 19


@dataclass(frozen=True)
class Segment:
    """A bit range starting at ``shift``: ``local_bits`` low bits, then ``shard_bits`` high bits."""

    shift: int
    local_bits: int
    shard_bits: int
    radius: int


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` should be a materialized table of distinct ``fingerprint`` values. Each task
    returns a spanning forest of its verified pairs, so the edge count of a dense component is
    linear in its size rather than quadratic.
    """
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    segments = plan_segments(fingerprints_df.count(), max_distance, n_partitions)
    entries_df = reduce(
        DataFrame.union,
        (
            _build_segment_entries(fingerprints_df, *indexed_segment)
            for indexed_segment in enumerate(segments)
        ),
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        node, parent = _find_tile_edges(
            tile, segments[tile["segment"][0].as_py()], max_distance
        )
        return pa.table({"node": node, "parent": parent})

    tiles = _split_skewed_shards(entries_df).groupBy(
        "segment", "shard", "table_part", "probe_part"
    )
    return tiles.applyInArrow(find_edges, EDGE_SCHEMA)


def plan_segments(size: int, max_distance: int, n_partitions: int) -> list[Segment]:
    """Choose segments of about log2(size) bits, so that each probe has few false positives.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``. A pair outside the radius
    in every segment therefore exceeds ``max_distance``, regardless of the number of segments.
    """
    n_segments = max(2, min(round(BITS / math.log2(size + 2)), max_distance // 2 + 1))
    max_shard_bits = math.ceil(math.log2(max(2 * n_partitions, 4 * size / TILE_ROWS)))
    segments, shift = [], 0
    for segment_id in range(min(n_segments, max_distance + 1)):
        width = len(range(segment_id, BITS, n_segments))
        radius = len(range(segment_id, max_distance + 1, n_segments)) - 1
        shard_bits = min(max_shard_bits, width)
        segments.append(Segment(shift, width - shard_bits, shard_bits, radius))
        shift += width
    return segments


def hamming_ball(n_bits: int, radius: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for n_flips in range(radius + 1)
        for set_bits in itertools.combinations(range(n_bits), n_flips)
    ]


def _build_segment_entries(
    fingerprints_df: DataFrame, segment_id: int, segment: Segment
) -> DataFrame:
    """Build a segment's table entries (null ``flips_left``) and probes, keyed by shard."""
    leading_bits = F.shiftrightunsigned(
        "fingerprint", segment.shift + segment.local_bits
    )
    source_shard = leading_bits.bitwiseAND((1 << segment.shard_bits) - 1)
    masks = F.lit(
        np.array(hamming_ball(segment.shard_bits, segment.radius), dtype=np.int64)
    )
    mask = F.col("mask")
    target_shard = source_shard.bitwiseXOR(F.coalesce(mask, F.lit(0)))
    # Distance is symmetric, so each pair of neighbouring shards is probed in one direction only.
    should_emit = F.xxhash64(source_shard, mask) <= F.xxhash64(target_shard, mask)
    return (
        fingerprints_df.withColumn("mask", F.explode(F.array_append(masks, None)))
        .where(should_emit)
        .select(
            F.lit(segment_id).alias("segment"),
            target_shard.alias("shard"),
            "fingerprint",
            (segment.radius - F.bit_count(mask)).alias("flips_left"),
        )
    )


def _split_skewed_shards(entries_df: DataFrame) -> DataFrame:
    """Salt skewed shards into tiles, pairing each table part with each probe part exactly once."""
    is_probe = F.col("flips_left").isNotNull()
    part_counts_df = entries_df.groupBy("segment", "shard").agg(
        F.ceil(F.count_if(~is_probe) / TILE_ROWS).alias("table_parts"),
        F.ceil(F.count_if(is_probe) / TILE_ROWS).alias("probe_parts"),
    )
    skewed_df = materialize(
        part_counts_df.where(F.greatest("table_parts", "probe_parts") > 1), "shards"
    )

    def explode_salts(count_column: str, is_salted_side: Column) -> Column:
        n_parts = F.greatest(count_column, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), n_parts))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(F.sequence(F.lit(0), n_parts - 1))
        )

    return (
        lookup_join(entries_df, skewed_df, ["segment", "shard"], "left")
        .withColumn("table_part", explode_salts("table_parts", ~is_probe))
        .withColumn("probe_part", explode_salts("probe_parts", is_probe))
        .drop("table_parts", "probe_parts")
    )


def _find_tile_edges(tile: pa.Table, segment: Segment, max_distance: int) -> np.ndarray:
    """Return a spanning forest of the near-duplicate pairs of a tile's probes and table entries.

    A large component of near-duplicates would produce many redundant matches. Most of it is
    connected in a cheap first pass, and comparisons between those members are then skipped.
    """
    fingerprints = tile["fingerprint"].to_numpy()
    keys = (fingerprints >> segment.shift) & ((1 << segment.local_bits) - 1)
    order = np.argsort(keys)
    fingerprints = fingerprints[order]
    keys = keys[order]
    flips_left = tile["flips_left"].fill_null(-1).to_numpy()[order]
    edges = _find_largest_neighbor_component(fingerprints, max_distance)
    is_entry = flips_left < 0
    in_component = np.isin(fingerprints, edges)

    for can_probe, in_table in (
        (~in_component, is_entry),
        (in_component, is_entry & ~in_component),
    ):
        table = fingerprints[in_table]
        table_keys = keys[in_table]
        for mask in hamming_ball(segment.local_bits, segment.radius):
            is_probe = can_probe & (flips_left >= mask.bit_count())
            probes = fingerprints[is_probe]
            for probe_idx, entry_idx in _iter_key_matches(
                keys[is_probe] ^ mask, table_keys
            ):
                edges = np.hstack(
                    [
                        edges,
                        _verified(probes[probe_idx], table[entry_idx], max_distance),
                    ]
                )
                if edges.shape[1] > MATCHES_IN_MEMORY:
                    edges = contract_to_stars(edges)
    return contract_to_stars(edges)


def _find_largest_neighbor_component(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the largest component's edges from a sorted-neighbour search over byte rotations."""
    distinct = np.unique(fingerprints)
    edge_batches = []
    for rotation in range(8):
        rotated = np.roll(distinct.view(np.uint8).reshape(-1, 8), rotation, axis=1)
        ordered = distinct[np.argsort(rotated.view(np.uint64).ravel())]
        edge_batches += (
            _verified(ordered[lag:], ordered[:-lag], max_distance) for lag in (1, 2)
        )
    edges = contract_to_stars(np.hstack(edge_batches))
    roots, sizes = np.unique(edges[1], return_counts=True)
    return edges[:, edges[1] == roots[sizes.argmax()]] if len(roots) else edges


def _verified(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the non-identical pairs whose full Hamming distance is at most ``max_distance``."""
    distance = np.bitwise_count((left ^ right).view(np.uint64))
    is_near_duplicate = (distance > 0) & (distance <= max_distance)
    return np.stack([left[is_near_duplicate], right[is_near_duplicate]])


def _iter_key_matches(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs where ``probe_keys`` and ``sorted_keys`` have equal values."""
    starts = np.searchsorted(sorted_keys, probe_keys, "left")
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    cumulative_counts = np.cumsum(counts)
    n_matches = counts.sum()
    for batch_start in range(0, n_matches, MATCHES_IN_MEMORY):
        match_idx = np.arange(
            batch_start, min(batch_start + MATCHES_IN_MEMORY, n_matches)
        )
        probe_idx = np.searchsorted(cumulative_counts, match_idx, "right")
        yield probe_idx, starts[probe_idx] + match_idx - (
            cumulative_counts[probe_idx] - counts[probe_idx]
        )
