"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.functions.batches import coalesce_batches
from fairstream.operators.joins import lookup_join
from fairstream.sources.storage import materialize

EDGE_SCHEMA = "node bigint, parent bigint"

# Number of edges a task contracts per batch.
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map nodes to their component's minimum, given edges from ``node`` to a smaller ``parent``.

    The result has one row per node, excluding each component's minimum. Each iteration contracts
    the edges within each partition, then redirects edges to their grandparents (pointer jumping).
    Edges are partitioned by their larger endpoint, so a large component's root is never a hot key.
    """
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = materialize(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA), "links"
        )
        unconverged_df = materialize(_find_unconverged_nodes(edges_df), "shortcuts")
        if unconverged_df.isEmpty():
            return edges_df
        edges_df = lookup_join(edges_df, unconverged_df, ["parent"], "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, MAX_EDGES_IN_MEMORY):
        node, parent = contract_to_stars(
            np.stack([column.to_numpy() for column in batch.columns])
        )
        yield pa.record_batch({"node": node, "parent": parent})


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and children."""
    children_df = edges_df.select(
        F.col("node").alias("member"), F.col("parent").alias("above")
    )
    parents_df = edges_df.select("parent", F.lit(None).cast("bigint"))
    role_count = F.count("above") + F.max(F.col("above").isNull().cast("int"))
    return (
        children_df.union(parents_df)
        .groupBy("member")
        .agg(F.min("above").alias("grandparent"), role_count.alias("roles"))
        .where(F.col("roles") > 1)
        .select(F.col("member").alias("parent"), "grandparent")
    )
