"""Summarize a large dataset as a small set of weighted points for fast model training."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fairstream.arguments import require_int
from fairstream.functions.geometry import NearestCenter
from fairstream.functions.moments import Moments, sum_by_cluster
from fairstream.functions.vectors import GROUP_A, GROUP_B, A, B
from fairstream.operators.assignment import as_centers
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.seeding import sample_candidates
from fairstream.operators.training import UPDATES, compute_moments
from fairstream.sources.storage import create_dataframe

MAX_SUMMARY_SIZE = 100_000


class Summary(NamedTuple):
    """Weighted points, each the mean of one group's points in one micro-cluster.

    ``scatter`` is the sum of those points' squared distances to their mean. Adding it makes a cost
    computed on the summary exact whenever each micro-cluster's points share a nearest centre.
    """

    means: np.ndarray
    groups: np.ndarray
    weights: np.ndarray
    scatter: np.ndarray

    def moments(self, centers: np.ndarray) -> Moments:
        """Compute the full dataset's moments, assuming no micro-cluster is split across centres."""
        clusters, offsets = NearestCenter(centers)(self.means.T)
        totals = sum_by_cluster(
            offsets, clusters, self.groups, len(centers), self.weights
        )
        np.add.at(totals[..., 1], (clusters, self.groups), self.scatter)
        return Moments(centers, totals)

    def train(self, method: str, initial_centers: np.ndarray, steps: int) -> np.ndarray:
        """Return the centres after ``steps`` training iterations on the summary alone."""
        centers = as_centers(initial_centers)
        for _ in range(require_int("steps", steps, 0)):
            centers = UPDATES[method](self.moments(centers))
        return centers

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the summary to a DataFrame of weighted, labelled points."""
        labels = {A: GROUP_A, B: GROUP_B}
        records = (
            {
                "features": mean,
                "grp": labels[group],
                "weight": int(weight),
                "scatter": scatter,
            }
            for mean, group, weight, scatter in zip(*self)
        )
        schema = "features array<double>, grp string, weight bigint, scatter double"
        return create_dataframe(spark, records, schema)


def summarize(blocks: PointBlocks, size: int, seed: int) -> Summary:
    """Reduce all A and B points to at most ``size`` points; a group's weights sum to its count."""
    if require_int("size", size, 2) > MAX_SUMMARY_SIZE:
        raise ValueError(f"size must be at most {MAX_SUMMARY_SIZE}, got {size}")
    centers = sample_candidates(blocks, size // 2, seed)
    moments = compute_moments(
        blocks, centers if len(centers) else np.zeros((1, blocks.dim))
    )
    clusters, groups = np.nonzero(moments.counts[:, [A, B]])
    return Summary(
        moments.centers[clusters] + moments.mean_offsets[clusters, groups],
        groups,
        moments.counts[clusters, groups],
        moments.scatter[clusters, groups],
    )
