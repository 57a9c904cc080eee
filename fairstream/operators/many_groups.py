"""Fair k-means for any number of groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fairstream.arguments import require_int
from fairstream.functions.moments import minimax_centers
from fairstream.functions.vectors import in_group
from fairstream.operators.assignment import as_centers
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.training import compute_moments
from fairstream.sources.centers import CENTERS_SCHEMA, to_center_records
from fairstream.sources.storage import create_dataframe

# A point's group index is stored in one signed byte.
MAX_LABELS = 127

HISTORY_SCHEMA = f"step_no int, {CENTERS_SCHEMA}, sizes array<bigint>, costs array<double>, phi double"


def train_for_groups(
    points: DataFrame, labels: Sequence[str], initial_centers: np.ndarray, steps: int
) -> DataFrame:
    """Minimise the maximum cost over the groups in ``labels``, ignoring all other points.

    Each step assigns the valid ``points`` in one pass, then computes the optimal centres for that
    assignment. Returns the centres at every ``step_no`` (0 for the initial centres), the groups'
    ``sizes`` and ``costs`` (0 if absent) in the order of ``labels``, and the maximum cost ``phi``.
    """
    if not 0 < len(labels) == len(set(labels)) <= MAX_LABELS:
        raise ValueError(f"expected 1 to {MAX_LABELS} different labels, got {labels!r}")
    centers, records = as_centers(initial_centers), []
    filtered_df = points.where(in_group(*labels))
    with PointBlocks.pack(
        filtered_df, centers.shape[1], labels=labels
    ).cached() as blocks:
        for step_no in range(require_int("steps", steps, 0) + 1):
            moments = compute_moments(blocks, centers)
            sizes, costs = (
                moments.counts.sum(axis=0)[:-1].astype(int),
                moments.group_costs[:-1],
            )
            records += to_center_records(
                centers, step_no=step_no, sizes=sizes, costs=costs, phi=costs.max()
            )
            centers = minimax_centers(moments)
    return create_dataframe(points.sparkSession, records, HISTORY_SCHEMA)
