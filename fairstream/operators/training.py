"""Train standard and fair k-means. Multiple models can share each pass over the points."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

import numpy as np

from fairstream.arguments import require_int
from fairstream.functions.geometry import NearestCenter
from fairstream.functions.moments import (
    Moments,
    fair_centers,
    lloyd_centers,
    sum_by_cluster,
)
from fairstream.operators.assignment import as_centers
from fairstream.operators.blocks import Block, PointBlocks

STANDARD = "standard"
FAIR = "fair"
UPDATES = {STANDARD: lloyd_centers, FAIR: fair_centers}
METHODS = tuple(UPDATES)

# Standard k-means has converged when no centre moves farther than this, as in MLlib.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for one model.

    Training runs for ``steps`` iterations, stopping early if no centre moves more than
    ``tolerance``.
    """

    method: str
    start: np.ndarray
    steps: int
    tolerance: float | None = None

    def __post_init__(self):
        if self.method not in UPDATES:
            raise ValueError(f"method must be one of {METHODS}, got {self.method!r}")
        require_int("steps", self.steps, 0)


@dataclass
class Model:
    """Trained centres and the moments at the start of each iteration."""

    centers: np.ndarray
    trace: list[Moments] = field(default_factory=list)

    @property
    def steps_run(self) -> int:
        """The number of completed iterations."""
        return len(self.trace)


def compute_all_moments(
    blocks: PointBlocks, center_sets: Mapping[Hashable, np.ndarray]
) -> dict[Hashable, Moments]:
    """Compute the moments of the points about each set of centres in a single pass."""
    center_arrays = [as_centers(centers) for centers in center_sets.values()]
    if any(centers.shape[1] != blocks.dim for centers in center_arrays):
        raise ValueError(f"centres must have {blocks.dim} coordinates, like the points")
    if not center_arrays:
        return {}
    assigners = [(NearestCenter(centers), len(centers)) for centers in center_arrays]
    n_groups = blocks.n_groups

    def aggregate_block(block: Block) -> np.ndarray:
        sums = []
        for nearest, k in assigners:
            clusters, offsets = nearest(block.coords)
            sums.append(
                sum_by_cluster(offsets, clusters, block.groups, k, n_groups=n_groups)
            )
        return np.concatenate(sums).ravel()

    end_indices = np.cumsum([len(centers) for centers in center_arrays])
    shape = (end_indices[-1], n_groups, blocks.dim + 2)
    totals = blocks.total(aggregate_block, int(np.prod(shape))).reshape(shape)
    return dict(
        zip(
            center_sets, map(Moments, center_arrays, np.split(totals, end_indices[:-1]))
        )
    )


def compute_moments(blocks: PointBlocks, centers: np.ndarray) -> Moments:
    """Compute the moments of the points about one set of centres."""
    return compute_all_moments(blocks, {None: centers})[None]


def train_all(
    blocks: PointBlocks, configs: Mapping[Hashable, TrainingConfig]
) -> dict[Hashable, Model]:
    """Train several independent models, with one pass over the points per iteration."""
    models = {name: Model(as_centers(config.start)) for name, config in configs.items()}
    while active_centers := {
        name: model.centers
        for name, model in models.items()
        if not _should_stop(model, configs[name])
    }:
        for name, moments in compute_all_moments(blocks, active_centers).items():
            models[name].trace.append(moments)
            models[name].centers = UPDATES[configs[name].method](moments)
    return models


def train(blocks: PointBlocks, config: TrainingConfig) -> Model:
    """Train one model."""
    return train_all(blocks, {None: config})[None]


def train_both(
    blocks: PointBlocks, initial_centers: np.ndarray, steps: int
) -> dict[str, Model]:
    """Train a standard and a fair model for exactly ``steps`` iterations, keyed by method."""
    return train_all(
        blocks,
        {method: TrainingConfig(method, initial_centers, steps) for method in METHODS},
    )


def score_all(
    blocks: PointBlocks, models: Mapping[Hashable, Model]
) -> dict[Hashable, dict]:
    """Compute ``Moments.scores`` for each model's final centres in a single pass over ``blocks``."""
    model_moments = compute_all_moments(
        blocks, {name: model.centers for name, model in models.items()}
    )
    return {name: moments.scores() for name, moments in model_moments.items()}


def _should_stop(model: Model, config: TrainingConfig) -> bool:
    if model.steps_run >= config.steps:
        return True
    if config.tolerance is None or not model.trace:
        return False
    center_shifts = np.linalg.norm(model.centers - model.trace[-1].centers, axis=1)
    return bool(center_shifts.max() <= config.tolerance)
