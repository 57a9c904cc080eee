"""Training jobs that save their checkpoints, models or summaries."""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.moments import fair_centers
from fairstream.operators.assignment import as_centers
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.summary import summarize
from fairstream.operators.training import (
    FAIR,
    TrainingConfig,
    compute_moments,
    score_all,
    train_all,
)
from fairstream.sources.batch_table import BatchTable
from fairstream.sources.centers import (
    CENTERS_SCHEMA,
    to_center_records,
    collect_centers,
)
from fairstream.sources.storage import create_dataframe, publish

# Restarts whose fair objective is within this factor of the minimum are treated as tied for best.
BEST_COST_TOLERANCE_FACTOR = 1.000001


def train_fair_with_checkpoints(
    blocks: PointBlocks, initial_centers: np.ndarray, steps: int, folder: str
) -> DataFrame:
    """Train up to step ``steps``, checkpointing the centres and their ``phi`` after every step.

    Rerunning on the same folder resumes from the last complete checkpoint.
    Returns the checkpoint history, where ``step_no`` 0 holds the initial centres.
    """
    spark = blocks.spark
    centers = as_centers(initial_centers)
    schema = f"step_no int, {CENTERS_SCHEMA}, phi double"
    history = BatchTable(
        spark, folder, schema, settings=json.dumps({"start": centers.tolist()})
    )
    remaining_steps = range(history.next_batch, require_int("steps", steps, 0) + 1)
    if remaining_steps and remaining_steps.start > 0:
        checkpoint_centers = collect_centers(
            history.read().where(F.col("step_no") == remaining_steps.start - 1)
        )
        centers = fair_centers(compute_moments(blocks, checkpoint_centers))
    for step_no in remaining_steps:
        moments = compute_moments(blocks, centers)
        records = to_center_records(centers, step_no=step_no, phi=moments.phi)
        history.add(step_no, create_dataframe(spark, records, schema).coalesce(1))
        centers = fair_centers(moments)
    return history.read()


def train_fair_with_restarts(
    blocks: PointBlocks,
    initializations: Mapping[str, np.ndarray],
    steps: int,
    folder: str,
) -> DataFrame:
    """Train a fair model per named initialization, save the best centres and return all costs."""
    spark = blocks.spark
    models = train_all(
        blocks,
        {
            name: TrainingConfig(FAIR, start, steps)
            for name, start in initializations.items()
        },
    )
    runs = [
        {"set_name": name, **scores}
        for name, scores in score_all(blocks, models).items()
    ]
    if runs:
        best_run = min(runs, key=lambda run: run["phi"])
        records = to_center_records(models[best_run["set_name"]].centers, **best_run)
        publish(
            create_dataframe(
                spark, records, f"set_name string, {CENTERS_SCHEMA}"
            ).coalesce(1),
            folder,
        )
        runs = [
            run
            | {"is_best": run["phi"] <= BEST_COST_TOLERANCE_FACTOR * best_run["phi"]}
            for run in runs
        ]
    schema = (
        "set_name string, cost_a double, cost_b double, phi double, is_best boolean"
    )
    return create_dataframe(spark, runs, schema)


def train_fair_on_summary(
    blocks: PointBlocks,
    initial_centers: np.ndarray,
    steps: int,
    size: int,
    seed: int,
    folder: str,
) -> DataFrame:
    """Save a summary of at most ``size`` points, train on it, and score the centres on all points.

    The number of passes over the points does not depend on ``steps``.
    """
    spark = blocks.spark
    summary = summarize(blocks, size, seed)
    publish(summary.to_frame(spark).coalesce(1), folder)
    centers = summary.train(FAIR, initial_centers, steps)
    scores = compute_moments(blocks, centers).scores()
    records = to_center_records(centers, summary_size=len(summary.weights), **scores)
    schema = (
        f"{CENTERS_SCHEMA}, n_a bigint, n_b bigint, summary_size bigint, phi double"
    )
    return create_dataframe(spark, records, schema)
