"""Compare fair and standard clustering by training step, by cluster count and on holdout data."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstream.functions.vectors import GROUP_B, in_group
from fairstream.operators.assignment import assign_nearest
from fairstream.operators.audit import COSTS_SCHEMA, SIZES_SCHEMA, group_sizes
from fairstream.operators.balancing import assign_balanced, fit_balanced
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.training import (
    METHODS,
    CONVERGENCE_TOLERANCE,
    STANDARD,
    TrainingConfig,
    score_all,
    train,
    train_all,
    train_both,
)
from fairstream.sources.storage import create_dataframe


def compute_cost_trace(
    blocks: PointBlocks, initial_centers: np.ndarray, steps: int
) -> DataFrame:
    """Compute each method's costs at initialisation (``step_no`` 0) and after every step.

    Each step also scores its input centres, so the trace needs only one extra pass.
    """
    models = train_both(blocks, initial_centers, steps + 1)
    records = (
        {"method": method, "step_no": step_no, **moments.scores()}
        for method, model in models.items()
        for step_no, moments in enumerate(model.trace)
    )
    schema = f"method string, step_no int, delta double, {COSTS_SCHEMA}"
    return create_dataframe(blocks.spark, records, schema)


def compute_price_of_fairness(
    blocks: PointBlocks, center_sets: Mapping[str, np.ndarray], steps: int
) -> DataFrame:
    """Score both methods per initialisation; ``price`` is the fair-to-standard mean cost ratio."""
    configs = {
        (name, method): TrainingConfig(method, centers, steps)
        for name, centers in center_sets.items()
        for method in METHODS
    }
    records = {
        name: {"set_name": name, "k": len(centers)}
        for name, centers in center_sets.items()
    }
    for (name, method), scores in score_all(blocks, train_all(blocks, configs)).items():
        records[name] |= {
            f"{method}_delta": scores["delta"],
            f"{method}_phi": scores["phi"],
        }
    columns = ", ".join(
        f"{method}_delta double, {method}_phi double" for method in METHODS
    )
    scores_df = create_dataframe(
        blocks.spark, records.values(), f"set_name string, k int, {columns}"
    )
    return scores_df.withColumn("price", F.try_divide("fair_delta", "standard_delta"))


def compute_price_of_balance(
    points: DataFrame, blocks: PointBlocks, k: int, steps: int, seed: int
) -> DataFrame:
    """Compute cluster sizes, shares of B and mean costs with and without the balance constraint.

    ``blocks`` are the packed ``points``. Standard k-means starts from the balanced centres, so
    clusters with the same ``cluster_no`` correspond and show the effect of dropping the constraint.
    """
    balanced_model = fit_balanced(blocks, k, seed)
    baseline = train(
        blocks,
        TrainingConfig(STANDARD, balanced_model.centers, steps, CONVERGENCE_TOLERANCE),
    )
    balanced_df = assign_balanced(points, balanced_model, seed).withColumn(
        "method", F.lit("balanced")
    )
    standard_df = assign_nearest(points, baseline.centers).withColumn(
        "method", F.lit(STANDARD)
    )
    share_b = F.avg(in_group(GROUP_B).cast("int")).alias("share_b")
    grouped = balanced_df.unionByName(standard_df).groupBy("method", "cluster_no")
    return grouped.agg(*group_sizes(), share_b, F.avg("dist2").alias("cost"))


def compute_holdout_costs(
    train_blocks: PointBlocks,
    test_blocks: PointBlocks,
    initial_centers: np.ndarray,
    steps: int,
) -> DataFrame:
    """Train both methods on ``train_blocks`` and score them on the train and test sets."""
    models = train_both(train_blocks, initial_centers, steps)
    records = (
        {"method": method, "subset": subset, **scores}
        for subset, blocks in {"train": train_blocks, "test": test_blocks}.items()
        for method, scores in score_all(blocks, models).items()
    )
    schema = f"method string, subset string, {SIZES_SCHEMA}, {COSTS_SCHEMA}"
    return create_dataframe(train_blocks.spark, records, schema)
