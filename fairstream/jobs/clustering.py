"""Jobs that run a fairness audit or compare standard and fair k-means on CSV point files."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.functions.moments import Moments
from fairstream.functions.vectors import A, B
from fairstream.operators.audit import COSTS_SCHEMA, SIZES_SCHEMA
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.seeding import seed_centers
from fairstream.operators.training import (
    FAIR,
    CONVERGENCE_TOLERANCE,
    STANDARD,
    TrainingConfig,
    compute_moments,
    compute_all_moments,
    train,
    train_both,
)
from fairstream.sources.centers import to_center_records
from fairstream.sources.point_files import accepted, read_point_lines
from fairstream.sources.storage import create_dataframe
from fairstream.sources.synthetic import (
    MINORITY_PERCENT,
    generate_point_files,
    ring_centers,
)

log = logging.getLogger(__name__)

CENTER_COLUMNS = "cluster_no int, start_center array<double>, center array<double>"
SIZE_COLUMNS = f"n bigint, {SIZES_SCHEMA}"


class Report(NamedTuple):
    """A job's result table and its human-readable summary."""

    table: DataFrame
    text: str


class _ClusteringInput(NamedTuple):
    """The loaded points, initial centres and report header lines."""

    blocks: PointBlocks
    start: np.ndarray
    lines: list[str]


def audit_point_files(
    spark: SparkSession,
    path: str,
    partitions: int | None,
    k: int,
    steps: int,
    seed: int = 0,
    dim: int | None = None,
) -> Report:
    """Cluster all points with standard k-means and report fairness metrics for groups A and B.

    The table has one row per cluster, with its group counts and the overall ``delta`` and ``phi``.
    """
    records = []
    with _load_clustering_input(spark, path, partitions, k, steps, seed, dim) as (
        blocks,
        initial_centers,
        lines,
    ):
        if len(initial_centers):
            model = train(
                blocks,
                TrainingConfig(STANDARD, initial_centers, steps, CONVERGENCE_TOLERANCE),
            )
            moments = compute_moments(blocks, model.centers)
            records = _build_cluster_records(initial_centers, moments)
            lines += [
                "Points: N = {n}, NA = {n_a}, NB = {n_b}".format(**records[0]),
                "Standard objective = {delta:.6f}, fair objective = {phi:.6f}".format(
                    **records[0]
                ),
                *_describe_clusters(moments),
            ]
    schema = (
        f"{CENTER_COLUMNS}, cluster_a bigint, cluster_b bigint, {SIZE_COLUMNS}, "
        "delta double, phi double"
    )
    return make_report(create_dataframe(spark, records, schema), lines)


def compare_on_point_files(
    spark: SparkSession,
    path: str,
    partitions: int | None,
    k: int,
    steps: int,
    seed: int = 0,
    dim: int | None = None,
) -> Report:
    """Compare the fair objectives of standard and fair k-means from the same initial centres.

    The table has one row per method and cluster. Each method is trained and scored separately so
    that the reported timings are comparable. Fair training uses only the points labelled A or B.
    """
    records = []
    with _load_clustering_input(spark, path, partitions, k, steps, seed, dim) as (
        blocks,
        initial_centers,
        lines,
    ):
        configs = [
            TrainingConfig(STANDARD, initial_centers, steps, CONVERGENCE_TOLERANCE),
            TrainingConfig(FAIR, initial_centers, steps),
        ]
        for config in configs if len(initial_centers) else []:
            started_at = time.perf_counter()
            model = train(blocks, config)
            trained_at = time.perf_counter()
            moments = compute_moments(blocks, model.centers)
            scored_at = time.perf_counter()
            records += _build_cluster_records(
                initial_centers, moments, method=config.method
            )
            lines.append(
                f"Method {config.method}: fair objective = {moments.phi:.6f}, "
                f"training = {1000 * (trained_at - started_at):.0f} ms, "
                f"scoring = {1000 * (scored_at - trained_at):.0f} ms"
            )
            lines += _describe_clusters(moments)
    if records:
        lines.append("Points: N = {n}, NA = {n_a}, NB = {n_b}".format(**records[0]))
    schema = f"method string, {CENTER_COLUMNS}, {SIZE_COLUMNS}, phi double"
    return make_report(create_dataframe(spark, records, schema), lines)


def compare_on_ring(
    spark: SparkSession,
    folder: str,
    n: int,
    k: int,
    steps: int,
    seed: int = 0,
    minority_percent: float = MINORITY_PERCENT,
) -> Report:
    """Write a synthetic ring dataset to ``folder`` and train both methods from its true centres.

    The table has one row per method with both groups' costs; the text also lists the centres.
    """
    files = generate_point_files(spark, n, k, seed, folder, minority_percent)
    parsed_df, dim = read_point_lines(spark, files, dim=2)
    with PointBlocks.pack(parsed_df.where(accepted()), dim).cached() as blocks:
        models = train_both(blocks, ring_centers(k), steps)
        moments_by_method = compute_all_moments(
            blocks, {method: model.centers for method, model in models.items()}
        )
    records, lines = [], []
    for method, moments in moments_by_method.items():
        records.append({"method": method, **moments.scores()})
        heading = "Method {method}: cost of A = {cost_a:.6f}, cost of B = {cost_b:.6f}"
        lines += [heading.format(**records[-1]), *_describe_clusters(moments)]
    schema = f"method string, {SIZES_SCHEMA}, {COSTS_SCHEMA}"
    return make_report(create_dataframe(spark, records, schema), lines)


def compare_by_minority_share(
    spark: SparkSession,
    folder: str,
    n: int,
    k: int,
    steps: int,
    percents: Sequence[int],
    seed: int,
) -> DataFrame:
    """Run ``compare_on_ring`` in a separate subfolder for each group B percentage (``b_pct``)."""

    def run_comparison(percent: int) -> DataFrame:
        report = compare_on_ring(
            spark, f"{folder}/minority-{percent}", n, k, steps, seed, percent
        )
        return report.table.select(F.lit(percent).alias("b_pct"), "*")

    return reduce(DataFrame.union, map(run_comparison, percents))


def _describe_clusters(moments: Moments) -> list[str]:
    """Format one report line per cluster, with its centre and group counts."""
    return [
        f"Cluster {cluster_no}: centre = ({', '.join(f'{value:.6f}' for value in center)}), "
        f"A = {counts[A]:.0f}, B = {counts[B]:.0f}"
        for cluster_no, (center, counts) in enumerate(
            zip(moments.centers, moments.counts)
        )
    ]


@contextmanager
def _load_clustering_input(
    spark: SparkSession,
    path: str,
    partitions: int | None,
    k: int,
    steps: int,
    seed: int,
    dim: int | None,
) -> Iterator[_ClusteringInput]:
    require_int("k", k)
    require_int("steps", steps, 0)
    parsed_df, dim = read_point_lines(spark, path, dim, partitions)
    points_df = parsed_df.withColumn("features", F.when(accepted(), F.col("features")))
    with PointBlocks.pack(points_df, dim).cached() as blocks:
        lines = [
            f"Input = {path}, L = {partitions or 'as read'}, K = {k}, M = {steps}, seed = {seed}",
            f"Dimension = {dim}, skipped lines = {blocks.n_skipped}",
        ]
        yield _ClusteringInput(blocks, seed_centers(blocks, k, seed), lines)


def _build_cluster_records(
    initial_centers: np.ndarray, moments: Moments, **common_fields: object
) -> list[dict]:
    scores = moments.scores()
    records = to_center_records(
        moments.centers, n=scores["n_a"] + scores["n_b"], **scores, **common_fields
    )
    return [
        record
        | {
            "start_center": initial_center,
            "cluster_a": int(counts[A]),
            "cluster_b": int(counts[B]),
        }
        for record, initial_center, counts in zip(
            records, initial_centers, moments.counts
        )
    ]


def make_report(table: DataFrame, lines: list[str]) -> Report:
    """Log ``lines`` and return them with ``table`` as a ``Report``."""
    text = "\n".join(lines)
    log.info("%s", text)
    return Report(table, text)
