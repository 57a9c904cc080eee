"""Jobs that train a fair model on CSV point files and use it to label files in a separate run."""

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.vectors import TWO_GROUPS, in_group
from fairstream.jobs.clustering import Report, make_report
from fairstream.operators.assignment import as_centers, assign_nearest
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.seeding import seed_centers
from fairstream.operators.training import FAIR, TrainingConfig, train
from fairstream.sources.centers import (
    CENTERS_SCHEMA,
    to_center_records,
    collect_centers,
)
from fairstream.sources.point_files import accepted, read_point_lines
from fairstream.sources.storage import create_dataframe, load_table, save_table


def train_on_point_files(
    spark: SparkSession,
    path: str,
    model_folder: str,
    steps: int,
    *,
    k: int | None = None,
    seed: int = 0,
    start: np.ndarray | None = None,
    dim: int | None = None,
) -> Report:
    """Run exactly ``steps`` fair k-means iterations on groups A and B, and save the model.

    The initial centres are either ``start`` or ``k`` points sampled from groups A and B using
    ``seed``. The model and report include every centre at full precision, even for empty clusters.
    """
    if (k is None) == (start is None):
        raise ValueError("give either k or starting centres")
    if start is not None:
        dim = as_centers(start).shape[1]
    parsed_df, dim = read_point_lines(spark, path, dim)
    filtered_df = parsed_df.where(~accepted() | in_group(*TWO_GROUPS))
    points_df = filtered_df.withColumn(
        "features", F.when(accepted(), F.col("features"))
    )
    with PointBlocks.pack(points_df, dim).cached() as blocks:
        if start is None and not len(start := seed_centers(blocks, k, seed)):
            raise ValueError(f"{path} holds no points of group A or B")
        centers = train(blocks, TrainingConfig(FAIR, start, steps)).centers
        lines = [f"Input = {path}, M = {steps}, skipped lines = {blocks.n_skipped}"]
    model_df = save_table(
        create_dataframe(spark, to_center_records(centers), CENTERS_SCHEMA).coalesce(1),
        model_folder,
    )
    lines += (
        f"Cluster {cluster_no}: centre = {center}"
        for cluster_no, center in enumerate(centers.tolist())
    )
    return make_report(model_df, lines)


def label_point_files(
    spark: SparkSession, path: str, model_folder: str, output_folder: str
) -> Report:
    """Assign each point, in any group, to its nearest centre in a saved model and save the result.

    The table has ``file_name``, ``features``, ``grp``, ``cluster_no`` and ``dist2``.
    """
    centers = as_centers(collect_centers(load_table(spark, model_folder)))
    observation = Observation()
    parsed_df, _ = read_point_lines(spark, path, centers.shape[1])
    points_df = parsed_df.observe(
        observation, F.count_if(~accepted()).alias("skipped")
    ).where(accepted())
    labelled_df = assign_nearest(
        points_df.select("file_name", "features", "grp"), centers
    )
    table = save_table(labelled_df, output_folder)
    return make_report(
        table,
        [
            f"Labelled {path} into {output_folder}, skipped lines = {observation.get['skipped']}"
        ],
    )


def summarize_labels(labelled_df: DataFrame, model_folder: str) -> DataFrame:
    """Return the point count, mean cost and saved centre for each file, cluster and group."""
    grouped = labelled_df.groupBy("file_name", "cluster_no", "grp")
    stats_df = grouped.agg(F.count("*").alias("n"), F.avg("dist2").alias("cost"))
    model_df = load_table(labelled_df.sparkSession, model_folder)
    return stats_df.join(model_df, "cluster_no").select(*stats_df.columns, "center")
