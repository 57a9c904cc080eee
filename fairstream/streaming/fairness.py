"""Monitor and incrementally update a fair clustering over a stream of labelled points."""

import logging
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.moments import fair_centers
from fairstream.operators.assignment import as_centers, assign_nearest
from fairstream.operators.audit import COSTS_SCHEMA, SIZES_SCHEMA, group_costs
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.points import filter_two_group_points
from fairstream.operators.training import compute_moments
from fairstream.sources.batch_table import BatchTable, latest_by
from fairstream.sources.centers import (
    CENTERS_SCHEMA,
    to_center_records,
    collect_centers,
)
from fairstream.sources.storage import create_dataframe
from fairstream.streaming.job import AggregateJob, StreamJob

log = logging.getLogger(__name__)


class FairnessMonitor(AggregateJob):
    """Tracks each group's clustering cost against fixed centres, by observation date."""

    def __init__(self, spark: SparkSession, folder: str, centers: np.ndarray):
        self._centers = as_centers(centers)
        schema = f"observed_day date, {SIZES_SCHEMA}, {COSTS_SCHEMA}"
        super().__init__(
            spark, folder, "observed_day", schema, centers=self._centers.tolist()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped_df = stream.where(F.col("observed_at").isNotNull())
        points = filter_two_group_points(timestamped_df, self._centers.shape[1])
        observed_day = F.col("observed_at").cast("date").alias("observed_day")
        return group_costs(assign_nearest(points, self._centers), observed_day)


class FairRefresh(StreamJob):
    """Runs one fair k-means step per daily load, using only that load's points.

    A load consists of all points with the same ``load_date``. The latest load stays open: if more
    points arrive, its step is recomputed over the full load from the previous centres. Late points
    for older dates are quarantined, because later steps already depend on those dates' results.
    """

    ordered_by = ("load_date",)

    def __init__(self, spark: SparkSession, folder: str, start: np.ndarray):
        self._start = as_centers(start)
        super().__init__(spark, folder, start=self._start.tolist())
        blocks_schema = (
            "coords binary, groups binary, ids binary, skipped bigint, load_date date"
        )
        self._open = self._table(
            "open", blocks_schema, _filter_latest_load_date, bounded=True
        )
        self._quarantine = self._table(
            "quarantine",
            "point_id bigint, features array<double>, grp string, load_date date",
        )
        # Each step is saved as it completes, so steps are numbered independently of micro-batches.
        self._schema = (
            f"load_date date, {CENTERS_SCHEMA}, phi_before double, phi_after double, "
            "batch_no bigint, revision bigint"
        )
        self._steps = BatchTable(
            spark,
            f"{folder}/centers",
            self._schema,
            latest_by("load_date"),
            self._settings,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = filter_two_group_points(stream, self._start.shape[1])
        return points.select(*self._quarantine.schema.names)

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        open_load_df = self._open.read(before=batch_no)
        open_date = open_load_df.agg(F.max("load_date")).first()[0] or date.min
        blocks = PointBlocks.pack(batch, self._start.shape[1], "load_date").saved()
        load_dates = blocks.parts()
        late_dates = [load_date for load_date in load_dates if load_date < open_date]
        if late_dates:
            log.warning(
                "quarantining points of %s, which came after those of %s",
                late_dates,
                open_date,
            )
        self._quarantine.add(batch_no, batch.where(F.col("load_date").isin(late_dates)))

        load_dates, all_blocks = load_dates[len(late_dates) :], blocks
        if open_date in load_dates:
            all_blocks = replace(
                blocks, frame=blocks.frame.unionByName(open_load_df), max_blocks=None
            )
        self._take_steps(all_blocks, load_dates, batch_no)
        self._open.add(
            batch_no, blocks.frame.where(F.col("load_date").isin(load_dates[-1:]))
        )

    def history(self) -> DataFrame:
        """Return each load's updated centres and its fair objective before and after the step."""
        return self._steps.read().drop("batch_no", "revision")

    def quarantine(self) -> DataFrame:
        """Return the late points that arrived after a newer load."""
        return self._read(self._quarantine)

    def _take_steps(
        self, blocks: PointBlocks, load_dates: list[date], batch_no: int
    ) -> None:
        """Run one step per load date, skipping dates saved by a previous attempt at this batch."""
        steps_df = self._steps.read()
        last_saved_date = (
            steps_df.where(F.col("batch_no") == batch_no)
            .agg(F.max("load_date"))
            .first()[0]
        )
        load_dates = [
            load_date
            for load_date in load_dates
            if load_date > (last_saved_date or date.min)
        ]
        if not load_dates:
            return
        centers = collect_centers(
            _filter_latest_load_date(steps_df.where(F.col("load_date") < load_dates[0]))
        )
        for load_date in load_dates:
            daily_blocks = blocks.where(F.col("load_date") == load_date)
            moments_before = compute_moments(
                daily_blocks, centers if len(centers) else self._start
            )
            centers = fair_centers(moments_before)
            revision = self._steps.next_batch
            records = to_center_records(
                centers,
                load_date=load_date,
                phi_before=moments_before.phi,
                phi_after=compute_moments(daily_blocks, centers).phi,
                batch_no=batch_no,
                revision=revision,
            )
            self._steps.add(
                revision,
                create_dataframe(self.spark, records, self._schema).coalesce(1),
            )


def _filter_latest_load_date(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("load_date") == rows.agg(F.max("load_date")).scalar())
