"""Streaming jobs that parse text lines into typed tables and quarantine malformed lines.

Each micro-batch is read and parsed once. A single write routes its rows to the ``content=accepted``
and ``content=quarantine`` partitions. Only the quarantine partition retains the raw lines.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.functions.parsing import with_parsed_items, with_parsed_points
from fairstream.operators.assignment import as_centers, assign_nearest
from fairstream.sources.point_files import accepted
from fairstream.sources.tables import SCHEMAS
from fairstream.streaming.job import StreamJob

ACCEPTED, QUARANTINE = "accepted", "quarantine"


class _Ingest(StreamJob):
    """Base job that stores raw and parsed columns, setting ``line`` to null for accepted rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_schema: str,
        parsed_schema: str,
        **settings: object,
    ):
        super().__init__(spark, folder, **settings)
        schema = f"{raw_schema}, {parsed_schema}, content string"
        self._rows = self._table("rows", schema, partition_by=["content"])

    def _save(self, batch_no: int, df: DataFrame, is_accepted: Column) -> None:
        content = F.when(is_accepted, ACCEPTED).otherwise(QUARANTINE)
        line = F.when(~is_accepted, F.col("line"))
        self._rows.add(batch_no, df.withColumns({"content": content, "line": line}))

    def _partition(self, content: str) -> DataFrame:
        return self._read(self._rows).where(F.col("content") == content).drop("content")


class ItemIngest(_Ingest):
    """Splits ``stream_lines`` into parsed items and quarantined raw lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SCHEMAS["stream_lines"], "item bigint")

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        self._save(batch_no, with_parsed_items(batch), F.col("item").isNotNull())

    def items(self) -> DataFrame:
        """Return the parsed items, one row per valid line."""
        return self._partition(ACCEPTED).select("msg_id", "feed", "batch_time", "item")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows in their original form."""
        return self._partition(QUARANTINE).drop("item")


class PointScoring(_Ingest):
    """Assigns the points in ``point_lines`` to fixed centres."""

    def __init__(self, spark: SparkSession, folder: str, centers: np.ndarray):
        self._centers = as_centers(centers)
        raw_schema = f"{SCHEMAS['point_lines']}, reason string"
        parsed_schema = "grp string, cluster_no int, dist2 double"
        super().__init__(
            spark, folder, raw_schema, parsed_schema, centers=self._centers.tolist()
        )

    def absorb(self, batch: DataFrame, batch_no: int) -> None:
        parsed_df = with_parsed_points(batch, self._centers.shape[1])
        points = parsed_df.withColumn("features", F.when(accepted(), F.col("features")))
        self._save(batch_no, assign_nearest(points, self._centers), accepted())

    def assignments(self) -> DataFrame:
        """Return each point's group label, nearest centre and squared distance to that centre."""
        return self._partition(ACCEPTED).select("line_id", "grp", "cluster_no", "dist2")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their rejection reasons."""
        return self._partition(QUARANTINE).drop("grp", "cluster_no", "dist2")
