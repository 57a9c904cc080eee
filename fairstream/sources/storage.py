"""Save results, truncate lineage, and move small model tables to and from the driver."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairstream.sources.filesystem import (
    create_empty_file,
    exists,
    in_scratch_scope,
    is_file,
    rename,
    require_path,
    new_scratch_path,
    get_shared_folder,
)

# A published folder stores its current version in CURRENT_DIR, which also contains MARKER_FILE.
# Previous versions are kept under ARCHIVE_DIR.
CURRENT_DIR = "current"
MARKER_FILE = "_FAIRSTREAM"
ARCHIVE_DIR = "_editions"

_size_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


class TableSize(NamedTuple):
    """A table's row count and the total bytes in its string and binary columns."""

    n_rows: int
    text_bytes: int


def publish(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``rows`` to ``<folder>/current``, replacing any previous version.

    Returns that path, which any tool can read. New files are staged and swapped in only once
    complete, so a failed rerun preserves the last good output. Previous versions are archived under
    ``_editions``, never deleted. Raises if an existing ``current`` was not written by fairstream.
    """
    spark = rows.sparkSession
    current_path = f"{folder}/{CURRENT_DIR}"
    if exists(spark, current_path) and not exists(
        spark, f"{current_path}/{MARKER_FILE}"
    ):
        raise FileExistsError(f"{current_path} was not written by fairstream")
    version_prefix = f"{folder}/{ARCHIVE_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows.write.format(file_format).partitionBy(*partition_by).save(
        f"{version_prefix}-incoming"
    )
    create_empty_file(spark, f"{version_prefix}-incoming/{MARKER_FILE}")
    if exists(spark, current_path):
        rename(spark, current_path, f"{version_prefix}-replaced")
    rename(spark, f"{version_prefix}-incoming", current_path)
    return current_path


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest published version, or ``path`` itself if there is none."""
    current_path = f"{require_path(spark, path)}/{CURRENT_DIR}"
    return (
        current_path
        if not is_file(spark, path) and exists(spark, f"{current_path}/{MARKER_FILE}")
        else path
    )


def save_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as a Parquet table and return the saved table."""
    path = publish(rows, folder, partition_by=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest version of the table in ``folder``."""
    return spark.read.parquet(resolve_current_version(spark, folder))


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a large intermediate result to Parquet to compute it once and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, label)

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.partitionBy(*partition_by).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return save_with_metrics(rows, write_and_reload)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a smaller result. Faster to set up than ``materialize``, but slower to read.

    Inside a ``scratch_scope``, delegates to ``materialize`` so the scope can clean up the files.
    """
    spark = rows.sparkSession
    if in_scratch_scope():
        return materialize(rows, "checkpoint")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return save_with_metrics(rows, lambda observed_df: observed_df.checkpoint())


def save_with_metrics(
    rows: DataFrame, save_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Record size metrics during ``save_fn``, which must compute and return the saved rows."""
    observation = Observation()
    saved_df = save_fn(rows.observe(observation, *_size_metrics(rows)))
    _size_observations[saved_df] = observation
    return saved_df


def count_rows(rows: DataFrame) -> int:
    """Return the row count, avoiding a Spark job if it was recorded on save."""
    size = _observed_size(rows)
    return size.n_rows if size else rows.count()


def table_size(rows: DataFrame) -> TableSize:
    """Return the table size, avoiding a Spark job if it was recorded on save."""
    return _observed_size(rows) or TableSize(*rows.agg(*_size_metrics(rows)).first())


def _observed_size(rows: DataFrame) -> TableSize | None:
    observation = _size_observations.get(rows)
    # Spark may drop the metrics event under load, so avoid blocking on it indefinitely.
    if observation and observation._jo.getRowOrEmpty().isDefined():
        return TableSize(**observation.get)
    return None


def _size_metrics(rows: DataFrame) -> list[Column]:
    text_cols = (
        name.replace("`", "``")
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    byte_counts = (
        F.coalesce(F.sum(F.octet_length(f"`{name}`")), F.lit(0)) for name in text_cols
    )
    return [
        F.count("*").alias("n_rows"),
        sum(byte_counts, F.lit(0)).alias("text_bytes"),
    ]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table of settings or model parameters, raising if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records``, ignoring fields that are not in ``schema``."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct)
