"""Streaming sources: append-only tables, folders of text files and TCP sockets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.sources.filesystem import is_file, require_path
from fairstream.sources.tables import SCHEMAS, table_path

# Metadata key on the ``feed`` column that marks a raw text source as single-feed.
SINGLE_FEED_KEY = "fairstream.single_feed"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Stream the existing and newly arriving files of a standard table."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], **options)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream Parquet files, oldest first.

    Any backlog is processed in one micro-batch unless ``options`` sets ``maxFilesPerTrigger`` or
    ``maxBytesPerTrigger``.
    """
    return (
        spark.readStream.options(**options)
        .schema(schema)
        .parquet(_to_glob_pattern(spark, path))
    )


def stream_item_files(
    spark: SparkSession, path: str, feed: str, **options: object
) -> DataFrame:
    """Stream text files with one item per line, using the ``stream_lines`` schema."""
    return _add_feed_columns(
        spark.readStream.options(**options).text(_to_glob_pattern(spark, path)), feed
    )


def stream_item_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server, using the ``stream_lines`` schema.

    Socket sources are not replayable, so jobs that use them cannot recover from a checkpoint.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=require_int("port", port)
    )
    return _add_feed_columns(reader.load(), f"{host}:{port}")


def is_single_feed(stream: DataFrame) -> bool:
    """Return whether a stream is marked as a single feed whose batches match its micro-batches."""
    return SINGLE_FEED_KEY in stream.schema["feed"].metadata


def files_are_in_order(df: DataFrame, ordered_by: Sequence[str]) -> bool:
    """Return whether the last ``ordered_by`` column is non-decreasing across files, oldest first.

    The preceding columns are partition keys. Ordering is checked separately for each key.
    """
    *key_cols, time_col = ordered_by
    by_file = df.groupBy(
        *key_cols, "_metadata.file_modification_time", "_metadata.file_path"
    )
    time_ranges = by_file.agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    # Files with the same modification time may be read in any order, so assume the worst case.
    sort_cols = ["file_modification_time", F.desc("last"), F.desc("first")]
    prev_max = F.lag("last").over(Window.partitionBy(*key_cols).orderBy(*sort_cols))
    return (
        time_ranges.withColumn("goes_back", F.col("first") < prev_max)
        .where("goes_back")
        .isEmpty()
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a file path to an exact-match glob, which file streams require for a single file."""
    parent, separator, name = require_path(spark, path).rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}" if is_file(spark, path) else path


def _add_feed_columns(lines: DataFrame, feed: str) -> DataFrame:
    """Add the feed columns to raw lines, using the micro-batch's UTC timestamp as ``batch_time``.

    Spark stores ``current_timestamp`` in the checkpoint, so a replay gets the same timestamp.
    """
    epoch_micros = F.unix_micros(F.current_timestamp())
    batch_time = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return lines.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(feed).alias("feed", metadata={SINGLE_FEED_KEY: True}),
        batch_time.alias("batch_time"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.col("value").alias("line"),
    )
