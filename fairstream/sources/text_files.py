"""Read folders of UTF-8 text files."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.session import resize_partitions
from fairstream.sources.filesystem import list_hidden_files
from fairstream.sources.storage import resolve_current_version, save_table


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read the text files at ``path`` into ``file_name`` and ``line`` columns, one row per line.

    A large file may be stored as part files in a folder named ``file_name=<name>``. Input splits
    are preserved unless ``partitions`` is set. Spark strips a leading byte-order mark and skips
    files whose names start with an underscore or a dot. Skipped files trigger a warning.
    """
    if partitions is not None:
        require_int("partitions", partitions)
    path = resolve_current_version(spark, path)
    if skipped := list_hidden_files(spark, path):
        warnings.warn(
            f"hidden files in {path} are not read: {', '.join(skipped)}", stacklevel=2
        )
    text_df = spark.read.text(path)
    if "file_name" in text_df.columns:
        if ("file_name", "string") not in text_df.dtypes:
            text_df = spark.read.schema("value string, file_name string").text(path)
        file_name = F.col("file_name")
    else:
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    lines = text_df.select(file_name.alias("file_name"), F.col("value").alias("line"))
    return lines if partitions is None else resize_partitions(lines, partitions)


def load_documents(
    spark: SparkSession, path: str, output_path: str, partitions: int | None = None
) -> DataFrame:
    """Save text files as a table with one raw line per row and its length in code points."""
    lines = read_lines(spark, path, partitions)
    return save_table(lines.withColumn("n_chars", F.length("line")), output_path)
