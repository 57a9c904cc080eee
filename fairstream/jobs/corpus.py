"""Job that computes corpus statistics from text files."""

from pyspark.sql import DataFrame, SparkSession

from fairstream.operators.words import corpus_stats
from fairstream.sources.text_files import read_lines


def describe_corpus(
    spark: SparkSession, partitions: int | None, path: str
) -> DataFrame:
    """Return one row with the line count, the number of distinct words and their mean length."""
    return corpus_stats(read_lines(spark, path, partitions)).drop("n_words")
