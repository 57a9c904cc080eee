"""Schemas and reader for the Parquet tables used by the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from fairstream.sources.tables import table_path

SCHEMAS = {
    # The corpus. lang is the declared language and source is the originating site or collection.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Raw web pages.
    "pages": "page_id bigint, url string, html string",
    # Test items that must not leak into training data.
    "benchmark": "item_id bigint, text string",
    # Labels for a subset of the documents. quality and toxic are both 0 or 1.
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
