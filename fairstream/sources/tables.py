"""Schemas and readers for the standard Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Recorded streams of integers as text. Rows with the same feed and batch_time form a batch.
    "stream_lines": (
        "msg_id bigint, feed string, batch_time timestamp_ntz, sent_at timestamp_ntz, line string"
    ),
    # Item frequency queries. A null time leaves that end of the range unbounded.
    "item_lookups": (
        "lookup_id bigint, feed string, item bigint, from_time timestamp_ntz, to_time timestamp_ntz"
    ),
    # Named sets of sampled hash coefficients, one row per sketch row.
    "hash_rows": (
        "hash_set string, row_no int, prime bigint, cm_a bigint, cm_b bigint, "
        "cs_a bigint, cs_b bigint, sign_a bigint, sign_b bigint"
    ),
    # Configurations for accuracy experiments.
    "sketch_configs": (
        "config_name string, hash_set string, sketch_depth int, sketch_width int, top_k int"
    ),
    # Raw CSV lines of map coordinates, expected in the format x,y,label.
    "point_lines": "line_id bigint, file_name string, line string",
    # Typed measurements with a group label, loaded daily.
    "labelled_points": (
        "point_id bigint, features array<double>, grp string, site_id bigint, "
        "observed_at timestamp_ntz, load_date date"
    ),
    # Named sets of centres: initial centres for training and clusterings to audit.
    "center_sets": "set_name string, cluster_no int, center array<double>",
    # Text file lines, one document per line.
    "text_lines": "line_id bigint, file_name string, line string",
    # High-dimensional vectors with a class label.
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    # Multiline text documents.
    "documents": "doc_id bigint, text string, lang string",
}

# Number of coordinates in labelled_points, point_lines and embeddings.
MEASUREMENT_DIM = 8
MAP_DIM = 2
EMBEDDING_DIM = 64


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
