"""Helpers for applying Python UDFs to texts and adding the results to the source rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fairstream.operators.joins import NARROW_ROW_BYTES, can_broadcast

# Convert Arrow batches to Python objects in slices of about this size to bound worker memory.
SLICE_BYTES = 1 << 20

# Without this limit, text batches can reach 64 MB, held off-heap by both the JVM and Python.
ARROW_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"

# Names of the columns returned by ``document_key``.
KEY_COLUMNS = ["id", "variant"]

NULL_ID_SENTINEL = 2**63 - 1

# Maximum size of one array element (a number or a pair of numbers) in a broadcast row.
LIST_ENTRY_BYTES = 32


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key() -> list[Column]:
    """Return a composite key that sorts and identifies documents, even with null or duplicate ids.

    Null ids sort last. Rows share a key only if both their id and text match.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.xxhash64(utf8()).alias("variant")]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields, replacing columns of the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def join_by_document_key(docs: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Left join ``lookup`` on the document key as struct column ``name``, null if unmatched.

    ``lookup`` should be materialized, because it is scanned first to estimate its size. If small
    enough, it is broadcast to avoid shuffling the texts.
    """
    array_sizes = (
        F.size(column) for column, dtype in lookup.dtypes if dtype.startswith("array")
    )
    mean_entries = lookup.agg(F.avg(sum(array_sizes, F.lit(0)))).first()[0] or 0
    lookup_structs = lookup.select(F.struct("*").alias(name))
    if can_broadcast(
        lookup, NARROW_ROW_BYTES + math.ceil(LIST_ENTRY_BYTES * mean_entries)
    ):
        lookup_structs = F.broadcast(lookup_structs)
    join_condition = [
        key == F.col(name)[field] for field, key in zip(KEY_COLUMNS, document_key())
    ]
    return docs.join(lookup_structs, join_condition, "left")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit, unless one is already configured.

    The setting is read at execution time, so it cannot be restored after planning.
    """
    if spark.conf.get(ARROW_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_LIMIT_CONF)


def iter_python_slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield equal-length Arrow columns as Python lists, about ``SLICE_BYTES`` at a time."""
    n_rows = len(columns[0])
    step = max(
        1, n_rows * SLICE_BYTES // max(1, sum(column.nbytes for column in columns))
    )
    for start in range(0, n_rows, step):
        yield [column.slice(start, step).to_pylist() for column in columns]


def apply_batch_udf(
    func: Callable[..., Iterable], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list per column and returns one value per row."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_python_slices(batch.flatten()):
                yield pa.array(list(func(*values)), arrow_type)

    inputs = F.struct(*(column.alias(f"input_{n}") for n, column in enumerate(columns)))
    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return F.arrow_udf(evaluate, spark_type).asNondeterministic()(inputs)


def apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Like ``apply_batch_udf``, but call ``func`` with one row's values at a time."""
    return apply_batch_udf(lambda *values: map(func, *values), return_type, *columns)


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Return a getter for use in tasks that caches ``factory(*args)`` per worker process.

    The arguments are broadcast. They must be plain data of a bounded size, not instances of this
    package's classes, because the package may not be installed on executors.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> object:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
