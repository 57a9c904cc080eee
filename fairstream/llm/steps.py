"""Multi-pass computations that leave one table behind and nothing else."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from fairstream.session import temporary_setting
from fairstream.sources.filesystem import new_scratch_path, scratch_scope

# Makes Spark release a query's shuffle files when it ends, not at some later garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a DataFrame at once and return its result as a table in the shared folder.

    The table survives lost executors. The intermediate tables that the step made are removed.
    """

    @functools.wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark), temporary_setting(
            spark, SHUFFLE_CLEANUP_CONF, "true"
        ):
            result = step(rows, *args, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
