"""Job that merges saved sketches without reprocessing their source streams."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from fairstream.operators.sketches import merge_sketches
from fairstream.sources.sketch_tables import SavedSketches, load_sketches, save_sketches


def merge_saved_sketches(
    spark: SparkSession, folders: Sequence[str], output_folder: str
) -> SavedSketches:
    """Merge all sketches saved in ``folders``, which must share a spec, and save the result."""
    cells, spec = load_sketches(spark, folders)
    return load_sketches(
        spark, [save_sketches(merge_sketches(cells), spec, output_folder)]
    )
