"""Read sketch configuration tables, and save and load sketches with their specs."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fairstream.arguments import require_int
from fairstream.functions.hashing import Coefficients, SketchSpec
from fairstream.sources.storage import collect_bounded, load_table, publish
from fairstream.sources.tables import read_table

# Cap the number of settings because they are embedded in query plans as literals.
MAX_SETTINGS = 10_000

SPEC_KEY = "fairstream.sketch_spec"


class HashSet(NamedTuple):
    """An independently sampled set of hash coefficients, reusable across sketch dimensions."""

    prime: int
    rows: tuple[Coefficients, ...]

    def spec(self, depth: int, width: int) -> SketchSpec:
        """Build a sketch spec from the first ``depth`` coefficient rows."""
        if require_int("depth", depth) > len(self.rows):
            raise ValueError(
                f"depth {depth} exceeds the {len(self.rows)} rows of the hash set"
            )
        return SketchSpec(self.prime, width, self.rows[:depth])


class Experiment(NamedTuple):
    """A sketch spec and the number of heavy hitters to evaluate it on."""

    spec: SketchSpec
    top_k: int


class SavedSketches(NamedTuple):
    """Sketch cells loaded from storage and the spec used to build them."""

    cells: DataFrame
    spec: SketchSpec


def read_hash_sets(spark: SparkSession, data_dir: str) -> dict[str, HashSet]:
    """Read the ``hash_rows`` table into hash sets keyed by name."""
    df = read_table(spark, data_dir, "hash_rows")
    rows_by_set = defaultdict(list)
    for row in sorted(collect_bounded(df, MAX_SETTINGS, "hash rows")):
        rows_by_set[row.hash_set, row.prime].append(
            Coefficients(*(row[c] for c in Coefficients._fields))
        )
    return {
        name: HashSet(prime, tuple(rows)) for (name, prime), rows in rows_by_set.items()
    }


def read_spec(
    spark: SparkSession, data_dir: str, hash_set: str, depth: int, width: int
) -> SketchSpec:
    """Build a sketch spec from the named hash set in the ``hash_rows`` table."""
    return read_hash_sets(spark, data_dir)[hash_set].spec(depth, width)


def read_experiments(spark: SparkSession, data_dir: str) -> dict[str, Experiment]:
    """Read the ``sketch_configs`` table into experiments keyed by config name."""
    hash_sets = read_hash_sets(spark, data_dir)
    df = read_table(spark, data_dir, "sketch_configs")
    return {
        row.config_name: Experiment(
            hash_sets[row.hash_set].spec(row.sketch_depth, row.sketch_width), row.top_k
        )
        for row in sorted(collect_bounded(df, MAX_SETTINGS, "sketch settings"))
    }


def save_sketches(cells: DataFrame, spec: SketchSpec, folder: str) -> str:
    """Publish sketch cells with ``spec`` in each file's schema metadata, and return ``folder``."""
    publish(cells.withMetadata("counter", {SPEC_KEY: spec.to_json()}), folder)
    return folder


def load_sketches(spark: SparkSession, folders: Sequence[str]) -> SavedSketches:
    """Union the sketch cells in ``folders``, raising if their dimensions or coefficients differ."""
    dfs = [load_table(spark, folder) for folder in folders]
    specs = {df.schema["counter"].metadata.get(SPEC_KEY) for df in dfs}
    if len(specs) != 1 or None in specs:
        raise ValueError(
            "sketches must be saved with one and the same shape and coefficients"
        )
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return SavedSketches(cells, SketchSpec.from_json(specs.pop()))
