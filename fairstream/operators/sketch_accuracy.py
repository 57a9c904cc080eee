"""Experiments that compare sketch estimates with the exact frequencies of each feed.

``counts`` is read several times, so it should be materialized.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.functions.hashing import SKETCH_KINDS, COUNT_MIN, PREFIXES, SketchSpec
from fairstream.operators.estimation import ESTIMATE_COLUMNS, estimate, estimate_many
from fairstream.operators.frequencies import FEED_KEYS, find_heavy_hitters_by_feed
from fairstream.operators.joins import can_broadcast, lookup_join
from fairstream.operators.ranking import (
    add_row_number,
    rank_from_histogram,
    build_score_histogram,
)
from fairstream.operators.sketches import build_many, build_sketches
from fairstream.sources.sketch_tables import Experiment
from fairstream.sources.storage import checkpoint, create_dataframe

ERROR_COLUMNS = {kind: f"{prefix}_error" for kind, prefix in PREFIXES.items()}


def compute_mean_errors(
    estimates: DataFrame, by: Sequence[str | Column], size: str
) -> DataFrame:
    """Return each sketch's mean relative error per group, with the item count in column ``size``."""
    freq = F.col("freq")
    errors = (
        F.avg(F.abs(freq - F.col(ESTIMATE_COLUMNS[kind])) / freq).alias(
            ERROR_COLUMNS[kind]
        )
        for kind in SKETCH_KINDS
    )
    return estimates.groupBy(*by).agg(F.count("*").alias(size), *errors)


def list_heavy_hitters(
    heavy_hitters: DataFrame, cells: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Return heavy hitters numbered in item order, with exact counts and Count-Min estimates."""
    numbered = add_row_number(heavy_hitters, FEED_KEYS, "item", "list_no")
    numbered = numbered.select("feed", "item", F.col("list_no").cast("int"), "freq")
    return estimate(numbered, cells, spec, [COUNT_MIN])


def run_experiments(
    counts: DataFrame, experiments: Mapping[str, Experiment]
) -> DataFrame:
    """Compute both sketches' errors on each feed's true heavy hitters, per named experiment."""
    if not experiments:
        schema = "config_name string, feed string, n_heavy bigint, cm_error double, cs_error double"
        return create_dataframe(counts.sparkSession, [], schema)
    specs, top_ks = zip(*experiments.values())
    estimates = _estimate_heavy_hitters(counts, specs, max(top_ks))
    heavy_hitters = estimates.where(F.col("place") <= _lookup_by_spec(top_ks))
    return compute_mean_errors(
        heavy_hitters,
        [_lookup_by_spec(experiments).alias("config_name"), "feed"],
        "n_heavy",
    )


def compute_error_stats(
    counts: DataFrame, specs: Sequence[SketchSpec], k: int
) -> DataFrame:
    """Compute mean, min and max top-``k`` error over independent draws of the hash coefficients."""
    errors = _compute_errors_by_kind(counts, specs, k)
    return errors.groupBy("feed", "sketch").agg(
        F.count("*").cast("int").alias("n_draws"),
        F.avg("error").alias("mean_error"),
        F.min("error").alias("min_error"),
        F.max("error").alias("max_error"),
    )


def find_min_width(
    counts: DataFrame, specs: Sequence[SketchSpec], k: int, target: float
) -> DataFrame:
    """Find the smallest width with top-``k`` error at most ``target``, per feed and sketch kind.

    Errors are rounded to nine decimals for the comparison. If no spec qualifies, the width and
    error are null.
    """
    width = _lookup_by_spec(spec.width for spec in specs).alias("best_width")
    candidate = F.struct(width, F.col("error").alias("mean_error"))
    narrowest = F.min(F.when(F.round("error", 9) <= target, candidate)).alias("best")
    min_widths = (
        _compute_errors_by_kind(counts, specs, k)
        .groupBy("feed", "sketch")
        .agg(narrowest)
    )
    return min_widths.select("feed", "sketch", "best.*")


def compute_error_by_band(counts: DataFrame, spec: SketchSpec) -> DataFrame:
    """Compute both sketches' errors over all items, by ``freq`` rounded down to a power of ten."""
    powers = F.lit([10**exponent for exponent in range(19)])
    band = powers[F.length(F.col("freq").cast("string")) - 1].alias("band")
    estimates = estimate(counts, build_sketches(counts, spec), spec)
    return compute_mean_errors(estimates, ["feed", band], "n_items")


def compute_top_k_precision_recall(
    counts: DataFrame, hash_sets: Mapping[str, SketchSpec], k: int
) -> DataFrame:
    """Compute precision and recall of the estimated against the true top ``k``, including ties.

    Items are ranked using a histogram of their estimates, which is small because all estimates
    come from a sketch's few cells.
    """
    true_top = build_score_histogram(counts, FEED_KEYS, "freq").where(
        F.col("place") <= k
    )
    cutoffs = checkpoint(true_top.groupBy("feed").agg(F.min("freq").alias("cutoff")))
    items = lookup_join(counts, cutoffs, FEED_KEYS).selectExpr(
        "feed", "item", "freq >= cutoff AS heavy"
    )
    specs = list(hash_sets.values())
    group_keys = ["feed", "spec_no", "sketch"]
    estimates = estimate_many(items, build_many(counts, specs), specs)
    histogram = (
        _unpivot_by_kind(estimates, ESTIMATE_COLUMNS, "estimate")
        .groupBy(*group_keys, "estimate")
        .agg(F.count("*").alias("n_tied"), F.count_if("heavy").alias("n_true"))
        .withColumn("reported", rank_from_histogram(group_keys, "estimate") <= k)
    )
    set_sizes = histogram.groupBy(*group_keys).agg(
        F.sum("n_true").alias("n_true"),
        F.sum(F.when(F.col("reported"), F.col("n_tied"))).alias("n_reported"),
        F.sum(F.when(F.col("reported"), F.col("n_true"))).alias("n_both"),
    )
    return (
        set_sizes.withColumn("spec_no", _lookup_by_spec(hash_sets))
        .withColumnRenamed("spec_no", "hash_set")
        .selectExpr(
            "*", "n_both / n_reported AS top_precision", "n_both / n_true AS top_recall"
        )
    )


def compute_collision_error_floor(counts: DataFrame, prime: int, k: int) -> DataFrame:
    """Count each heavy hitter's collisions modulo ``prime`` and compute their unavoidable error."""
    residue = F.pmod("item", F.lit(prime)).cast("int").alias("residue")
    residue_classes = counts.groupBy("feed", residue).agg(
        F.count("*").alias("n_items"), F.sum("freq").alias("class_freq")
    )
    heavy_hitters = find_heavy_hitters_by_feed(counts, k).select(
        "feed", "item", "freq", residue
    )
    return lookup_join(
        heavy_hitters, checkpoint(residue_classes), ["feed", "residue"]
    ).selectExpr(
        *heavy_hitters.columns,
        "n_items - 1 AS n_colliding",
        "class_freq - freq AS colliding_freq",
        "(class_freq - freq) / freq AS error_floor",
    )


def _estimate_heavy_hitters(
    counts: DataFrame, specs: Sequence[SketchSpec], k: int
) -> DataFrame:
    """Estimate heavy hitter frequencies from sketches built over all items.

    If the heavy hitters are few enough to broadcast, only their cells are shuffled.
    """
    heavy_hitters = checkpoint(find_heavy_hitters_by_feed(counts, k))
    probe_items = (
        heavy_hitters.select("item").toArrow()[0].to_numpy()
        if can_broadcast(heavy_hitters)
        else None
    )
    return estimate_many(
        heavy_hitters, build_many(counts, specs, cells_of=probe_items), specs
    )


def _compute_errors_by_kind(
    counts: DataFrame, specs: Sequence[SketchSpec], k: int
) -> DataFrame:
    errors = compute_mean_errors(
        _estimate_heavy_hitters(counts, specs, k), ["feed", "spec_no"], "n_heavy"
    )
    return _unpivot_by_kind(errors, ERROR_COLUMNS, "error")


def _unpivot_by_kind(
    df: DataFrame, cols_by_kind: Mapping[str, str], value_col: str
) -> DataFrame:
    """Unpivot one column per sketch kind into one row per ``sketch``."""
    id_cols = [name for name in df.columns if name not in cols_by_kind.values()]
    values = [F.col(name).alias(kind) for kind, name in cols_by_kind.items()]
    return df.unpivot(id_cols, values, "sketch", value_col)


def _lookup_by_spec(values: Iterable) -> Column:
    """Return the element of ``values`` at each row's ``spec_no``."""
    return F.lit(list(values))[F.col("spec_no")]
