"""Benchmark decontamination: detect and remove corpus text that overlaps with benchmark items.

The benchmark's word n-grams are hashed into a broadcast set, so the corpus is scanned once without
a shuffle. Each document window whose hash is in the set is then verified word by word.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairstream.arguments import require_int
from fairstream.llm.ranges import RANGES_TYPE, remove_spans_from_text
from fairstream.llm.rows import (
    KEY_COLUMNS,
    document_key,
    cache_per_worker,
    apply_row_udf,
    unused_column_name,
    utf8,
    with_struct_fields,
    join_by_document_key,
)
from fairstream.llm.steps import saved
from fairstream.llm.windows import WindowSet, index_windows
from fairstream.llm.words import NORMALIZATION_TABLE, tokenize_words
from fairstream.sources.storage import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least this percentage of its words are hits.
MIN_HIT_PERCENT = 5

# Approximate bytes of benchmark text per broadcast set; the set uses about six times that in
# memory. Larger benchmarks are sharded by item, with one pass over the corpus per shard.
BROADCAST_TEXT_BYTES = 8 << 20

# Schema templates, formatted with the data type of the benchmark's ``item_id``.
HITS = "words array<int>, item_ids array<{}>"
OVERLAP = "n_words bigint, n_hit bigint, item_ids array<{}>, hit_spans " + RANGES_TYPE


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated``.

    ``benchmark`` has ``text`` and a numeric or string ``item_id``. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. An item's windows are its n-grams of
    ``window_words`` words, or all its words if it has fewer. A word in ``text`` is a hit if it is
    part of a matching window. ``hit_spans`` holds the byte ranges of maximal runs of hits, and
    ``item_ids`` holds the sorted ids of all items with a matching window.

    Null and empty texts have no words in either input. Items with a null id produce hits but are
    not listed, and duplicate items are listed once. Texts are never truncated. Rows are evaluated
    independently, so null ids, duplicate rows and empty tables pass through.
    """
    df, overlap_expr, temp_columns = _compute_overlap(docs, benchmark, window_words)
    overlap_df = with_struct_fields(df, overlap_expr).drop(*temp_columns)
    is_contaminated = _is_contaminated(
        F.col("n_hit"), F.col("n_words"), min_hit_percent
    )
    return overlap_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    cut_spans: bool = False,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input columns.

    The remaining rows are unchanged unless ``cut_spans`` is set, which removes hits from ``text``.
    """
    df, overlap_expr, temp_columns = _compute_overlap(docs, benchmark, window_words)
    overlap_column = unused_column_name(df)
    overlap = F.col(overlap_column)
    is_contaminated = _is_contaminated(
        overlap["n_hit"], overlap["n_words"], min_hit_percent
    )
    clean_df = df.withColumn(overlap_column, overlap_expr).where(~is_contaminated)
    if cut_spans:
        clean_df = clean_df.withColumn(
            "text", remove_spans_from_text(overlap["hit_spans"])
        )
    return clean_df.drop(overlap_column, *temp_columns)


def _is_contaminated(n_hit: Column, n_words: Column, min_hit_percent: float) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, Column, list[str]]:
    """Return ``docs`` with any temporary columns, the ``OVERLAP`` expression, and names to drop."""
    require_int("window_words", window_words)
    items_df = benchmark.select("item_id", utf8().alias("text")).distinct()
    id_bytes = F.greatest(F.octet_length(F.col("item_id").cast("string")), F.lit(8))
    total_bytes = items_df.agg(F.sum(F.length("text") + id_bytes)).first()[0] or 1
    n_shards = -(-total_bytes // BROADCAST_TEXT_BYTES)
    shard_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *prior_shards, last_shard = (
        items_df.where(shard_expr == shard_id) for shard_id in range(n_shards)
    )
    get_windows = _broadcast_windows(last_shard, window_words)

    def measure_overlap(
        text: bytes, prior_positions: list = (), prior_ids: list = ()
    ) -> tuple:
        is_hit, item_ids = get_windows().hits(tokenize_words(text))
        is_hit[list(prior_positions or ())] = True
        spans = _hit_spans(text, is_hit) if is_hit.any() else []
        return (
            len(is_hit),
            int(is_hit.sum()),
            sorted(item_ids.union(prior_ids or ())),
            spans,
        )

    return_schema = OVERLAP.format(_id_type(items_df))
    if not prior_shards:
        return docs, apply_row_udf(measure_overlap, return_schema, utf8()), []
    hits_column = unused_column_name(docs)
    joined_df = join_by_document_key(
        docs, _earlier_hits(docs, prior_shards, window_words), hits_column
    )
    prior_hits = F.col(hits_column)["words"], F.col(hits_column)["item_ids"]
    return (
        joined_df,
        apply_row_udf(measure_overlap, return_schema, utf8(), *prior_hits),
        [hits_column],
    )


def _id_type(items_df: DataFrame) -> str:
    return items_df.schema["item_id"].dataType.simpleString()


def _broadcast_windows(
    items_df: DataFrame, window_words: int
) -> Callable[[], WindowSet]:
    """Build and broadcast the window set of a bounded benchmark shard, loaded once per worker."""
    windows = index_windows(
        [(item_id, bytes(text)) for item_id, text in items_df.collect()], window_words
    )
    return cache_per_worker(items_df.sparkSession, WindowSet, *windows)


@saved
def _earlier_hits(
    docs: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Compute ``HITS`` across the given benchmark shards, omitting documents without hits."""

    def find_shard_hits(items_df: DataFrame) -> DataFrame:
        get_windows = _broadcast_windows(items_df, window_words)

        def find_document_hits(text: bytes) -> tuple:
            is_hit, item_ids = get_windows().hits(tokenize_words(text))
            return np.flatnonzero(is_hit).tolist(), list(item_ids)

        hits = apply_row_udf(
            find_document_hits, HITS.format(_id_type(items_df)), utf8()
        )
        hits_df = docs.select(*document_key(), hits.alias("hits"))
        return materialize(
            hits_df.select(*KEY_COLUMNS, "hits.*").where(F.size("words") > 0), "hits"
        )

    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("words", "item_ids")
    )
    return (
        reduce(DataFrame.union, map(find_shard_hits, shards))
        .groupBy(*KEY_COLUMNS)
        .agg(*agg_exprs)
    )


def _hit_spans(text: bytes, is_hit: np.ndarray) -> list[tuple[int, int]]:
    def find_runs(mask: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )

    word_starts, word_ends = find_runs(
        np.frombuffer(text.translate(NORMALIZATION_TABLE), np.uint8) != ord(" ")
    )
    hit_starts, hit_ends = find_runs(is_hit)
    return list(zip(word_starts[hit_starts].tolist(), word_ends[hit_ends - 1].tolist()))
