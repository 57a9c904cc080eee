"""Exact substring deduplication: remove every long repeated byte string using suffix arrays.

A corpus-wide suffix array would not fit on one machine. Instead, texts are split into short
fragments, keyed so that identical windows share a key. A fragment with a unique key contains no
repeat and is filtered out, and if all fragments of a key have duplicates, they repeat in full. The
rest are grouped by key into bounded-size collections, and each collection's BWT, LCP and suffix
array identify the repeated windows.

Word-level passages are found the same way, after encoding each word as a fixed-width code.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from fairstream.arguments import require_int
from fairstream.llm.bwt import BucketStore, build_index
from fairstream.llm.fragments import FRAGMENT_SCHEMA, Fragmenter
from fairstream.llm.ranges import (
    RANGES_TYPE,
    remove_spans_from_bytes,
    merge_ranges,
    with_spans,
)
from fairstream.llm.rows import (
    KEY_COLUMNS,
    document_key,
    apply_row_udf,
    apply_batch_udf,
    utf8,
)
from fairstream.llm.steps import saved
from fairstream.operators.joins import MAX_SPLIT_KEYS, lookup_join
from fairstream.sources.filesystem import qualify_path, new_scratch_path
from fairstream.sources.storage import materialize

MIN_BYTES = 400
PASSAGE_WORDS = 51

# Translation table that maps word bytes to 1 and whitespace to 0.
IN_WORD = bytes(chr(byte) not in string.whitespace for byte in range(256))

# Each word is encoded as its 48-bit hash, so a word count maps to a fixed number of bytes.
CODE_BYTES = 6

# Fragments are shorter than two windows, and the index stores their byte counts in 16 bits.
LONGEST_WINDOW = 1 << 15

# Keys with more rows than this are salted to spread them across tasks.
LANE_ROWS = 2048

# Target number of fragments per collection. Keys with more distinct fragments are split.
COLLECTION_FRAGMENTS = 8192

# Bucket files per collection. Each round of index construction rewrites one of them.
PILES = 64

# Each split of an oversized key divides the windows per fragment by this factor.
SPLIT_FACTOR = 8

# Schema of the half-open byte ranges [first, last) of a fragment that repeated windows cover.
REPEATS = "digest binary, first int, last int"

# Encodes a text as the bytes to search for repeats.
TextEncoder = Callable[[bytes], bytes]


class SearchSpec(NamedTuple):
    """A search for ``window``-byte repeats in encoded texts, with output column ``name``."""

    name: str
    spell: TextEncoder
    window: int


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    work_dir: str | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans``, the maximal removed byte ranges of ``text``, and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` bytes that also
    occurs elsewhere in any document, including overlapping occurrences. Every occurrence is
    removed, so no tie-breaking is needed and duplicate rows count as repeats of each other. The
    result is binary because a range may split a character. Null texts are treated as empty, null
    and duplicate ids have no effect, long texts are never truncated, and empty input produces empty
    output.

    A passage of many short words can be under ``min_bytes``. If ``passage_words`` is set, a second
    search adds ``passage_spans``: the byte ranges of the maximal word runs covered by windows of
    that many words that also occur elsewhere. Words are split on ASCII whitespace and compared by
    48-bit hashes. These spans are only reported; use ``ranges.remove_spans_from_text`` to remove
    them.

    Each task writes its index files to its own subdirectory of ``work_dir``, which defaults to the
    shared checkpoint directory. It must be on a file system that PyArrow can open, ideally one with
    low latency.
    """
    if require_int("min_bytes", min_bytes) > LONGEST_WINDOW:
        raise ValueError(f"min_bytes must be at most {LONGEST_WINDOW}, got {min_bytes}")
    max_words = LONGEST_WINDOW // CODE_BYTES
    if (
        passage_words is not None
        and require_int("passage_words", passage_words) > max_words
    ):
        raise ValueError(
            f"passage_words must be at most {max_words}, got {passage_words}"
        )
    texts = docs.select(*document_key(), utf8().alias("bytes"))
    searches = [SearchSpec("removed_spans", bytes, min_bytes)]
    if passage_words is not None:
        searches.append(
            SearchSpec("passage_spans", _encode_words, passage_words * CODE_BYTES)
        )
    annotated = docs
    ranges = _repeated_ranges(texts, searches, work_dir)
    for search in searches:
        annotated = with_spans(
            annotated, _filter_by_search(search, ranges), search.name
        )
    if passage_words is not None:
        bounds = F.col("passage_spans.start"), F.col("passage_spans.end")
        annotated = annotated.withColumn(
            "passage_spans",
            apply_row_udf(_to_byte_ranges, RANGES_TYPE, utf8(), *bounds),
        )
    return annotated.withColumn(
        "kept_bytes", remove_spans_from_bytes(F.col("removed_spans"))
    )


def _encode_words(text: bytes) -> bytes:
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, text.split())), "V8")
    return hashes.astype(f"V{CODE_BYTES}").tobytes()


def _to_byte_ranges(
    text: bytes, starts: list[int], ends: list[int]
) -> list[tuple[int, int]]:
    """Map encoded ranges to byte ranges of the text, excluding words whose code partly matches."""
    if not starts:
        return []
    in_word = np.frombuffer(b"\0" + text.translate(IN_WORD) + b"\0", bool)
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    first = (np.array(starts) - 1) // CODE_BYTES + 1
    last = np.array(ends) // CODE_BYTES - 1
    return list(zip(word_bounds[first, 0].tolist(), word_bounds[last, 1].tolist()))


def _union_searches(
    searches: Sequence[SearchSpec], step: Callable[[SearchSpec], DataFrame]
) -> DataFrame:
    """Union the results of ``step`` for each search, adding its name as the ``search`` column."""
    results = (
        step(search).withColumn("search", F.lit(search.name)) for search in searches
    )
    return reduce(DataFrame.union, results)


def _filter_by_search(search: SearchSpec, rows: DataFrame) -> DataFrame:
    return rows.where(F.col("search") == search.name).drop("search")


@saved
def _repeated_ranges(
    texts: DataFrame, searches: Sequence[SearchSpec], work_dir: str | None
) -> DataFrame:
    """Return ``spans`` per document and ``search``. All searches share one shuffle of the texts."""
    spark = texts.sparkSession
    work_uri = qualify_path(spark, work_dir or new_scratch_path(spark, "indexes"))
    candidates = _union_searches(
        searches, lambda search: _candidates(texts, search.spell, search.window)
    )
    fragments = _distinct_fragments(
        candidates.where(~F.col("settled")), texts, searches
    )

    def find_ranges(search: SearchSpec) -> DataFrame:
        repeats = _repeats(
            _filter_by_search(search, fragments), search.window, search.window, work_uri
        )
        return _covered(_filter_by_search(search, candidates), repeats)

    return _union_searches(searches, find_ranges)


@saved
def _covered(candidates: DataFrame, repeats: DataFrame) -> DataFrame:
    """Merge the full ranges of duplicated candidates with the ``REPEATS`` ranges of the rest.

    Among the rest, a digest occurs at most once per salt bucket, so the join has no hot key.
    """
    full_matches = candidates.where("copied").withColumns(
        {"first": F.lit(0), "last": F.col("size")}
    )
    search_matches = candidates.where(~F.col("copied")).join(repeats, "digest")
    start = (F.col("start") + F.col("first")).alias("start")
    end = (F.col("start") + F.col("last") + F.col("stretch")).alias("end")
    return merge_ranges(
        full_matches.unionByName(search_matches).select(*KEY_COLUMNS, start, end)
    )


@saved
def _candidates(texts: DataFrame, encode: TextEncoder, window: int) -> DataFrame:
    """Locate the fragments whose key occurs more than once, without shuffling their bytes.

    The same shuffle by key flags a fragment as ``copied`` if it has a duplicate, and as ``settled``
    if all fragments of its key do. Salted keys are never ``settled``, because a salt bucket
    contains only some of the key's rows.
    """

    def fragment_batch(batch: list[bytes]) -> list[list[tuple]]:
        fragmenter = Fragmenter(window)
        return [list(fragmenter.fragments(encode(text))) for text in batch]

    fragment_array = apply_batch_udf(
        fragment_batch, f"array<struct<{FRAGMENT_SCHEMA}>>", F.col("bytes")
    ).alias("found")
    fragments = materialize(
        texts.select(*KEY_COLUMNS, fragment_array).select(
            *KEY_COLUMNS, F.inline("found")
        ),
        "fragments",
    )
    # Ordering a key's rows by digest lets all window functions share one sort.
    ordered_window = Window.partitionBy("key", "lane").orderBy("digest")
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digest_window = Window.partitionBy("key", "lane", "digest")
    is_salted = F.col("lane").isNotNull()
    return (
        _salt_hot_keys(fragments)
        .withColumn("uses", F.sum("copies").over(key_window))
        .where(is_salted | (F.col("uses") > 1))
        .withColumn("copied", F.sum("copies").over(digest_window) > 1)
        .withColumn("settled", ~is_salted & F.every("copied").over(key_window))
        .drop("lane", "uses")
    )


def _salt_hot_keys(fragments: DataFrame) -> DataFrame:
    """Add the salt column ``lane``, which spreads out the hottest keys and is null for the rest."""
    bucket_counts = fragments.groupBy("key").agg(
        F.ceil(F.count("*") / LANE_ROWS).alias("lanes")
    )
    hot_keys = (
        bucket_counts.where(F.col("lanes") > 1)
        .orderBy(F.desc("lanes"))
        .limit(MAX_SPLIT_KEYS)
    )
    joined = lookup_join(fragments, materialize(hot_keys, "keys"), ["key"], "left")
    return joined.withColumn("lane", F.spark_partition_id() % F.col("lanes")).drop(
        "lanes"
    )


@saved
def _distinct_fragments(
    candidates: DataFrame, texts: DataFrame, searches: Sequence[SearchSpec]
) -> DataFrame:
    """Deduplicate fragments per search, returning each with its ``body`` and total ``copies``."""
    representative = F.min(
        F.struct(*KEY_COLUMNS, "start", "size", "key", "indent")
    ).alias("example")
    distinct = candidates.groupBy("digest", "search").agg(
        representative, F.sum("copies").alias("copies")
    )
    fields = "search", "digest", "key", "indent", "copies"
    fragment_list = F.collect_list(F.struct(*fields, "start", "size"))
    by_document = distinct.select("search", "digest", "copies", "example.*").groupBy(
        *KEY_COLUMNS
    )
    udf_args = (
        F.col("bytes"),
        F.col("wanted.search"),
        F.col("wanted.start"),
        F.col("wanted.size"),
    )
    encoders = {search.name: search.spell for search in searches}
    bodies = apply_row_udf(
        partial(_extract_fragment_bodies, spellings=encoders),
        "array<binary>",
        *udf_args,
    )
    return (
        texts.join(by_document.agg(fragment_list.alias("wanted")), KEY_COLUMNS)
        .select("wanted", bodies.alias("body"))
        .select(F.inline(F.arrays_zip("wanted", "body")))
        .select(*(f"wanted.{field}" for field in fields), "body")
    )


def _extract_fragment_bodies(
    text: bytes,
    search_names: list[str],
    starts: list[int],
    sizes: list[int],
    spellings: dict[str, TextEncoder],
) -> list[bytes]:
    encoded = {name: spellings[name](text) for name in set(search_names)}
    return [
        encoded[name][start : start + size]
        for name, start, size in zip(search_names, starts, sizes)
    ]


@saved
def _repeats(
    fragments: DataFrame, window: int, stride: int, work_uri: str
) -> DataFrame:
    """Find the ``REPEATS`` ranges in distinct fragments of at most ``stride`` windows each."""
    oversized_keys = (
        fragments.groupBy("key").count().where(F.col("count") > COLLECTION_FRAGMENTS)
    )
    oversized_keys = materialize(oversized_keys, "crowded")
    if stride == 1 or oversized_keys.isEmpty():
        return _search_fragments(fragments, window, work_uri)

    with_counts = lookup_join(fragments, oversized_keys, ["key"], "left")
    is_oversized = F.col("count").isNotNull()
    stride = max(1, stride // SPLIT_FACTOR)
    subfragments = materialize(
        _split_fragments(with_counts.where(is_oversized), window, stride), "pieces"
    )
    distinct = subfragments.groupBy("digest", "key", "indent", "body").agg(
        F.sum("copies").alias("copies")
    )
    subfragment_repeats = _repeats(
        materialize(distinct, "merged"), window, stride, work_uri
    )
    parent_offsets = subfragments.select("digest", "whole", "shift")
    parent_repeats = lookup_join(
        parent_offsets, subfragment_repeats, ["digest"]
    ).select("whole", F.col("shift") + F.col("first"), F.col("shift") + F.col("last"))
    return _search_fragments(with_counts.where(~is_oversized), window, work_uri).union(
        parent_repeats
    )


def _split_fragments(fragments: DataFrame, window: int, stride: int) -> DataFrame:
    """Split fragments into subfragments of at most ``stride`` windows, with more selective keys.

    All windows that start in one band of ``stride`` columns share a core substring, which is hashed
    into the key. Identical windows still share a key; at stride 1 each key has only one distinct
    subfragment.
    """
    indent, band = F.col("indent"), F.col("band")
    last_start = indent + F.length("body") - window
    bands = F.sequence(indent - indent % stride, last_start, F.lit(stride))
    first = F.greatest(band, indent)
    last = F.least(band + stride - 1, last_start)
    core = F.substring("body", band + stride - indent, window - stride + 1)
    subfragment = F.substring("body", first - indent + 1, last - first + window)
    return fragments.withColumn("band", F.explode(bands)).select(
        F.col("digest").alias("whole"),
        (first - indent).alias("shift"),
        F.unhex(F.sha2(subfragment, 256)).alias("digest"),
        F.xxhash64("key", band, core).alias("key"),
        first.alias("indent"),
        "copies",
        subfragment.alias("body"),
    )


def _search_fragments(fragments: DataFrame, window: int, work_uri: str) -> DataFrame:
    by_key = fragments.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(
        partial(_search_partition, window=window, work_uri=work_uri), REPEATS
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], window: int, work_uri: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for collection in _rebatch_by_key(batches):
        needs_index = _needs_index(collection, window)
        duplicates = collection.filter(
            ~needs_index & (collection["copies"].to_numpy() > 1)
        )
        starts = np.zeros(len(duplicates), np.int32)
        ends = pc.binary_length(duplicates["body"])
        yield pa.record_batch(
            {"digest": duplicates["digest"], "first": starts, "last": ends.cast("i4")}
        )
        if (
            any(pending)
            and sum(map(len, pending)) + needs_index.sum() > COLLECTION_FRAGMENTS
        ):
            yield _search_collection(pa.concat_batches(pending), window, work_uri)
            pending = []
        pending.append(collection.filter(needs_index))
    if any(pending):
        yield _search_collection(pa.concat_batches(pending), window, work_uri)


def _needs_index(collection: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag fragments that may share a window with another, unless both already have duplicates.

    Identical windows start in the same band of columns, so their fragments share that band's core.
    """
    stride = max(1, window // SPLIT_FACTOR)
    rows_by_core = defaultdict(list)
    bodies, indents, copies = (
        collection.select(["body", "indent", "copies"]).to_pydict().values()
    )
    for row, (body, indent) in enumerate(zip(bodies, indents)):
        for start in range(-(indent % stride), len(body) - window + 1, stride):
            rows_by_core[
                indent + start, body[start + stride - 1 : start + window]
            ].append(row)
    needs_index = np.zeros(len(collection), dtype=bool)
    for rows in rows_by_core.values():
        if len(rows) > 1 and any(copies[row] == 1 for row in rows):
            needs_index[rows] = True
    return needs_index


def _search_collection(
    collection: pa.RecordBatch, window: int, work_uri: str
) -> pa.RecordBatch:
    with BucketStore(work_uri, PILES) as store:
        is_repeated = _flag_repeated_windows(collection, window, store)
    fragment_indices, columns = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    offsets = (columns - collection["indent"].to_numpy()[fragment_indices]).astype(
        np.int32
    )
    digests = collection["digest"].take(fragment_indices[::2])
    ends = offsets[1::2] + (window - 1)
    return pa.record_batch({"digest": digests, "first": offsets[::2], "last": ends})


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows into collections without splitting a key across them."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > COLLECTION_FRAGMENTS:
            keys = buffer["key"].to_numpy()
            size = np.searchsorted(keys, keys[COLLECTION_FRAGMENTS - 1], "right")
            if size == len(buffer):
                break
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _flag_repeated_windows(
    collection: pa.RecordBatch, window: int, store: BucketStore
) -> np.ndarray:
    """Return a fragment-by-column mask of the positions where a repeated window starts."""
    bodies = collection["body"].to_pylist()
    indents = collection["indent"].to_numpy()
    ends = indents + np.fromiter(map(len, bodies), np.int64)
    # Fragments are deduplicated, so one with several copies shares every suffix with omitted rows.
    columns = np.arange(ends.max() + 1)[:, None]
    has_window = (indents <= columns) & (columns <= ends - window)
    is_repeated = has_window & (collection["copies"].to_numpy() > 1)
    suffix_mask = is_repeated.reshape(-1)
    for bucket in build_index(bodies, indents, store):
        rows = np.flatnonzero(bucket["lcp"] >= window)
        suffix_mask[bucket["suffix"][rows]] = suffix_mask[
            bucket["suffix"][rows - 1]
        ] = True
    return is_repeated.T
