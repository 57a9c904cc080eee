"""Deduplicate passages across the corpus by hashing sliding runs of sentences.

A passage can also start or end mid-sentence, so texts are compared by sliding word windows as well:
first as whole fragments, then window by window only where distinct fragments share an anchor.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from fairstream.arguments import require_int
from fairstream.functions.batches import coalesce_batches
from fairstream.llm.ranges import merge_ranges, remove_spans_from_text, with_spans
from fairstream.llm.rows import (
    KEY_COLUMNS,
    document_key,
    iter_python_slices,
    unused_column_name,
    limit_arrow_batch_size,
    utf8,
)
from fairstream.llm.steps import saved
from fairstream.sources.storage import materialize

# A sentence ends at a newline, at . ! or ? followed by whitespace, or at a full-width terminator.
# It includes any closing quotes, closing brackets and trailing whitespace.
SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())

# Letters of scripts that are written without spaces. Each one starts a new word.
UNSPACED_LETTER = re.compile(
    r"[\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # Han
    r"\u3041-\u3096\u30a1-\u30fa\uff66-\uff9d"  # kana
    r"\u0e01-\u0e2e\u0e81-\u0eae\u1780-\u17b3"  # Thai, Lao, Khmer
    r"\u0f40-\u0f6c\u1000-\u102a]"  # Tibetan, Burmese
)

# Number of spans a task buffers for map-side duplicate detection before the shuffle.
SPANS_IN_MEMORY = 500_000

# Number of windows per chunk when selecting anchors.
WINDOWS_AT_ONCE = 1 << 14

SPANS = "high bigint, low bigint, id bigint, variant bigint, start int, end int, seen boolean"
RANGE = [*KEY_COLUMNS, "start", "end"]

IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))

# The concatenated 128-bit hashes of a text's spans, with their start and end offsets.
HashedSpans = tuple[bytes, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a repeated span as a duplicate rather than a chance match.

    A run of sentences qualifies if it has at least ``sentences`` sentences and ``min_words`` words.
    A run of ``enough_words`` words always qualifies, which catches one or two long sentences.
    Any ``passage_words`` consecutive words also qualify, regardless of sentence boundaries.
    In scripts without spaces, such as Chinese and Japanese, each letter counts as a word.
    """

    sentences: int = 3
    min_words: int = 30
    enough_words: int = 40
    passage_words: int = 51

    def __post_init__(self):
        require_int("sentences", self.sentences)
        require_int("min_words", self.min_words)
        require_int("enough_words", self.enough_words, minimum=self.min_words)
        require_int("passage_words", self.passage_words)

    def spans(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the shortest qualifying runs that start or end at each sentence.

        Together they cover every sentence of any longer qualifying run.
        """
        count = len(word_counts)
        forward = self._shortest_runs(word_counts)
        backward = count - self._shortest_runs(word_counts[::-1])
        starts, stops = np.hstack([forward, backward[::-1]])
        return np.divmod(np.unique(starts * (count + 1) + stops), count + 1)

    def _shortest_runs(self, word_counts: np.ndarray) -> np.ndarray:
        starts = np.arange(len(word_counts))
        prefix_sums = np.cumsum(word_counts)
        targets = prefix_sums - word_counts + [[self.min_words], [self.enough_words]]
        min_words_stops, enough_words_stops = np.searchsorted(prefix_sums, targets) + 1
        stops = np.minimum(
            np.maximum(starts + self.sentences, min_words_stops), enough_words_stops
        )
        return np.array([starts, stops])[:, stops <= len(word_counts)]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Add ``removed_spans``, the byte ranges of repeated passages, and the remaining ``kept_text``.

    A sentence is removed if it is in a run that qualifies under ``rule`` and also occurs earlier:
    in a document with a smaller id, or earlier in the same document. A word and its trailing
    whitespace are removed if it is in a window of ``rule.passage_words`` words that occurs earlier.
    Both comparisons use 128-bit hashes that ignore ASCII case and the type and amount of
    whitespace. Everything else is preserved byte for byte.

    Null texts stay null, and long texts are never truncated. Null ids sort last. Distinct texts
    with the same id are ordered by hash, and rows with the same id and text are treated as one
    document and get the same result. Empty input produces empty output.
    """
    annotated = with_spans(docs, _later_occurrences(docs, rule), "removed_spans")
    return annotated.withColumn(
        "kept_text", remove_spans_from_text(F.col("removed_spans"))
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Like ``remove_repeated_spans``, but overwrite ``text`` and drop rows that become blank."""
    spans_column = unused_column_name(docs)
    annotated = with_spans(docs, _later_occurrences(docs, rule), spans_column)
    deduplicated = annotated.withColumn(
        "text", remove_spans_from_text(F.col(spans_column))
    )
    return deduplicated.where(
        (F.size(spans_column) == 0) | F.col("text").rlike(r"\S")
    ).drop(spans_column)


@saved
def _later_occurrences(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the merged byte ranges of all sentence runs and word windows that occur earlier."""
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    size = rule.passage_words
    runs = _later_ranges(docs, partial(_hash_sentence_runs, rule=rule))
    fragments = _fragments(docs, size)
    candidates = with_spans(docs, _partly_shared(fragments), "parts").where(
        "size(parts) > 0"
    )
    bounds = F.col("parts.start"), F.col("parts.end")
    windows = _later_ranges(candidates, partial(_hash_word_windows, size=size), *bounds)
    return merge_ranges(
        runs.union(windows).union(fragments.where("is_later").select(*RANGE))
    )


@saved
def _later_ranges(
    docs: DataFrame, spans_of: Callable[..., HashedSpans], *bounds: Column
) -> DataFrame:
    return (
        _flag_duplicate_spans(docs, spans_of, *bounds).where("is_later").select(*RANGE)
    )


@saved
def _fragments(docs: DataFrame, size: int) -> DataFrame:
    fragments = _flag_duplicate_spans(docs, partial(_hash_fragments, size=size))
    return fragments.select(F.col("high").alias("anchor"), *RANGE, "is_later")


@saved
def _partly_shared(fragments: DataFrame) -> DataFrame:
    """Return the ranges of first-occurrence fragments that may share windows with another one."""
    first_occurrences = fragments.where(~F.col("is_later"))
    shared_anchors = (
        first_occurrences.groupBy("anchor").count().where(F.col("count") > 1)
    )
    return merge_ranges(
        first_occurrences.join(
            materialize(shared_anchors, "anchors"), "anchor", "left_semi"
        )
    )


def _flag_duplicate_spans(
    docs: DataFrame, spans_of: Callable[..., HashedSpans], *arguments: Column
) -> DataFrame:
    """Group identical spans in one shuffle and flag all but the first as ``is_later``.

    Duplicates already flagged as ``seen`` on the map side are salted to avoid skew. However common
    a passage is, its group receives only one row per ``SPANS_IN_MEMORY`` spans or per task.

    ``seen`` determines a span's shuffle partition and depends on input order. Texts are sorted so
    that a task retried after executor loss partitions every span the same way.
    """
    texts = docs.select(*document_key(), utf8().alias("bytes"), *arguments)
    texts = texts.sortWithinPartitions(*KEY_COLUMNS)
    spans = texts.mapInArrow(partial(_hash_partition_spans, spans_of=spans_of), SPANS)
    salt = F.when(F.col("seen"), F.xxhash64(*KEY_COLUMNS, "start"))
    hash_window = Window.partitionBy("high", "low", "lane").orderBy(
        *KEY_COLUMNS, "start"
    )
    first = F.first(F.struct(*KEY_COLUMNS, "start")).over(
        hash_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = F.col("seen") | (F.struct(*KEY_COLUMNS, "start") != first)
    return spans.withColumn("lane", salt).withColumn("is_later", is_duplicate)


def _hash_partition_spans(
    batches: Iterator[pa.RecordBatch], spans_of: Callable[..., HashedSpans]
) -> Iterator[pa.RecordBatch]:
    slices = (
        values for batch in batches for values in iter_python_slices(batch.columns)
    )
    hashed = (_hash_slice_spans(spans_of, *values) for values in slices)
    for spans in coalesce_batches(hashed, SPANS_IN_MEMORY):
        spans = spans.sort_by(
            [(name, "ascending") for name in ("high", "low", *KEY_COLUMNS, "start")]
        )
        seen = _same_as_previous(spans, "high", "low")
        is_duplicate_row = seen & _same_as_previous(spans, *KEY_COLUMNS, "start")
        yield spans.append_column("seen", pa.array(seen)).filter(~is_duplicate_row)
    pa.default_memory_pool().release_unused()


def _same_as_previous(rows: pa.RecordBatch, *names: str) -> np.ndarray:
    matches_previous = np.arange(len(rows)) > 0
    for name in names:
        values = rows[name].to_numpy()
        matches_previous[1:] &= values[1:] == values[:-1]
    return matches_previous


def _hash_slice_spans(
    spans_of: Callable[..., HashedSpans],
    ids: list[int],
    variants: list[int],
    *arguments: list,
) -> pa.RecordBatch:
    digests, starts, ends = zip(*map(spans_of, *arguments))
    counts = list(map(len, starts))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    doc_keys = np.repeat(ids, counts), np.repeat(variants, counts)
    columns = [high, low, *doc_keys, np.concatenate(starts), np.concatenate(ends)]
    return pa.record_batch(columns, names=["high", "low", *KEY_COLUMNS, "start", "end"])


def _hash_sentence_runs(text: bytes, rule: SpanRule) -> HashedSpans:
    """Return the hashes and byte ranges of the sentence runs that qualify under ``rule``."""
    bounds = [len(text) - len(text.lstrip())]
    bounds += [match.end() for match in SENTENCE_END.finditer(text, bounds[0])]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    sentences = [
        b" ".join(_words(text[start:end])) for start, end in zip(bounds, bounds[1:])
    ]
    starts, stops = rule.spans(
        np.array([s.count(b" ") + 1 for s in sentences], dtype=np.int64)
    )
    runs = (
        b" ".join(sentences[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    offsets = np.array(bounds, dtype=np.int32)
    return b"".join(map(xxh3_128_digest, runs)), offsets[starts], offsets[stops]


def _hash_fragments(text: bytes, size: int) -> HashedSpans:
    """Hash the text covered by each run of windows with the same anchor.

    The ``high`` half is the anchor's hash. A window's anchor (minimizer) is the n-gram, a third of
    the window long, with the smallest sum of word hashes, taking the leftmost on ties. Identical
    windows therefore have identical anchors, and most adjacent windows share one.
    """
    words = _words(text)
    anchor_size = max(1, size // 3)
    if len(words) < size:
        return b"", np.empty(0, np.int32), np.empty(0, np.int32)
    prefix_sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
        out=prefix_sums[1:],
    )
    windows = sliding_window_view(
        prefix_sums[anchor_size:] - prefix_sums[:-anchor_size], size - anchor_size + 1
    )
    chunks = np.array_split(windows, 1 + len(windows) // WINDOWS_AT_ONCE)
    window_anchors = np.concatenate(
        [chunk.argmin(axis=1) for chunk in chunks]
    ) + np.arange(len(windows))
    anchor_starts, starts = np.unique(window_anchors, return_index=True)
    stops = np.append(starts[1:], len(windows)) + size - 1
    digests = (
        xxh3_64_digest(b" ".join(part))
        for anchor_start, start, stop in zip(
            anchor_starts.tolist(), starts.tolist(), stops.tolist()
        )
        for part in (
            words[anchor_start : anchor_start + anchor_size],
            words[start:stop],
        )
    )
    offsets = _word_offsets(text, words)
    return b"".join(digests), offsets[starts], offsets[stops]


def _hash_word_windows(
    text: bytes, starts: list[int], ends: list[int], size: int
) -> HashedSpans:
    """Hash every window of ``size`` words within the given byte ranges."""
    words = _words(text)
    offsets = _word_offsets(text, words)
    start_indices, end_indices = np.searchsorted(offsets, [starts, ends])
    window_starts = np.concatenate(
        list(map(np.arange, start_indices, end_indices - size + 1))
    )
    windows = (
        b" ".join(words[start : start + size]) for start in window_starts.tolist()
    )
    return (
        b"".join(map(xxh3_128_digest, windows)),
        offsets[window_starts],
        offsets[window_starts + size],
    )


def _word_offsets(text: bytes, words: list[bytes]) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_byte_offsets = np.flatnonzero(IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
    return np.append(word_byte_offsets[np.cumsum(lengths) - lengths], len(text)).astype(
        np.int32
    )


def _words(text: bytes) -> list[bytes]:
    """Split a text into words, lowercasing A-Z and discarding only whitespace."""
    if not text.isascii():
        spaced = UNSPACED_LETTER.sub(r" \g<0>", text.decode(errors="surrogateescape"))
        text = spaced.encode(errors="surrogateescape")
    return text.lower().split()
