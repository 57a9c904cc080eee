"""Test the collection BWT against sorted suffixes, and deduplication against window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from fairstream.llm import fragments, queries, suffix_dedup
from fairstream.llm.bwt import BucketStore, build_index
from fairstream.llm.suffix_dedup import remove_repeated_bytes
from fairstream.operators import joins
from fairstream.session import temporary_setting
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    load_sample_table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, frame, write_parquet


def reference_dedup(texts, window: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    ngrams = [
        [text[i : i + window] for i in range(len(text) - window + 1)]
        for text in encoded
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for text, doc_ngrams in zip(encoded, ngrams):
        removed = np.zeros(len(text), dtype=bool)
        for start, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                removed[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def reference_passages(texts, window: int) -> list[list[tuple]]:
    matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    words = [tuple(match[0] for match in doc_matches) for doc_matches in matches]
    ngrams = [
        [doc[i : i + window] for i in range(len(doc) - window + 1)] for doc in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for doc_matches, doc_ngrams in zip(matches, ngrams):
        covered = np.zeros(len(doc_matches), dtype=bool)
        for start, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                covered[start : start + window] = True
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(doc_matches)), covered.__getitem__)
            if is_covered
        ]
        results.append(
            [(doc_matches[run[0]].start(), doc_matches[run[-1]].end()) for run in runs]
        )
    return results


def assert_matches_reference_dedup(spark, texts, window: int) -> None:
    rows_by_id = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, texts), window)
    )
    actual = [
        (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == reference_dedup(texts, window)


def count_shuffles_by_key(monkeypatch, docs_df) -> Counter:
    """Count the shuffles in a byte- and word-level search, grouped by first partitioning column."""
    shuffle_counts = Counter()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts.update(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
        original_write(writer, path)

    no_broadcasts = temporary_setting(
        docs_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1
    )
    with no_broadcasts, monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        remove_repeated_bytes(docs_df, passage_words=51)
    return shuffle_counts


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(b"\0ab\xff")), st.integers(0, 4)), min_size=1
    ),
    st.sampled_from([1, 1, 2, 3, 64]),
)
def test_index_matches_sorted_suffixes(tmp_path_factory, collection, period):
    strings = [bytes(s) for s, _ in collection]
    offsets = [offset for _, offset in collection]
    store_dir = tmp_path_factory.mktemp("piles")
    with BucketStore(store_dir.as_uri(), period) as store:
        buckets = [
            bucket.tolist() for bucket in build_index(strings, np.array(offsets), store)
        ]
    assert not list(store_dir.iterdir())

    for bucket_id, bucket in enumerate(buckets):
        suffixes = sorted(
            (
                text[i:],
                -(offset + len(text)),
                string_id,
                offset + i,
                text[i - 1] + 1 if i else 0,
            )
            for string_id, (text, offset) in enumerate(zip(strings, offsets))
            for i in range(len(text) + 1)
            if (offset + i) % period == bucket_id
        )
        predecessors = [b"", *(suffix[0] for suffix in suffixes)]
        assert bucket == [
            (
                symbol,
                len(os.path.commonprefix([previous, text])),
                column * len(strings) + string_id,
            )
            for previous, (text, _, string_id, column, symbol) in zip(
                predecessors, suffixes
            )
        ]


@given(st.lists(st.text("ab", max_size=60), max_size=4), st.integers(1, 20))
def test_equal_windows_get_equal_keys_and_columns(texts, window):
    locations = {}
    for text in map(str.encode, texts):
        starts = []
        for key, _, first_column, size, start, n_extra, _ in fragments.Fragmenter(
            window
        ).fragments(text):
            n_windows = size - window + 1
            for offset in range(n_windows + n_extra):
                starts.append(start + offset)
                location = key, first_column + offset % n_windows
                assert (
                    locations.setdefault(text[start + offset :][:window], location)
                    == location
                )
        assert starts == list(range(len(text) - window + 1))


def test_query_matches_brute_force(spark):
    docs = load_sample_table("documents")
    texts = [doc["text"] for doc in docs]
    expected = []
    for doc, (spans, kept_bytes), passages in zip(
        docs, reference_dedup(texts, 400), reference_passages(texts, 51)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        passage_stats = sum(end - start for start, end in passages), len(passages)
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                *passage_stats,
            )
        )
    assert_rows_equal(queries.suffix_array_dedup(spark, data_dir("sf0.001")), expected)


def test_query_reports_passages_over_50_words_and_under_400_bytes(spark, tmp_path):
    passage = " ".join(f"a{n}" for n in range(51))
    short_passage = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"one {short_passage} two",
        f"three {short_passage}",
    ]
    write_parquet(tmp_path / "documents.parquet", enumerate(texts), TEXTS_SCHEMA)
    result_df = queries.suffix_array_dedup(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_passage_bytes", "n_passages"),
        [(0, 0, len(passage), 1), (1, 0, len(passage), 1), (2, 0, 0, 0), (3, 0, 0, 0)],
    )


@pytest.mark.parametrize("window", [1, 9])
def test_finds_passages_with_edge_case_rows_whitespace_and_hot_keys(
    spark, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "COLLECTION_FRAGMENTS", 12)
    rng = random.Random(window)
    tokens = [word + space for word in ("a", "bé") for space in (" ", "\n", "\t ")]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(25)]
    texts += [None, "", " \n", "z", " c" * 9, " d" * 10, "ef " * 20_000]
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)] + [
        (1, generate_text(rng, 12))
    ] * 2
    texts = [text for _, text in rows]
    result_df = remove_repeated_bytes(
        frame(spark, rows, TEXTS_SCHEMA), passage_words=window
    )
    expected = zip(rows, reference_dedup(texts, 400), reference_passages(texts, window))
    assert_rows_equal(
        result_df.select(
            "doc_id", "text", "removed_spans", "kept_bytes", "passage_spans"
        ),
        [(*row, *dedup_result, passages) for row, dedup_result, passages in expected],
    )


@pytest.mark.parametrize("words", [0, 5462])
def test_rejects_passage_lengths_outside_index_limits(spark, words):
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeated_bytes(frame(spark, [], TEXTS_SCHEMA), passage_words=words)


def test_handles_length_threshold_overlaps_and_very_long_texts(spark):
    rng = random.Random(0)
    exact = generate_text(rng, 200)[:400]
    short = generate_text(rng, 200)[:399]
    long = generate_text(rng, 30_000, "ru")
    texts = [
        f"1{exact}1",
        f"2{exact}2",
        f"1{short}1",
        f"2{short}2",
        None,
        "",
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        long,
        "é" + long[35_000:36_500] + "è",
        "ab " * 100_000,
        exact[:200],
        exact[200:],
    ]
    assert_matches_reference_dedup(spark, texts, 400)


@pytest.mark.parametrize("window", [1, 14])
def test_short_windows_over_small_alphabet_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("abé", k=rng.randrange(90))) for _ in range(40)] + [
        "z"
    ]
    assert_matches_reference_dedup(spark, texts, window)


def test_splitting_hot_keys_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COLLECTION_FRAGMENTS", 12)
    rng = random.Random(3)
    passage = generate_text(rng, 20)
    texts = [
        generate_text(rng, 6) + passage[rng.randrange(2) :] + generate_text(rng, 6)
        for _ in range(50)
    ]
    assert_matches_reference_dedup(spark, texts + texts[:3], 40)


def test_salting_hot_keys_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LANE_ROWS", 2)
    rng = random.Random(4)
    passage = generate_text(rng, 20)
    texts = [generate_text(rng, 6) + passage + generate_text(rng, 6) for _ in range(12)]
    texts += [*texts[:5], None, "", "ab " * 90, *[generate_text(rng, 15)] * 3]
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)] + [
        (1, generate_text(rng, 12))
    ] * 2
    texts = [text for _, text in rows]
    result_df = remove_repeated_bytes(
        frame(spark, rows, TEXTS_SCHEMA).repartition(8), 40, passage_words=6
    )
    expected = zip(rows, reference_dedup(texts, 40), reference_passages(texts, 6))
    assert_rows_equal(
        result_df.select(
            "doc_id", "text", "removed_spans", "kept_bytes", "passage_spans"
        ),
        [(*row, *dedup_result, passages) for row, dedup_result, passages in expected],
    )


def test_many_duplicates_add_no_shuffle_and_both_searches_reuse_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", joins.NARROW_ROW_BYTES)
    rng = random.Random(5)
    passage = generate_text(rng, 300)
    docs_df = create_documents_df(
        spark,
        [generate_text(rng, 80) + passage + generate_text(rng, 80) for _ in range(3)],
    )
    # Shuffled by id: the texts, the fragments to fetch from them, and each search's ranges.
    assert count_shuffles_by_key(monkeypatch, docs_df) == {
        "key": 8,
        "digest": 5,
        "id": 4,
    }


def test_fragments_with_only_exact_duplicates_are_not_fetched(spark, monkeypatch):
    fetched_counts = []
    original_repeats = suffix_dedup._repeats

    def spy_repeats(rows, *args):
        fetched_counts.append(rows.count())
        return original_repeats(rows, *args)

    monkeypatch.setattr(suffix_dedup, "_repeats", spy_repeats)
    rng = random.Random(6)
    assert_matches_reference_dedup(
        spark, [generate_text(rng, 300)] * 3 + [generate_text(rng, 300)], 400
    )
    assert fetched_counts == [0]


def test_handles_edge_case_ids_duplicate_rows_and_conflicting_columns(
    spark, either_join
):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (1, "uvwxyz"),
        (None, "-uvwx-"),
        (None, "unique"),
        (2, None),
    ]
    actual = remove_repeated_bytes(
        with_conflicting_columns(frame(spark, rows, TEXTS_SCHEMA)), 4
    ).collect()
    counts = Counter((row.doc_id, bytes(row.kept_bytes)) for row in actual)
    assert counts == {
        (1, b""): 2,
        (1, b"yz"): 1,
        (None, b"--"): 1,
        (None, b"unique"): 1,
        (2, b""): 1,
    }
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(frame(spark, [], TEXTS_SCHEMA)).collect() == []
