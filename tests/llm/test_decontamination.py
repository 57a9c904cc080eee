"""Test benchmark overlap detection against SQL and brute-force n-gram references."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairstream.llm import decontamination, queries, queries_sql
from fairstream.llm.decontamination import drop_contaminated, find_contamination
from fairstream.llm.windows import index_windows
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, frame

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9)

QUESTION = "one two three four five six seven eight nine ten eleven twelve thirteen"
BENCHMARK = [
    (10, f"{QUESTION} more"),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Café, OK?"),
    (4, None),
]
BENCHMARK += [(5, " ... "), (None, "nameless item")]


@pytest.fixture(params=["one set", "several sets"])
def benchmark(spark, request, monkeypatch):
    """A synthetic benchmark, once with the default broadcast limit and once with one it exceeds."""
    if request.param == "several sets":
        monkeypatch.setattr(decontamination, "BROADCAST_TEXT_BYTES", 60)
    return with_conflicting_columns(frame(spark, BENCHMARK, BENCHMARK_SCHEMA))


def test_query_matches_sql_reference(spark):
    folder = data_dir("sf0.001")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(queries_sql.BENCHMARK_OVERLAP)
        result = queries.benchmark_decontamination(spark, folder)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
    assert result.where("contaminated").count() > 0


@given(st.lists(WORD_LISTS, max_size=5), WORD_LISTS, st.integers(1, 4))
def test_hits_match_brute_force(items, words, window_size):
    expected_positions = set()
    expected_item_ids = set()
    for item_id, item in enumerate(items):
        size = min(window_size, len(item))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if item]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                expected_positions.update(range(start, start + size))
                expected_item_ids.add(item_id)
    is_hit, item_ids = index_windows(
        list(enumerate(map(b" ".join, items))), window_size
    ).hits(words)
    assert (set(np.flatnonzero(is_hit)), item_ids) == (
        expected_positions,
        expected_item_ids,
    )


def test_hash_collision_is_not_a_match():
    index = index_windows([(1, b"a b")], 2)
    colliding_index = index._replace(
        multiplier=np.uint64(1), hashes=np.array([3], dtype=np.uint64)
    )
    assert colliding_index.hits([b"a", b"b"])[1] == {1}
    assert colliding_index.hits([b"b", b"a"])[1] == set()


def test_edge_cases_and_contamination_threshold(spark, benchmark):
    long_text = generate_text(random.Random(0), 200_000)
    cases = [
        (1, None, 0, 0, [], False),
        (2, "", 0, 0, [], False),
        (3, QUESTION.upper().replace(" ", "-\n") + " x" * 247, 260, 13, [9, 10], True),
        (4, QUESTION + " x" * 248, 261, 13, [9, 10], False),
        (5, QUESTION[4:], 12, 0, [], False),
        (6, "CAFÉ ok, a nameless item", 5, 2, [], True),
        (None, "café ok", 2, 2, [3], True),
        (None, "café ok", 2, 2, [3], True),
        (7, f"{long_text} {QUESTION} more café ok", 200_016, 16, [3, 9, 10], False),
    ]
    docs = with_conflicting_columns(
        frame(spark, [case[:2] for case in cases], TEXTS_SCHEMA)
    )
    result = find_contamination(docs, benchmark)
    assert_rows_equal(
        result.select("doc_id", "text", "n_words", "n_hit", "item_ids", "contaminated"),
        cases,
    )
    assert_conflicting_columns_preserved(result.collect())


def test_drops_contaminated_documents_and_spans(spark, benchmark):
    padding = " x" * 100
    rows = [
        (1, None),
        (2, "café ok"),
        (3, f"é: «{padding} Café -- OK!{padding} nameless item"),
    ]
    docs = frame(spark, rows, TEXTS_SCHEMA)
    assert_rows_equal(drop_contaminated(docs, benchmark), [rows[0], rows[2]])
    cleaned_docs = drop_contaminated(docs, benchmark, cut_spans=True)
    assert_rows_equal(cleaned_docs, [rows[0], (3, f"é: «{padding} !{padding} ")])


def test_supports_string_item_ids(spark, benchmark):
    string_id_benchmark = benchmark.selectExpr(
        "concat('quiz-', item_id) AS item_id", "text"
    )
    result = find_contamination(
        frame(spark, [(1, QUESTION), (2, "nameless item")], TEXTS_SCHEMA),
        string_id_benchmark,
    )
    assert_rows_equal(
        result.select("doc_id", "item_ids"), [(1, ["quiz-10", "quiz-9"]), (2, [])]
    )


def test_empty_benchmark_has_no_matches(spark):
    result = find_contamination(
        frame(spark, [(1, "a b")], TEXTS_SCHEMA), frame(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result, [(1, "a b", 2, 0, [], [], False)])
