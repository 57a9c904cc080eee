"""Tests for the end-to-end pipeline, and for every query on edge-case and empty tables."""

import inspect
import random

import pytest

import corpus_pipeline
from fairstream.llm import queries
from fairstream.llm.pieces import Tokenizer, load_piece_model
from fairstream.llm.tables import SCHEMAS, read_table
from fairstream.sources.storage import load_table, materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import write_parquet

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def write_tables(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus of six documents and pages with duplicate rows and nulls in every column."""
    text = generate_text(random.Random(0), 60)
    documents = [(1, text, "en", "a", 9)] * 2 + [(None, text[::-1], None, None, None)]
    documents += [(2, None, "en", "a", 0), (3, "", "de", "b", 0), (None,) * 5]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=documents,
        pages=[(doc_id, lang, text) for doc_id, text, lang, _, _ in documents],
        benchmark=[(None, "a b"), (1, None), (2, ""), (2, "")],
        labels=[(1, 1, 0), (1, 1, 0), (2, None, 1), (3, 0, None), (None, 0, 0)],
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    passage = generate_text(rng, 55)
    question = generate_text(rng, 20)
    long_text = generate_text(rng, 3000)
    a, b, c = (generate_text(rng, 120) for _ in range(3))
    clean_texts = {
        i: generate_text(rng, 1 + 9 * i, ["en", "de"][i % 2]) for i in range(20)
    }
    clean_texts |= {20: long_text, 22: f"{a}\n{passage}"}
    dirty_texts = {
        30: None,
        32: "123 ***",
        34: clean_texts[4],
        36: f"{long_text} End",
        38: f"{passage}\n{b}",
    }
    dirty_texts |= {40: f"{c} {question}", 42: passage}
    documents = [
        (i, text, ["en", "de"][i % 2], "s", len(text or ""))
        for i, text in (clean_texts | dirty_texts).items()
    ]
    input_dir = write_tables(tmp_path, documents=documents, benchmark=[(1, question)])

    rows_by_id = collect_by_id(corpus_pipeline.run(spark, input_dir))
    tokenizer = Tokenizer(load_piece_model())
    assert {
        i: tokenizer.decode(row.token_ids) for i, row in rows_by_id.items()
    } == clean_texts | {38: b}
    for row in rows_by_id.values():
        assert (row.n_chars, row.n_tokens, row.round_trip) == (
            len(row.text),
            len(row.token_ids),
            True,
        )


def test_stages_preserve_input_columns_on_edge_case_rows(spark, odd_corpus):
    input_df = docs_df = with_conflicting_columns(
        read_table(spark, odd_corpus, "documents")
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus), "stage")
        row_counts.append((stage(spark, input_df, odd_corpus).count(), docs_df.count()))
    assert row_counts == [(3, 3), (3, 2), (6, 2), (6, 2), (6, 2)]
    assert_conflicting_columns_preserved(docs_df.collect())


def test_cli_publishes_tokenized_documents(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", odd_corpus, str(tmp_path)])
    corpus_pipeline.main()
    assert load_table(spark, str(tmp_path)).where("round_trip").count() == 2


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_preserve_row_count_on_edge_case_rows(spark, odd_corpus, query):
    assert len(query(spark, odd_corpus).collect()) == 6


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
