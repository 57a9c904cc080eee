"""Test sentence-span deduplication against a brute-force scan of sentence spans and word windows."""

import random
import re
from collections import Counter

import pytest

from fairstream.llm import queries, span_dedup
from fairstream.llm.span_dedup import SpanRule, remove_repeated_spans
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    load_sample_table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import data_dir, frame

SENTENCE_PATTERN = re.compile(
    r"""\S.*?(?:[.!?]["')\]]*\s|\n|\Z)\s*""", re.ASCII | re.DOTALL
)
WORD_PATTERN = re.compile(r"\S+\s*", re.ASCII)


def find_duplicate_positions(text: str, size: int, seen: set) -> set[int]:
    """Return character positions in ``size``-word windows found in ``seen``; add new ones to it."""
    matches = list(WORD_PATTERN.finditer(text))
    positions = set()
    words = tuple(match[0].encode().lower().strip() for match in matches)
    for start in range(len(words) - size + 1):
        if (window := words[start : start + size]) in seen:
            positions.update(
                range(matches[start].start(), matches[start + size - 1].end())
            )
        seen.add(window)
    return positions


def reference_dedup(texts, rule: SpanRule) -> list[str]:
    """Deduplicate by checking all qualifying spans, up to three sentences longer than required."""
    seen_spans = set()
    seen_windows = set()
    results = []
    for text in texts:
        sentences = SENTENCE_PATTERN.findall(text)
        removed_sentences = set()
        for start in range(len(sentences)):
            words, n_checked = (), 0
            for stop in range(start + 1, len(sentences) + 1):
                words += tuple(sentences[stop - 1].encode().lower().split())
                meets_minimums = (
                    stop - start >= rule.sentences and len(words) >= rule.min_words
                )
                if meets_minimums or len(words) >= rule.enough_words:
                    removed_sentences.update(
                        range(start, stop) if words in seen_spans else ()
                    )
                    seen_spans.add(words)
                    if (n_checked := n_checked + 1) > 3:
                        break
        removed_positions = find_duplicate_positions(
            text, rule.passage_words, seen_windows
        )
        for i, sentence in enumerate(SENTENCE_PATTERN.finditer(text)):
            removed_positions.update(
                range(*sentence.span()) if i in removed_sentences else ()
            )
        results.append(
            "".join(char for i, char in enumerate(text) if i not in removed_positions)
        )
    return results


def run_span_dedup(spark, texts, rule: SpanRule = SpanRule()) -> list[str]:
    rows_by_id = collect_by_id(
        remove_repeated_spans(create_documents_df(spark, texts), rule)
    )
    return [rows_by_id[doc_id].kept_text for doc_id in range(len(texts))]


def test_query_matches_brute_force(spark):
    docs = sorted(load_sample_table("documents"), key=lambda doc: doc["doc_id"])
    rows_by_id = collect_by_id(queries.substring_dedup(spark, data_dir("sf0.001")))
    assert len(rows_by_id) == len(docs)
    for doc, expected_text in zip(
        docs, reference_dedup([doc["text"] for doc in docs], SpanRule())
    ):
        row = rows_by_id[doc["doc_id"]]
        assert row.text == expected_text
        assert row.n_removed == len(doc["text"].encode()) - len(expected_text.encode())
        assert (row.n_spans > 0) == (row.n_removed > 0)
    assert 0 < sum(row.n_spans > 0 for row in rows_by_id.values()) < len(docs) / 2


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 1, 99), SpanRule(2, 6, 7), SpanRule(passage_words=9)]
)
def test_repetitive_random_texts_match_brute_force(spark, monkeypatch, rule):
    monkeypatch.setattr(span_dedup, "SPANS_IN_MEMORY", 20)
    rng = random.Random(0)
    sentences = ["A. ", "B c! ", "D e f?\n", "G  h i j k l m.) ", "N o\n\n", "É p. "]
    texts = ["".join(rng.choices(sentences, k=rng.randrange(12))) for _ in range(40)]
    assert run_span_dedup(spark, texts, rule) == reference_dedup(texts, rule)


def test_keeps_first_occurrence_and_short_duplicates(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 55)
    one_sentence = generate_text(rng, 55).replace(".", "") + "."
    a, b, c, d, long_text = (
        generate_text(rng, n_words) for n_words in (40, 40, 40, 40, 100_000)
    )
    banner = "Home. News. Contact us today.\n"
    texts = [
        f"{banner}{a}\n{passage}\n{one_sentence}",
        f"{banner}{passage.upper()}  {b}",
        f"{c} {one_sentence}\n{d}\n{d}",
        f"{long_text} {passage}",
        "Again. " * 50_000,
    ]
    assert run_span_dedup(spark, texts) == [
        texts[0],
        banner + b,
        f"{c} {d}\n",
        f"{long_text} ",
        "Again. ",
    ]


@pytest.mark.parametrize(
    "stops", [(), (14, 21, 28, 36)], ids=["no sentence", "short sentences"]
)
def test_removes_passages_that_start_and_end_mid_sentence(spark, either_join, stops):
    words = [f"wörd{i}" + "." * (i in stops) for i in range(51)]
    passage = " ".join(words)
    short_passage = " ".join(words[:50])
    texts = [
        f"One has {passage} in it.",
        f"Two quotes {passage.replace(' w', '  W')} too.",
        f"Three shares just {short_passage} here.",
        passage,
        "la " * 52,
    ]
    assert run_span_dedup(spark, texts) == [
        texts[0],
        "Two quotes too.",
        texts[2],
        "",
        "la ",
    ]


def test_characters_in_unspaced_scripts_count_as_words(spark):
    # These texts are synthetic test data.
    chinese = "清晨的河边有许多白鹭。老船夫慢慢地划着小船。远处的山上还留着积雪。"
    japanese = (
        "あさの川には白い鳥がいます。ふねはゆっくり進みます。山には雪が残っています。"
    )
    unpunctuated = "".join(map(chr, range(0x4E00, 0x4E00 + 51)))
    banner = "首页。新闻。联系我们。"
    texts = [
        f"{banner}甲。{chinese}乙。{japanese}丙{unpunctuated}丁。",
        f"{banner}戊。{chinese}己。",
        japanese,
        f"庚{unpunctuated}辛。",
    ]
    assert run_span_dedup(spark, texts) == [texts[0], f"{banner}戊。己。", "", "庚辛。"]


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_join):
    a = generate_text(random.Random(2), 50)
    b = generate_text(random.Random(3), 50)
    rows = [
        (4, a),
        (4, a),
        (None, a),
        (9, a),
        (None, b),
        (1, None),
        (2, ""),
        (3, " \n "),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, TEXTS_SCHEMA))
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(8)):
        actual = remove_repeated_spans(partitioned_df).collect()
        expected = [(4, a), (4, a), (None, ""), (9, ""), *rows[4:]]
        assert Counter((row.doc_id, row.kept_text) for row in actual) == Counter(
            expected
        )
        assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(frame(spark, [], TEXTS_SCHEMA)).collect() == []
