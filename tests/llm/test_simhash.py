"""Tests for SimHash fingerprints, Hamming search and connected components against brute force."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from fairstream.llm import components, hamming, queries
from fairstream.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from fairstream.session import temporary_setting
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    load_sample_table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, frame

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge) -> dict:
    roots = {}
    for root in sorted(nodes):
        frontier = [] if root in roots else [root]
        while frontier:
            roots.update(dict.fromkeys(frontier, root))
            frontier = [
                b
                for b in nodes
                if b not in roots and any(has_edge(a, b) for a in frontier)
            ]
    return roots


def reference_duplicate_groups(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in texts]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_table("documents")}
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in reference_duplicate_groups(texts)
    ]
    assert any(doc_id != root for doc_id, _, root in expected)
    assert_rows_equal(queries.simhash_near_dedup(spark, data_dir("sf0.001")), expected)


def test_edge_case_texts_match_brute_force(spark, either_join):
    long_text = generate_text(random.Random(0), 40_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\x0b",
        "É",
        "é",
        "a b c d e",
        "a b",
        long_text,
        long_text + " x",
    ]
    expected = [
        (i, signed(bits), root)
        for i, bits, root in reference_duplicate_groups(dict(enumerate(texts)))
    ]
    assert [root for _, _, root in expected] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9, 9]
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, texts)), expected
    )


@pytest.mark.parametrize(
    "max_distance, size, tile_rows", [(4, 400, 16), (4, 10**10, 99), (1, 9, 9)]
)
def test_hamming_search_components_match_brute_force(
    spark, monkeypatch, max_distance, size, tile_rows
):
    rng, fingerprints = random.Random(1), set()
    for _ in range(12):
        fingerprint = centre = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5]))
            )
            fingerprints |= {
                fingerprint,
                centre ^ sum(1 << bit for bit in rng.sample(range(64), 3)),
            }
    segments = hamming.plan_segments(size, max_distance, 2)
    monkeypatch.setattr(hamming, "plan_segments", lambda *_: segments)
    monkeypatch.setattr(hamming, "TILE_ROWS", tile_rows)
    if size > 10**6:
        segments[:] = [hamming.Segment(s.shift, 29, 3, s.radius) for s in segments]

    nodes = list(map(signed, fingerprints))
    roots = find_connected_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    edges_df = hamming.find_near_duplicate_edges(
        frame(spark, zip(nodes), "fingerprint bigint"), max_distance
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(components.connected_components(edges_df), expected)


@given(st.integers(0, 10**12), st.integers(0, 12), st.integers(1, 10**5))
def test_segments_are_disjoint_and_radii_cover_max_distance(
    size, max_distance, num_tasks
):
    segments = hamming.plan_segments(size, max_distance, num_tasks)
    assert sum(segment.radius + 1 for segment in segments) == max_distance + 1
    end_offsets = [
        segment.shift + segment.local_bits + segment.shard_bits for segment in segments
    ]
    assert [segment.shift for segment in segments] == [0, *end_offsets[:-1]]
    assert end_offsets[-1] <= 64


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=25))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    nodes = {node for edge in edges for node in edge}
    roots = find_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    star_edges = components.contract_to_stars(
        np.array(edges, dtype=np.int64).reshape(-1, 2).T
    )
    assert dict(star_edges.T.tolist()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_finds_components_spanning_many_partitions(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(node + 1, node) for node in range(100, 140)]
    with temporary_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        components_df = components.connected_components(
            frame(spark, edges, components.EDGE_SCHEMA)
        )
    assert_rows_equal(
        components_df, [(node, node // 100 * 100) for node in range(141) if node % 100]
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(random.Random(seed), 60) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (7, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (9, d),
    ]
    rows += [(3, None), (2, ""), (None, None)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(spark, rows, TEXTS_SCHEMA))
    ).collect()
    assert len(deduplicated) == 5
    assert {(row.doc_id, row.text) for row in deduplicated} == {
        (5, a),
        (None, b),
        (7, c),
        (9, d),
        (2, ""),
    }
    assert_conflicting_columns_preserved(deduplicated)


def test_rows_with_null_ids_are_assigned_to_groups(spark):
    rows = [(None, "a"), (4, "a"), (4, "a"), (None, "b"), (None, "b"), (None, "c")]
    groups_df = find_near_duplicate_groups(frame(spark, rows, TEXTS_SCHEMA)).drop(
        "fingerprint"
    )
    assert_rows_equal(groups_df, [(None, 4), (4, 4), (4, 4), *[(None, None)] * 3])


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_groups(frame(spark, [], TEXTS_SCHEMA)).collect() == []
