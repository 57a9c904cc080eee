"""Tests for the license scan against SQL, known notices and a brute-force reference."""

import random
import re

import pytest

from fairstream.llm import queries, queries_sql
from fairstream.llm.license_rules import SIGNATURES, Signature
from fairstream.llm.licenses import scan_licenses
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, data_dir, frame, get_physical_plan

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License);": ["apache-2.0"],
    "GNU General Public License as published by\n * the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "See the GNU Lesser General Public License for more details.": ["lgpl"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "Dual licensed: GPLv3 or the MIT licence.": ["dual-license", "gpl-3.0", "mit"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "Copyright (c) 2019 Someone. ALL RIGHTS RESERVED.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is licensed under the Frobnitz terms.": ["unknown-license"],
    "Er kommt mit dem Apache-Hubschrauber, and lost his driving license.": [],
    "License: MIT": ["mit"],
    "mit licenses or submit license or émit license or mit\xa0license": [],
}


def example(nodes, rng: random.Random) -> str:
    """Generate a random string that matches the parsed regular expression."""
    text = ""
    for opcode, value in nodes:
        if opcode.name == "BRANCH":
            text += example(rng.choice(value[1]), rng)
        elif opcode.name == "MAX_REPEAT":
            text += "".join(
                example(value[2], rng)
                for _ in range(min(value[1], value[0] + rng.randrange(2)))
            )
        elif opcode.name == "IN":
            text += example([rng.choice(value)], rng)
        else:
            text += {"NOT_LITERAL": "x", "RANGE": "7"}.get(opcode.name) or chr(value)
    return text


def reference_license_scan(text: str) -> list[tuple]:
    """Apply every rule without keyword prefiltering and resolve overlaps by pairwise comparison."""
    detections = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()),
            rule_index,
            rule.priority,
        )
        for rule_index, rule in enumerate(SIGNATURES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]
    sort_keys = (lambda d: (-d[3], -d[1], d[0], d[2])), (
        lambda d: (-d[3], d[0], -d[1], d[2])
    )
    for endpoint, sort_key in enumerate(sort_keys):
        detections = [
            d
            for d in detections
            if d
            == min((e for e in detections if e[0] <= d[endpoint] <= e[1]), key=sort_key)
        ]
    return sorted(detection[:3] for detection in detections)


def run_license_scan(spark, texts, *rules) -> list:
    return [
        row
        for _, row in sorted(
            collect_by_id(
                scan_licenses(create_documents_df(spark, texts), *rules)
            ).items()
        )
    ]


def test_query_matches_sql_and_keeps_base_labels(spark):
    result_df = queries.license_scan(spark, data_dir("sf0.01"))
    base_df = result_df.drop("labels", "score")
    assert_matches_sql(base_df, queries_sql.BASE_LICENSE_MENTIONS, data_dir("sf0.01"))
    for row in result_df.where("n_base > 0").collect():
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))
        assert 0 < row.score <= 1
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_known_notices_get_expected_labels(spark):
    labels = [
        [hit.label for hit in row.licenses] for row in run_license_scan(spark, NOTICES)
    ]
    assert dict(zip(NOTICES, labels)) == NOTICES


def test_keyword_prefilter_drops_no_matches_and_every_rule_is_reachable(spark):
    rng = random.Random(0)
    phrases = [
        example(re._parser.parse(rule.pattern), rng)
        for rule in SIGNATURES
        for _ in range(12)
    ]
    texts = sorted(set(phrases))
    for _ in range(300):
        left = rng.choice(phrases).split()
        right = rng.choice(phrases).split()
        texts.append(" ".join(left + right[rng.randrange(2) :] + left))
    actual = [
        [hit[:3] for hit in row.licenses] for row in run_license_scan(spark, texts)
    ]
    assert dict(zip(texts, actual)) == {
        text: reference_license_scan(text) for text in texts
    }
    assert {rule for hits in actual for _, _, rule in hits} == set(
        range(len(SIGNATURES))
    )
    assert len(SIGNATURES) > 250


@pytest.mark.parametrize(
    ("rules", "survivors"),
    [
        ([("b c", 1), ("a b c d", 1)], [1]),
        ([("b c", 2), ("a b c d", 1)], [1, 0]),
        ([("a b", 1), ("b c", 1)], [0, 1]),
        ([("a b", 1), ("b c", 2), ("c d", 1)], [1]),
        ([("b c", 1), ("b [c']", 1)], [0]),
    ],
)
def test_overlaps_are_resolved_by_priority_containment_and_order(
    spark, rules, survivors
):
    signatures = [
        Signature("x", ("b",), pattern, priority, 1.0) for pattern, priority in rules
    ]
    [row] = run_license_scan(spark, ["A, b-c (D)"], signatures)
    assert [hit.rule for hit in row.licenses] == survivors


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 200_000 + "MIT License. " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "-cc_BY\0"),
        (None, "-cc_BY\0"),
        (3, long_text),
        (4, "MİT license"),
    ]
    actual = scan_licenses(
        with_conflicting_columns(frame(spark, rows, TEXTS_SCHEMA))
    ).collect()
    counts = [
        (row.n_words, len(row.base_mentions), len(row.licenses)) for row in actual
    ]
    assert counts == [
        (0, 0, 0),
        (0, 0, 0),
        (2, 1, 1),
        (2, 1, 1),
        (260_000, 30_000, 30_000),
        (2, 0, 0),
    ]
    assert actual[4].base_mentions[-1][:2] == (259_998, 259_999)
    assert_conflicting_columns_preserved(actual)
