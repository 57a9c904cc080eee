"""Tests that line parsing follows the grammar on edge cases and random, synthetic corrupt input."""

import itertools
import math
import random
import re

import pytest

from fairstream.functions.parsing import with_parsed_items, with_parsed_points
from fairstream.functions.vectors import is_valid_point
from tests.odd_tables import EDGE_CASE_ITEMS, EDGE_CASE_POINT_LINES
from tests.support import frame

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_item(line):
    text = (line or "").strip(" \t")
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def expected_point(line, dim):
    *coords, label = fields = (line or "").strip(" \t").split(",")
    if fields == [""]:
        return "blank"
    if len(coords) != dim:
        return "ragged"
    if all(
        NUMBER_PATTERN.fullmatch(x.strip(" \t")) and math.isfinite(float(x))
        for x in coords
    ):
        return [float(x) for x in coords], label
    return "bad_number"


def test_item_parsing_matches_grammar_for_all_short_lines(spark):
    alphabet = "07+-., \te\x00\x1f\x7f\u0085"
    short_lines = (
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    )
    lines_df = frame(
        spark, [(line,) for line in [*EDGE_CASE_ITEMS, *short_lines]], "line string"
    )
    for row in with_parsed_items(lines_df).collect():
        assert row.item == expected_item(row.line), repr(row.line)


@pytest.mark.parametrize("dim", [1, 2, 3])
def test_point_parsing_matches_grammar(spark, dim):
    rng = random.Random(dim)
    tokens = [
        "1",
        "25",
        "0",
        "1",
        ".",
        "e",
        "E",
        "-",
        "+",
        " ",
        "\t",
        "f",
        "A",
        "\x0c",
        "inf",
    ]

    def generate_field():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(dim, dim + 2)))
        for _ in range(20_000)
    ]
    lines_df = frame(
        spark, [(line,) for line in [*EDGE_CASE_POINT_LINES, *lines]], "line string"
    )
    rows = with_parsed_points(lines_df, dim).collect()
    for row in rows:
        assert (row.reason or (row.features, row.grp)) == expected_point(
            row.line, dim
        ), row
    assert sum(row.reason is None for row in rows) > 10


def test_parses_high_dimensional_points(spark):
    line = ",".join(["1.5"] * 3000 + ["B"])
    row = with_parsed_points(frame(spark, [(line,)], "line string"), 3000).first()
    assert (row.features, row.grp, row.reason) == ([1.5] * 3000, "B", None)


@pytest.mark.parametrize("dim", [2, 100])
def test_is_valid_point_requires_finite_values_and_matching_dimension(spark, dim):
    valid = [0.0] * (dim - 1) + [1e308]
    invalid = [
        None,
        [],
        valid[1:],
        [*valid, 1.0],
        *([*valid[1:], x] for x in (None, math.nan, -math.inf)),
    ]
    features_df = frame(
        spark, [(features,) for features in [valid, *invalid]], "features array<double>"
    )
    actual = [
        row[0] for row in features_df.select(is_valid_point("features", dim)).collect()
    ]
    assert actual == [True] + [False] * len(invalid)
