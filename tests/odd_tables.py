"""Small versions of the standard tables, covering every edge case the queries must handle.

All rows, including the deliberately malformed lines, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from fairstream.functions.hashing import LARGE_PRIME, SMALL_PRIME, SketchSpec
from fairstream.sources.tables import SCHEMAS
from tests.support import write_parquet

NAN, INF = float("nan"), float("inf")

# The recorded stream overlaps the hour skipped by daylight saving time in the test time zone.
START_TIME = datetime(2025, 3, 9, 1, 50)

EDGE_CASE_ITEMS = [
    *["+7", "007", " 7\t", "-0", "-8184", "8198", "0" * 300 + "5"],
    *[str(2**63 - 1), str(-(2**63)), str(2**63), "9" * 400],
    *[
        None,
        "",
        " ",
        "7.0",
        "1e2",
        "7L",
        "0x7",
        "--7",
        "+",
        "7 7",
        "٧",
        "7\x0b",
        "\x0c7",
        "7 ",
    ],
]
EDGE_CASE_POINT_LINES = [
    *[
        " 1.5 ,\t-2.,A ",
        "+.5,1e-1,B",
        "1,2,",
        "1,2, A",
        "1,2,a",
        '1,2,"A"',
        "1,2,C",
        "1E2,-0,B",
    ],
    *[
        None,
        "",
        " \t",
        "x,y,label",
        "1,A",
        "1,2,3,A",
        "1,2,A,",
        ",,",
        "1,,A",
        '"1",2,A',
        "1 2,3,A",
    ],
    *[
        "NaN,1,A",
        "1,-inf,B",
        "1e999,1,A",
        "1.5f,2,A",
        "1d,2,A",
        "0x1p3,2,A",
        "1\x0b,2,A",
        ".,1,A",
    ],
]
EDGE_CASE_FEATURES = [
    None,
    [],
    [1.0] * 7,
    [1.0] * 9,
    [None] + [1.0] * 7,
    [1.0] * 7 + [NAN],
    [-INF] * 8,
]
EDGE_CASE_LABELS = [None, "", "a", " A", "B ", "C", "\N{GREEK CAPITAL LETTER ALPHA}"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "to be  to",
    "To be,",
    " tab\there ",
    "é é 🙂🙂 no break",
]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write each standard table as a directory of two Parquet files, with rows in random order."""
    rng = random.Random(11)
    config_tables = {
        "hash_rows": _generate_hash_rows(),
        "sketch_configs": [
            ("single", "main", 1, 1, 1),
            ("odd_width", "main", 4, 15, 3),
            ("same_shape", "main", 4, 15, 500),
            ("deep", "wide", 12, 32, 10),
        ],
        "center_sets": _generate_center_sets(rng),
        "item_lookups": _generate_item_lookups(rng),
    }
    data_tables = {
        "stream_lines": stream_lines(),
        "point_lines": _generate_point_lines(rng),
        "labelled_points": _generate_labelled_points(rng),
        "embeddings": _generate_embeddings(rng),
        "text_lines": [
            (i, f"text {i % 3}.txt", _generate_text(rng, " ")) for i in range(120)
        ],
        "documents": [
            (i, _generate_text(rng, " \n"), rng.choice(["en", "EN", None]))
            for i in range(40)
        ],
    }
    for name, rows in (config_tables | data_tables).items():
        rows = [] if empty and name in data_tables else rng.sample(rows, len(rows))
        for part in (0, 1):
            write_parquet(
                output_dir / f"{name}.parquet/{part}.parquet",
                rows[part::2],
                SCHEMAS[name],
            )
    return str(output_dir)


def stream_lines() -> list[tuple]:
    """Generate six batches for four feeds: skewed, tied counts, tiny and entirely malformed."""
    rng, rows = random.Random(5), []
    for batch in range(6):
        batch_time = START_TIME + timedelta(minutes=4 * batch)
        skewed_items = [
            str(int(rng.paretovariate(0.6)) + 3 * (batch // 3)) for _ in range(60)
        ]
        feeds = {
            "skewed": [*["7"] * 40, *skewed_items, *rng.sample(EDGE_CASE_ITEMS, 18)],
            "tied": [str(100 * batch + i) for i in range(12)] if batch != 2 else [],
            "tiny": ["-3", "-1", "x"] if batch in (1, 5) else ["?"],
            "junk": ["ping"],
        }
        for feed, lines in feeds.items():
            for line in lines:
                delay = rng.choice([None, 0, 1, 30, 300, 1200, -90])
                event_time = (
                    None if delay is None else batch_time - timedelta(seconds=delay)
                )
                rows.append((len(rows) // 2, feed, batch_time, event_time, line))
    duplicates = rng.sample([row for row in rows if row[1] == "skewed"], 40)
    return [
        *rows,
        *duplicates[:20],
        *((*row[:2], batch_time, *row[3:]) for row in duplicates[20:]),
    ]


def _generate_hash_rows() -> list[tuple]:
    primes = {"main": SMALL_PRIME, "draw_b": SMALL_PRIME, "wide": LARGE_PRIME}
    return [
        (name, row_no, prime, *row)
        for seed, (name, prime) in enumerate(primes.items())
        for row_no, row in enumerate(SketchSpec.draw(12, 1, seed, prime).rows)
    ]


def _generate_item_lookups(rng: random.Random) -> list[tuple]:
    times = [
        None,
        *(START_TIME + timedelta(minutes=minutes) for minutes in range(-2, 24, 2)),
    ]
    feeds = ["skewed", "skewed", "tied", "tiny", "junk", "unknown"]
    items = [None, 7, 7, 1, 2, -1, 105, 123456, 2**63 - 1, -(2**63)]
    return [
        (i, rng.choice(feeds), rng.choice(items), *rng.choices(times, k=2))
        for i in range(150)
    ]


def _generate_feature_vector(rng: random.Random, stddev: float = 1.0) -> list[float]:
    shift = rng.choice([-4, 0, 5])
    return [
        rng.gauss(shift * (axis % 3) + 2000 * (axis == 7), stddev) for axis in range(8)
    ]


def _generate_center_sets(rng: random.Random) -> list[tuple]:
    sizes = {
        "start_1": 1,
        "start_4": 4,
        "start_8": 8,
        "layout_12": 10,
        "layout_200": 200,
    }
    center_sets = {
        name: [_generate_feature_vector(rng) for _ in range(k)]
        for name, k in sizes.items()
    }
    center_sets["layout_12"] += [center_sets["layout_12"][2], [1e6] * 8]
    center_sets["retry_a"] = center_sets["retry_b"] = center_sets["layout_200"][:6]
    center_sets["retry_c"] = [[1e3 * i] * 8 for i in range(6)]
    center_sets["map_4"] = [[0.0, 2.0], [2.0, 2.0], [-3.0, 0.5], [500.0, 500.0]]
    return [
        (name, *entry)
        for name, centers in center_sets.items()
        for entry in enumerate(centers)
    ]


def _generate_point_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"{rng.gauss(0, 3):.3f},{rng.gauss(1, 2):.3f},{rng.choice('AAAB')}"
        for _ in range(150)
    ]
    lines = [*valid_lines, *valid_lines[:20], *EDGE_CASE_POINT_LINES]
    return [(i, f"points {i % 2}.csv", line) for i, line in enumerate(lines)]


def _generate_labelled_points(rng: random.Random) -> list[tuple]:
    points = [(_generate_feature_vector(rng), "A") for _ in range(220)]
    points += [(_generate_feature_vector(rng, 1.1), "B") for _ in range(70)]
    points += [(_generate_feature_vector(rng), label) for label in EDGE_CASE_LABELS]
    points += [(features, "A") for features in EDGE_CASE_FEATURES]
    points += [
        ([0.03125, -0.00001, 0.00015, 0.00025, 2.5e-5, 0.0, -1.0, 1999.99995], "B")
    ]
    points += points[:15]
    rows = []
    for point_id, (features, label) in enumerate(points):
        site = rng.choice([None, 1, 1, 1, 2, rng.randrange(3, 25)])
        observed_at = START_TIME - timedelta(hours=rng.randrange(96))
        load_date = observed_at.date() + timedelta(days=rng.choice([0, 0, 0, 2]))
        rows.append(
            (
                point_id,
                features,
                label,
                site,
                observed_at if point_id % 20 else None,
                load_date,
            )
        )
    return [*rows, (len(rows), None, "A", 99, START_TIME, date(2030, 1, 1))]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [None, [1.0] * 63, [NAN] * 64, [None] * 64]
    vectors += [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    return [(i, vector, None if i == 4 else i % 5) for i, vector in enumerate(vectors)]


def _generate_text(rng: random.Random, separators: str) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_TEXTS)
    tokens = (
        f"w{int(rng.paretovariate(0.7))}{rng.choice(separators)}" for _ in range(12)
    )
    return "".join(tokens)
