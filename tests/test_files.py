"""Tests for text and point file I/O and synthetic data generation."""

import math
import re
from pathlib import Path

import pytest

from fairstream.jobs.clustering import compare_on_ring
from fairstream.plans import point_data, training
from fairstream.session import temporary_setting
from fairstream.sources.point_files import load_points, read_point_lines, write_points
from fairstream.sources.synthetic import (
    describe_components,
    generate_point_files,
    ring_centers,
    generate_ring_points,
)
from fairstream.sources.tables import read_table
from fairstream.sources.text_files import load_documents, read_lines
from tests.support import (
    assert_rows_equal,
    data_dir,
    get_physical_plan,
    create_points_df,
    collect_sorted_rows,
)


def read_output_lines(path: str) -> list[str]:
    return [
        line
        for file in sorted(Path(path).glob("part-*"))
        for line in file.read_text().split()
    ]


@pytest.mark.parametrize("partitions", [None, 1, 5])
def test_documents_are_loaded_unchanged(spark, tmp_path, partitions):
    files = {"a b+c%41.txt": [' "quoted", ', "", "", "é\t🙂 x"], "plain.txt": ["last"]}
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    documents_df = load_documents(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", partitions
    )
    assert_rows_equal(
        documents_df,
        [(name, line, len(line)) for name in files for line in files[name]],
    )


def test_read_lines_preserves_multipart_file_name_and_repartitions(spark, tmp_path):
    (tmp_path / "file_name=007").mkdir()
    for part in "ab":
        (tmp_path / "file_name=007" / part).write_text(part)
    lines_df = read_lines(spark, str(tmp_path), partitions=3)
    assert_rows_equal(lines_df, [("007", "a"), ("007", "b")])
    assert lines_df.rdd.getNumPartitions() == 3


def test_read_lines_coalesces_splits_without_shuffle(spark, tmp_path):
    for name in "abcd":
        (tmp_path / name).write_text(name)
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", 4):
        lines_df = read_lines(spark, str(tmp_path), partitions=2)
        assert lines_df.rdd.getNumPartitions() == 2
        assert "Exchange" not in get_physical_plan(lines_df)


def test_read_lines_warns_about_hidden_files(spark, tmp_path):
    for name, text in {"a.txt": "a", "_b.txt": "b", "_SUCCESS": ""}.items():
        (tmp_path / name).write_text(text)
    with pytest.warns(UserWarning, match="not read: _b.txt$"):
        read_lines(spark, str(tmp_path))


def test_read_lines_raises_on_missing_path(spark, tmp_path):
    for path in ("", f"{tmp_path}/absent", f"{tmp_path}/*.csv"):
        with pytest.raises(FileNotFoundError):
            read_lines(spark, path)


def test_load_points_infers_dimension_and_quarantines_invalid_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "p.csv").write_text(
        "x,y,z,label\r\n1,2,3,A\r\n\r\n4,5,6, b\r\n7,8,B\r\n"
    )
    loaded = load_points(spark, f"{tmp_path}/p.csv", f"{tmp_path}/out")
    assert_rows_equal(
        loaded.points, [("p.csv", [1, 2, 3], "A"), ("p.csv", [4, 5, 6], " b")]
    )
    rejected = [("x,y,z,label", "bad_number"), ("", "blank"), ("7,8,B", "ragged")]
    assert_rows_equal(loaded.quarantine, [("p.csv", *row) for row in rejected])


def test_write_points_shuffles_lines_deterministically_by_seed(spark, tmp_path):
    points_df = create_points_df(spark, [[i, -i] for i in range(200)])
    baseline, same_seed, different_seed = (
        read_output_lines(write_points(points_df.repartition(n), str(tmp_path), seed))
        for n, seed in [(1, 1), (4, 1), (4, 2)]
    )
    input_lines = [f"{i:.4f},{-i:.4f},A" for i in range(200)]
    assert sorted(baseline) == sorted(different_seed) == sorted(input_lines)
    assert baseline == same_seed
    assert baseline not in (different_seed, input_lines)


def test_generate_point_files_overwrites_previous_output(spark, tmp_path):
    generate_point_files(spark, 500, 4, seed=1, folder=str(tmp_path))
    path = generate_point_files(spark, 30, 3, seed=2, folder=str(tmp_path))
    parsed_df, dim = read_point_lines(spark, str(tmp_path))
    assert (parsed_df.count(), dim) == (30, 2)
    assert path == f"{tmp_path}/current"
    assert (
        spark.read.text(path).count()
        == read_lines(spark, f"{tmp_path}/*").count()
        == 30
    )
    assert all(
        re.fullmatch(r"(-?\d+\.\d{4},){2}[AB]", line)
        for line in read_output_lines(path)
    )


@pytest.mark.parametrize(
    ("n", "k", "sizes"),
    [(100, 4, [30, 30, 30, 10]), (25, 4, [8, 8, 7, 2]), (5, 2, [4, 1]), (1, 8, [1])],
)
def test_ring_cluster_sizes(spark, n, k, sizes):
    components = collect_sorted_rows(
        describe_components(generate_ring_points(spark, n, k, seed=0), k)
    )
    assert [row[2] for row in components] == sizes
    assert components[-1][0] == "B"


@pytest.mark.parametrize(("n", "k"), [(0, 4), (10, 1), (10.0, 4), (10, "4")])
def test_rejects_invalid_ring_sizes(spark, n, k):
    with pytest.raises((TypeError, ValueError)):
        generate_ring_points(spark, n, k, seed=0)


def test_ring_points_depend_on_seed_but_not_partitioning(spark):
    baseline, same_seed, different_seed = (
        collect_sorted_rows(generate_ring_points(spark, 200, 4, seed, n))
        for n, seed in [(1, 1), (7, 1), (7, 2)]
    )
    assert baseline == same_seed != different_seed


def test_generated_clusters_have_expected_mean_and_stddev(spark):
    input_dir = data_dir("sf0.01")
    rows = point_data.generate_points(spark, input_dir).collect()
    centers = ring_centers(8)
    assert len(rows) == 8
    assert (
        sum(row.n for row in rows)
        == read_table(spark, input_dir, "point_lines").count()
    )
    for row in rows:
        center, sigma = (centers[row.component], 1) if row.grp == "A" else ((0, 0), 15)
        actual = row.mean_x, row.mean_y, row.sd_x, row.sd_y
        assert actual == pytest.approx(
            (*center, sigma, sigma), abs=5 * sigma / math.sqrt(row.n)
        )


def test_fair_training_equalizes_group_costs_on_ring_data(spark):
    rows = training.synthetic_fair_vs_standard(spark, data_dir("sf0.1")).collect()
    expected_costs = {"standard": (2.09, 359), "fair": (255, 255)}
    assert [row.method for row in rows] == list(expected_costs)
    for row in rows:
        assert row.n_b == (row.n_a + row.n_b) // 10
        tolerance = 0.01 + 5 / math.sqrt(row.n_b)
        assert (row.cost_a, row.cost_b) == pytest.approx(
            expected_costs[row.method], rel=tolerance
        )


def test_compare_on_ring_reports_centers_for_both_models(spark, tmp_path):
    text = compare_on_ring(spark, str(tmp_path), n=30_000, k=4, steps=5).text
    centers = re.findall(r"centre = \((\S+), (\S+)\)", text)
    radii = [math.hypot(float(x), float(y)) for x, y in centers]
    assert re.findall(r"Method (\w+)", text) == ["standard", "fair"]
    assert radii == pytest.approx([50, 50, 50, 0, 34, 34, 34, 0], abs=3)


def test_fair_costs_are_independent_of_minority_share(spark):
    rows = training.fairness_by_minority_share(spark, data_dir("sf0.1")).collect()
    standard_costs = {1: (2.0, 361), 5: (2.02, 360), 25: (2.87, 356), 50: (11.03, 344)}
    assert [row[:2] for row in rows] == [
        (p, m) for p in standard_costs for m in ("standard", "fair")
    ]
    for row in rows:
        assert row.n_b == (row.n_a + row.n_b) * row.b_pct // 100
        cost_a, cost_b = (
            standard_costs[row.b_pct] if row.method == "standard" else (255, 255)
        )
        noise_a = 0.7 * row.b_pct if row.method == "standard" else 6
        assert row.cost_a == pytest.approx(
            cost_a, rel=0.01 + noise_a / math.sqrt(row.n_b)
        )
        assert row.cost_b == pytest.approx(cost_b, rel=0.01 + 6 / math.sqrt(row.n_b))


@pytest.mark.parametrize("percent", [0, 100, -1, math.nan])
def test_rejects_out_of_range_minority_percent(spark, percent):
    with pytest.raises(ValueError, match="between 0 and 100"):
        generate_ring_points(spark, 10, 4, seed=0, minority_percent=percent)
