"""End-to-end tests for batch jobs through the Python API and the CLI."""

import re

import numpy as np
import pytest

from fairstream.cli import main
from fairstream.jobs.clustering import audit_point_files, compare_on_point_files
from fairstream.jobs.corpus import describe_corpus
from fairstream.jobs.labelling import label_point_files, train_on_point_files
from fairstream.jobs.models import (
    train_fair_with_restarts,
    train_fair_on_summary,
    train_fair_with_checkpoints,
)
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.training import FAIR, TrainingConfig, train
from fairstream.sources.centers import collect_centers
from fairstream.sources.storage import load_table
from tests import brute_force
from tests.support import assert_rows_equal, create_points_df

RNG = np.random.default_rng(3)
POINTS = RNG.normal(size=(400, 3)) * [1, 2, 3]
LABELS = RNG.choice(["A", "A", "B", "C"], size=400)


@pytest.fixture
def point_file(tmp_path) -> str:
    lines = [
        ",".join([*map(repr, point), label])
        for point, label in zip(POINTS.tolist(), LABELS)
    ]
    # The three malformed lines are synthetic test data.
    (tmp_path / "points.csv").write_text(
        "\n".join(["x,y,z,label", "", "1,2,A", *lines])
    )
    return f"{tmp_path}/points.csv"


@pytest.fixture
def blocks(spark):
    with PointBlocks.pack(
        create_points_df(spark, POINTS, LABELS), 3
    ).cached() as cached:
        yield cached


def test_audit_matches_reference_lloyd_from_same_initial_centers(spark, point_file):
    report = audit_point_files(spark, point_file, partitions=3, k=4, steps=20)
    rows = report.table.collect()
    centers = brute_force.run_lloyd(
        POINTS, np.array([row.start_center for row in rows]), 20
    )
    distances = brute_force.squared_distances(POINTS, centers)
    n_a, n_b = sum(LABELS == "A"), sum(LABELS == "B")
    for cluster_id, row in enumerate(rows):
        member_labels = LABELS[distances.argmin(axis=1) == cluster_id]
        assert row.center == pytest.approx(centers[cluster_id])
        assert (row.cluster_a, row.cluster_b) == (
            sum(member_labels == "A"),
            sum(member_labels == "B"),
        )
        assert (row.n, row.n_a, row.n_b) == (n_a + n_b, n_a, n_b)
        assert row.delta == pytest.approx(distances.min(axis=1).mean())
        assert row.phi == pytest.approx(brute_force.phi(POINTS, LABELS, centers))
        assert f"{row.center[0]:.6f}" in report.text
    assert "L = 3, K = 4, M = 20" in report.text
    assert "skipped lines = 3" in report.text


def test_comparison_trains_both_methods_from_same_initial_centers(spark, point_file):
    report = compare_on_point_files(spark, point_file, partitions=None, k=3, steps=4)
    report_pdf = report.table.toPandas().set_index("method")
    initial_centers = np.stack(report_pdf.start_center["fair"])
    two_groups_df = create_points_df(
        spark, POINTS[LABELS != "C"], LABELS[LABELS != "C"]
    )
    expected = {
        "standard": brute_force.run_lloyd(POINTS, initial_centers, 4),
        "fair": train(
            PointBlocks.pack(two_groups_df, 3), TrainingConfig(FAIR, initial_centers, 4)
        ).centers,
    }
    for method, centers in expected.items():
        assert (np.stack(report_pdf.start_center[method]) == initial_centers).all()
        assert np.stack(report_pdf.center[method]) == pytest.approx(centers)
        phi = brute_force.phi(POINTS, LABELS, centers)
        assert list(report_pdf.phi[method]) == pytest.approx([phi] * 3)
    assert len(re.findall(r"= \d+ ms", report.text)) == 4


@pytest.mark.parametrize("job", [audit_point_files, compare_on_point_files])
@pytest.mark.parametrize(("text", "skipped"), [("", 0), ("no\npoints\n", 2)])
def test_jobs_return_empty_report_without_valid_points(
    spark, tmp_path, job, text, skipped
):
    (tmp_path / "points.csv").write_text(text)
    report = job(spark, str(tmp_path), 2, 4, 5)
    assert report.table.collect() == []
    assert f"skipped lines = {skipped}" in report.text


@pytest.mark.parametrize(
    "numbers", [("2", 4, 5), (2, 4.0, 5), (2, 4, True), (0, 4, 5), (2, 4, -1)]
)
def test_audit_rejects_invalid_parameters(spark, point_file, numbers):
    with pytest.raises((TypeError, ValueError), match="must be"):
        audit_point_files(spark, point_file, *numbers)


def test_labels_points_using_only_saved_model(spark, point_file, tmp_path):
    initial_centers = np.vstack([POINTS[:3], [99.0, 99.0, 99.0]])
    train_report = train_on_point_files(
        spark, point_file, f"{tmp_path}/model", 4, start=initial_centers
    )
    two_groups_df = create_points_df(
        spark, POINTS[LABELS != "C"], LABELS[LABELS != "C"]
    )
    centers = collect_centers(train_report.table)
    assert centers == pytest.approx(
        train(
            PointBlocks.pack(two_groups_df, 3), TrainingConfig(FAIR, initial_centers, 4)
        ).centers
    )
    assert all(str(center) in train_report.text for center in centers.tolist())

    label_report = label_point_files(
        spark, point_file, f"{tmp_path}/model", f"{tmp_path}/labelled"
    )
    distances = brute_force.squared_distances(POINTS, centers)
    expected = zip(
        POINTS.tolist(), LABELS, distances.argmin(axis=1), distances.min(axis=1)
    )
    assert_rows_equal(label_report.table, [("points.csv", *row) for row in expected])
    assert all(
        "skipped lines = 3" in report.text for report in (train_report, label_report)
    )


def test_resumed_training_matches_uninterrupted_run(blocks, tmp_path):
    expected = train_fair_with_checkpoints(
        blocks, POINTS[:3], 5, f"{tmp_path}/unbroken"
    ).collect()
    train_fair_with_checkpoints(blocks, POINTS[:3], 3, f"{tmp_path}/broken")
    # Remove the last checkpoint's _SUCCESS marker to simulate an interrupted write.
    max(tmp_path.glob("broken/*/_SUCCESS")).unlink()
    existing_markers = set(tmp_path.glob("broken/*/_SUCCESS"))
    for _ in range(2):
        assert_rows_equal(
            train_fair_with_checkpoints(blocks, POINTS[:3], 5, f"{tmp_path}/broken"),
            expected,
        )
    assert len(set(tmp_path.glob("broken/*/_SUCCESS")) - existing_markers) == 3
    with pytest.raises(ValueError, match="other settings"):
        train_fair_with_checkpoints(blocks, POINTS[3:6], 5, f"{tmp_path}/broken")


def test_train_with_restarts_saves_best_model(spark, blocks, tmp_path):
    runs_df = train_fair_with_restarts(
        blocks, {"poor": POINTS[:1], "good": POINTS[:6]}, 2, str(tmp_path)
    )
    [best_run] = runs_df.where("is_best").collect()
    centers = collect_centers(load_table(spark, str(tmp_path)))
    assert best_run.set_name == "good"
    assert best_run.phi == pytest.approx(brute_force.phi(POINTS, LABELS, centers))


def test_train_on_summary_saves_weighted_summary(spark, blocks, tmp_path):
    row = train_fair_on_summary(blocks, POINTS[:3], 5, 40, 0, str(tmp_path)).first()
    summary_df = load_table(spark, str(tmp_path))
    assert summary_df.count() == row.summary_size
    assert_rows_equal(
        summary_df.groupBy("grp").sum("weight"), [("A", row.n_a), ("B", row.n_b)]
    )


@pytest.mark.parametrize(
    ("text", "expected"), [("to be  to\nTo be,\n\n", (3, 5, 1.8)), ("", (0, 0, None))]
)
def test_corpus_report(spark, tmp_path, text, expected):
    (tmp_path / "corpus.txt").write_text(text)
    for partitions in (None, 3):
        assert_rows_equal(describe_corpus(spark, partitions, str(tmp_path)), [expected])


def test_generate_audit_and_compare_commands(spark, tmp_path, capsys):
    main(["generate", "1000", "4", str(tmp_path)])
    main(["audit", str(tmp_path), "2", "4", "3"])
    main(["compare", str(tmp_path), "4", "3", "--output", f"{tmp_path}/models"])
    stdout = capsys.readouterr().out
    assert stdout.count("N = 1000, NA = 900, NB = 100") == 2
    assert stdout.count("centre = (") == 12
    assert load_table(spark, f"{tmp_path}/models").count() == 8


def test_train_and_label_commands(spark, tmp_path):
    main(["generate", "200", "3", f"{tmp_path}/ring", "--minority-percent", "14.5"])
    main(["train", f"{tmp_path}/ring", f"{tmp_path}/model", "3", "2"])
    main(["label", f"{tmp_path}/ring", f"{tmp_path}/model", f"{tmp_path}/labelled"])
    labelled_df = load_table(spark, f"{tmp_path}/labelled")
    assert_rows_equal(labelled_df.groupBy("grp").count(), [("A", 171), ("B", 29)])


def test_heavy_hitters_command_saves_all_ties(spark, tmp_path, capsys):
    (tmp_path / "items.txt").write_text("\n".join(map(str, range(1500))))
    size_args = ["1500", "2", "8", "1"]
    main(
        [
            "heavy-hitters",
            f"{tmp_path}/items.txt",
            *size_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    heavy_hitters_df = load_table(spark, f"{tmp_path}/out/heavy-hitters")
    assert_rows_equal(
        heavy_hitters_df.select("item", "list_no"),
        [(item, item + 1) for item in range(1500)],
    )
    assert (
        f"Saved 1500 rows to {tmp_path}/out/heavy-hitters/current"
        in capsys.readouterr().out
    )


def test_stream_and_word_commands(spark, tmp_path, capsys):
    (tmp_path / "items.txt").write_text("5\n5\n-2\nx\n11\n")
    for command, expected_row in [
        (["distinct", str(tmp_path), "3"], "|4|3|11|"),
        (["heavy-hitters", f"{tmp_path}/items.txt", "3", "5", "64", "1"], "|5|1|2|2|"),
        (["words", "2", str(tmp_path)], "|5|4|1.5|"),
    ]:
        main(command)
        assert expected_row in capsys.readouterr().out.replace(" ", "")


def test_load_commands(spark, point_file, tmp_path, capsys):
    main(["load-points", point_file, f"{tmp_path}/points"])
    main(["load-text", point_file, f"{tmp_path}/lines", "--partitions", "2"])
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines == [
        "Loaded 400 points and quarantined 3 lines",
        "Loaded 403 documents",
    ]


def test_query_command_saves_result(spark, odd_dir, tmp_path):
    main(["query", "cluster_composition", odd_dir, "--output", str(tmp_path)])
    assert load_table(spark, str(tmp_path)).count() == 12


@pytest.mark.parametrize(
    "command",
    [
        "audit . 2 x 3",
        "audit absent 2 4 3",
        "generate 5 1 .",
        "distinct . 0",
        "words 1.5 .",
    ],
)
def test_commands_reject_invalid_arguments(spark, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
