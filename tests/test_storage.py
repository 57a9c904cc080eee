"""Tests for output publishing, batch tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fairstream.session import temporary_setting
from fairstream.sources import batch_table
from fairstream.sources.batch_table import BatchTable, latest_by, sum_by
from fairstream.sources.filesystem import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    scratch_scope,
)
from fairstream.sources.storage import (
    checkpoint,
    collect_bounded,
    load_table,
    materialize,
    publish,
)
from tests.support import assert_rows_equal, frame

COUNTS_SCHEMA = "key string, n bigint"


def create_failing_df(spark):
    """Return a DataFrame that fails in one of its two tasks when written."""
    two_partition_df = spark.range(0, 2, 1, 2)
    return two_partition_df.selectExpr(
        "'a' AS key", "if(id = 1, raise_error('lost'), 9L) AS n"
    )


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_publish_overwrites_output_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(frame(spark, [("a", 1)], COUNTS_SCHEMA), str(tmp_path))
    publish(frame(spark, [("b", 2)], COUNTS_SCHEMA), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        publish(create_failing_df(spark), str(tmp_path))
    assert_rows_equal(load_table(spark, str(tmp_path)), [("b", 2)])
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))


def test_batch_writes_are_idempotent_after_partial_failure(spark, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by("key"))

    assert_rows_equal(open_table().read(), [])
    open_table().add(0, frame(spark, [("a", 1)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        open_table().add(1, create_failing_df(spark))
    for _ in range(2):
        saved_df = open_table().add(
            1, frame(spark, [("a", 2), ("b", 5)], COUNTS_SCHEMA)
        )
        assert_rows_equal(saved_df, [("a", 2), ("b", 5)])
    assert_rows_equal(open_table().read(), [("a", 3), ("b", 5)])
    assert_rows_equal(open_table().read(before=1), [("a", 1)])


def test_compaction_preserves_data_and_limits_directories_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    for batch_id in range(9):
        table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by("key"))
        table.add(batch_id, frame(spark, [("a", 2**batch_id)], COUNTS_SCHEMA))
        assert_rows_equal(table.read(), [("a", 2 ** (batch_id + 1) - 1)])
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(directory).name for directory in table.superseded()}
    assert len(active_dirs) == 2
    assert (
        superseded_dirs
        == {directory.name for directory in tmp_path.iterdir()} - active_dirs
    )


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    schema = f"{COUNTS_SCHEMA}, revision bigint"
    table = BatchTable(spark, str(tmp_path), schema, latest_by("key"))
    table.add(0, frame(spark, [("a", 1, 0), ("a", 2, 0), ("b", 3, 0)], schema))
    table.add(1, frame(spark, [("a", 4, 1)], schema))
    assert_rows_equal(table.read(), [("a", 4, 1), ("b", 3, 0)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first_path = new_scratch_path(session, "work")
    second_path = new_scratch_path(session, "work")
    assert first_path.startswith("hdfs:///shared/fairstream/work-")
    assert first_path != second_path


@pytest.mark.parametrize("save", [checkpoint, lambda df: materialize(df, "passing")])
def test_scratch_scope_deletes_only_files_created_in_scope(spark, save):
    outer_scope_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        [file] = save(spark.range(0, 3, 1, 1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).parent.exists()
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.pivotMaxValues"]
)
def test_temporary_setting_restores_original_value(spark, name):
    original_value = spark.conf.get(name, None)
    with temporary_setting(spark, name, 3):
        assert spark.conf.get(name) == "3"
    assert spark.conf.get(name, None) == original_value


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_cluster_session({}), "work")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")
