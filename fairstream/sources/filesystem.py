"""File system utilities for any storage Spark is configured for: HDFS, object store or local."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder set by ``spark.checkpoint.dir``."""
    path = (
        f"{get_shared_folder(spark).rstrip('/')}/fairstream/{label}-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that this thread created within the scope."""
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            remove_owned_folder(spark, path)


def in_scratch_scope() -> bool:
    """Return whether a ``scratch_scope`` is active and will clean up new scratch folders."""
    return _scoped_folders.get(None) is not None


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fairstream-"))
    return spark.sparkContext.getCheckpointDir()


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists or is a glob with matches, else raise ``FileNotFoundError``."""
    if path:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if fs.exists(hadoop_path) or fs.globStatus(hadoop_path):
            return path
    raise FileNotFoundError(f"no such file or folder: {path!r}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder, failing if the destination already exists."""
    (fs, src), (_, dst) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not rename {path} to {new_path}")


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty files in ``folder`` that Spark skips as hidden, excluding checksums."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/[_.]*")
    statuses = (status for status in fs.globStatus(pattern) or [] if status.isFile())
    names = (status.getPath().getName() for status in statuses if status.getLen())
    return sorted(name for name in names if not name.endswith(".crc"))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use by other clients."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_complete_subfolders(
    spark: SparkSession, folder: str, prefix: str
) -> list[str]:
    """Return sorted names of subfolders that start with ``prefix`` and contain ``_SUCCESS``."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{prefix}*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
