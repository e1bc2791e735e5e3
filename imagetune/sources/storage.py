"""Shared storage utilities: scratch space, and versioned tables that are replaced without deleting data.

A table that a job may rewrite is a directory of numbered versions. A writer creates a new version
and readers use the latest committed one, so an interrupted job leaves the previous result
readable and a rerun never mixes its rows with older ones.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
FILE_BYTES = 64 << 20
_VERSION_NAME = re.compile(r"v(\d{6,})(-.*)?")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which support every URI scheme that Spark can read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, in the format used by Spark's file sources."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Escape a path's special characters for APIs that expect a URI."""
    return _get_fs_and_path(spark, path)[1].toUri().toString()


def arrow_location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, since tasks cannot use Hadoop file systems."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first non-hidden file found at any depth under a path or glob, without listing the rest."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)

    def walk_files(status) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().toString()
            return
        entries = fs.listStatusIterator(status.getPath())
        while entries.hasNext():
            if not (entry := entries.next()).getPath().getName().startswith((".", "_")):
                yield from walk_files(entry)

    return next(
        (
            path
            for status in fs.globStatus(hadoop_path) or ()
            for path in walk_files(status)
        ),
        None,
    )


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def shared_root(spark: SparkSession) -> str:
    """Return the working directory shared by all executors.

    Only a local session may leave it unset. It then uses a temporary directory that is removed when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="imagetune-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return qualify_path(spark, root)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared working directory."""
    return f"{shared_root(spark)}/imagetune/{purpose}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory under the shared working directory. The library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.path = new_scratch_path(spark, purpose)
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialise the rows as a temporary table that is deleted when the ``with`` block exits."""
    with ScratchFolder(rows.sparkSession, purpose) as folder:
        write_table(rows, folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared storage, so they are computed once and survive executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    name_matches = (_VERSION_NAME.fullmatch(name) for name in list_names(spark, folder))
    return sorted(
        (int(match[1]), f"{folder}/{match[0]}") for match in name_matches if match
    )


def next_version(spark: SparkSession, folder: str, suffix: str = "") -> str:
    """Return the path for a new version, numbered after all existing versions, including uncommitted ones."""
    version = max((version for version, _ in _versions(spark, folder)), default=0) + 1
    return version_path(folder, version) + (f"-{suffix}" if suffix else "")


def version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def version_number(path: str) -> int:
    return int(_VERSION_NAME.fullmatch(path.rsplit("/", 1)[-1])[1])


def committed_versions(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> Iterator[str]:
    """Yield the paths of the versions that contain the commit marker file, newest first."""
    for _, path in reversed(_versions(spark, folder)):
        if exists(spark, f"{path}/{marker}"):
            yield path


def current_version(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> str:
    path = next(committed_versions(spark, folder, marker), None)
    if path is None:
        raise FileNotFoundError(f"Nothing has been fully written to {folder}")
    return path


def rows_per_file(row_bytes: int) -> int:
    """Return a per-file row limit based on in-memory size, since Spark reads thousands of rows at once."""
    return max(1, FILE_BYTES // row_bytes)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    row_bytes: int | None = None,
) -> None:
    """Write a new Parquet table with a commit marker. Pass ``row_bytes`` to limit file size for wide rows."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if row_bytes:
        writer = writer.option("maxRecordsPerFile", rows_per_file(row_bytes))
    writer.partitionBy(*partition_by).parquet(path)


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    row_bytes: int | None = None,
) -> str:
    """Write the rows as the table's new current version and return that version's path."""
    path = next_version(rows.sparkSession, folder)
    write_table(rows, path, partition_by, row_bytes)
    return path


def read_published(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read the table's latest committed version."""
    return spark.read.schema(schema).parquet(current_version(spark, folder))
