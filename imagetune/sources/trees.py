"""List and read directory trees in Spark tasks, so the file listing is never collected on one machine.

Paths are relative to a ``base`` directory, which PyArrow must be able to open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from imagetune import session
from imagetune.functions import arrow
from imagetune.sources import storage

_ENTRY_SCHEMA = "path string, modified_at timestamp, length long, pending boolean"

# At each level, a task descends into at most this many subdirectories, or its input path count if that is larger.
# Above that limit they are redistributed across tasks, which costs another Spark job.
_FOLDER_COUNT_THRESHOLD = 16
_ENTRY_BATCH_SIZE = 10_000

# Target bytes read per task, bytes buffered at a time, and the estimated cost of opening a file in bytes.
_TASK_BYTES = 128 << 20
_PIECE_BYTES = 4 << 20
_OPEN_COST_BYTES = 8 << 10


def can_open(base: str) -> bool:
    try:
        fs, root = storage.arrow_location(base)
        return fs.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _is_visible(entry: FileInfo) -> bool:
    """Return whether an entry is a non-hidden directory or a non-hidden, non-empty file.

    ``*._COPYING_`` counts as hidden because Hadoop uses that suffix for uploads in progress.
    """
    is_hidden = entry.base_name.startswith((".", "_")) or entry.base_name.endswith(
        "._COPYING_"
    )
    return not is_hidden and (
        entry.size > 0 if entry.is_file else entry.type == FileType.Directory
    )


def list_files(spark: SparkSession, base: str, start_paths: Sequence[str]) -> DataFrame:
    """List ``path``, ``modified_at`` and ``length`` for the non-hidden, non-empty files at or below ``start_paths``."""
    schema = session.arrow_schema(_ENTRY_SCHEMA)

    def walk_paths(paths: list[str]) -> Iterator[dict]:
        fs, root = storage.arrow_location(base)
        current_level = fs.get_file_info(
            [f"{root}/{path}" if path else root for path in paths]
        )
        while current_level:
            subdirs = []
            for node in current_level:
                node_entries = (
                    [node]
                    if node.is_file
                    else fs.get_file_info(FileSelector(node.path))
                )
                for entry in filter(_is_visible, node_entries):
                    if entry.is_file:
                        path, mtime_micros = (
                            entry.path[len(root) + 1 :],
                            (entry.mtime_ns or 0) // 10**6 * 1000,
                        )
                        yield {
                            "path": path,
                            "modified_at": mtime_micros,
                            "length": entry.size,
                            "pending": False,
                        }
                    else:
                        subdirs.append(entry)
            if len(subdirs) > max(_FOLDER_COUNT_THRESHOLD, len(paths)):
                yield from (
                    {"path": subdir.path[len(root) + 1 :], "pending": True}
                    for subdir in subdirs
                )
                return
            current_level = subdirs

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in walk_paths(batch["path"].to_pylist())
        )
        while rows := list(islice(entries, _ENTRY_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    session.ship_package(spark)
    pending_df = session.create_local_df(
        spark, [(path,) for path in start_paths], "path string"
    )
    num_pending = len(start_paths)
    listings = []
    while num_pending:
        repartitioned_df = pending_df.repartition(
            min(num_pending, session.cores(spark))
        )
        listings.append(
            storage.truncate_lineage(
                repartitioned_df.mapInArrow(list_entries, _ENTRY_SCHEMA)
            )
        )
        pending_df = listings[-1].filter("pending").select("path")
        num_pending = pending_df.count()
    return reduce(DataFrame.union, listings).filter("NOT pending").drop("pending")


def with_content(
    files_df: DataFrame, base: str, num_files: int, total_bytes: int
) -> DataFrame:
    """Repartition a file listing based on its file count and total size, and add a ``content`` column.

    Files are opened only if ``content`` is used.
    """

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = storage.arrow_location(base)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for position, path in enumerate(paths.to_pylist(), 1):
                with fs.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _PIECE_BYTES or position == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    num_cores = session.cores(files_df.sparkSession)
    tasks_per_core = math.ceil(
        (total_bytes + num_files * _OPEN_COST_BYTES) / (_TASK_BYTES * num_cores)
    )
    return files_df.repartition(tasks_per_core * num_cores).withColumn(
        "content", arrow.map_column(read_files, "binary", col("path"))
    )
