"""Read image files into a DataFrame from a directory tree or a Parquet table of files."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substr

from imagetune.functions import paths
from imagetune.sources import splits, storage, tables, trees

FILE_SCHEMA = "path string, modified_at timestamp, length long, content binary"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
FORMATS = ("auto", "table", "tree")

# Spark's built-in file source collects the full listing on the driver, so use it only up to this many files.
SMALL_TREE_FILES = 1000


class Location(NamedTuple):
    """A path to a file ``table`` or a directory ``tree``. ``auto`` infers the format from the first file found."""

    path: str
    format: str = "auto"


FileSource = DataFrame | Location | str


def _base_path(location: str) -> str:
    """Return the location's directory or, for a glob pattern, the last directory before the first wildcard."""
    return re.split(r"/[^/]*[*?\[{]", location, maxsplit=1)[0].rstrip("/")


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively scan ``root`` and return one row per file, with its path relative to the root.

    ``root`` may be a glob pattern such as ``store/*/train``; paths are then relative to ``store``. Empty files
    are skipped, as are files and directories whose names start with a dot or an underscore.

    Listing is distributed across tasks and saved in the shared folder. File systems that PyArrow cannot open
    fall back to Spark's built-in file source, regardless of the size of the tree.
    """
    root = storage.qualify_path(spark, root)
    base = _base_path(root)
    if trees.can_open(base) and (matched_paths := storage.matches(spark, root)):
        listing_df = trees.list_files(
            spark, base, [path[len(base) + 1 :] for path in matched_paths]
        )
        file_count, total_bytes = listing_df.agg(count("*"), F.sum("length")).first()
        if file_count > SMALL_TREE_FILES:
            return trees.with_content(
                listing_df.filter(~paths.is_hidden(col("path"))),
                base,
                file_count,
                total_bytes,
            )
    files_df = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(root)
    )
    relative_path = substr("path", lit(len(base) + 2)).alias("path")
    files_df = files_df.select(
        relative_path, col("modificationTime").alias("modified_at"), "length", "content"
    )
    return files_df.filter(~paths.is_hidden(col("path")))


def read_files(spark: SparkSession, source: FileSource) -> DataFrame:
    """Read a job's input files, returning one row per path.

    ``source`` is a directory tree of images, a Parquet table of files (optionally partitioned), ``<store>/<split>``
    for one split of a split store, or a DataFrame with ``path`` and ``content`` columns and unique paths. Paths in
    a tree are prefixed with the name of its root directory. Prefer a table beyond a few million files, since a tree
    is listed file by file.
    """
    if isinstance(source, DataFrame):
        return source
    path, source_format = Location(source) if isinstance(source, str) else source
    if source_format not in FORMATS:
        raise ValueError(f"The format must be one of {FORMATS}, not {source_format!r}")
    root = storage.qualify_path(spark, path)
    parent, name = root.rsplit("/", 1)
    if name in paths.SPLITS and not storage.glob_exists(spark, root):
        return splits.read_split(spark, parent, FILE_SCHEMA, name)
    if (
        source_format == "table"
        or source_format == "auto"
        and (storage.find_first_file(spark, root) or root).endswith(".parquet")
    ):
        return _read_file_table(spark, root)
    root_name = _base_path(root).rsplit("/", 1)[-1].lstrip("._") or "root"
    return scan_files(spark, root).withColumn(
        "path", concat(lit(f"{root_name}/"), "path")
    )


def _read_file_table(spark: SparkSession, root: str) -> DataFrame:
    if missing_columns := {"path", "content"} - set(
        spark.read.parquet(root, recursiveFileLookup=True).columns
    ):
        raise ValueError(
            f"The table {root} lacks {sorted(missing_columns)}; if it is a folder tree, give the format 'tree'"
        )
    return tables.deduplicate_scan(
        spark.read.schema(FILE_SCHEMA).parquet(root, recursiveFileLookup=True), "path"
    )
