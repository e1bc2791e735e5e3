"""Spark session utilities."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from imagetune.sources import storage

JOIN_BROADCAST_LIMIT_BYTES = 128 << 20
_BROADCAST_BYTES_PER_ROW = 48

_contexts_with_package = weakref.WeakSet()
_ship_lock = threading.Lock()


def cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return max(
        1,
        spark.sparkContext.defaultParallelism
        // int(spark.conf.get("spark.task.cpus", "1")),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan and avoids a Python task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the query optimiser's size estimate in bytes. For a scan, this is the size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise a narrow DataFrame, and add a broadcast hint only if its measured size is within the limit."""
    materialised_df = storage.truncate_lineage(rows)
    size_bytes = materialised_df.agg(
        F.sum(octet_length(struct("*").cast("string")) + _BROADCAST_BYTES_PER_ROW)
    ).first()[0]
    can_broadcast = (size_bytes or 0) <= JOIN_BROADCAST_LIMIT_BYTES
    return (
        broadcast(materialised_df) if can_broadcast else materialised_df
    ), can_broadcast


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config within the block, and restore it on exit. Do not use from background threads."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class BackgroundJobRunner(ThreadPoolExecutor):
    """Single-threaded runner for asynchronous Spark jobs. Jobs run in submission order, in the caller's job group."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(1, "imagetune")
        self._spark = spark

    def submit(self, fn: Callable, /, *args) -> Future:
        return super().submit(inheritable_thread_target(self._spark)(fn), *args)

    def ahead_of(self, items: Iterator) -> Iterator:
        """Yield each item while prefetching the next one in the background. Items must not be None."""
        next_future = self.submit(next, items, None)
        while (item := next_future.result()) is not None:
            next_future = self.submit(next, items, None)
            yield item


def write_shared_archive(
    spark: SparkSession, name: str, files: Mapping[str, bytes]
) -> str:
    """Zip the files into the shared folder and return the archive's URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, data in files.items():
            archive.writestr(member, data)
    path = f"{storage.new_scratch_path(spark, 'code')}/{name}"
    storage.write_bytes(spark, path, buffer.getvalue())
    return storage.as_uri(spark, path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks without installing it on the executors."""
    context = spark.sparkContext
    with _ship_lock:
        if context not in _contexts_with_package:
            modules = dict(
                _iter_module_files(resources.files(__package__), __package__)
            )
            context.addPyFile(
                write_shared_archive(spark, "imagetune-tasks.zip", modules)
            )
            _contexts_with_package.add(context)


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
