"""Read the Parquet tables used by the named corpus queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imagetune import session
from imagetune.sources import storage

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small for one split per core, as rows are expensive to process."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = storage.folder_size_bytes(spark, path)
    cores = session.cores(spark)
    should_repartition = (
        2 * _MIN_BYTES_PER_TASK <= size_bytes < cores * _MIN_SPLIT_BYTES
    )
    return (
        df.repartition(min(cores, size_bytes // _MIN_BYTES_PER_TASK))
        if should_repartition
        else df
    )
