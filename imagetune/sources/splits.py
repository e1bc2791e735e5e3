"""Datasets partitioned by split, so that reading one split never scans the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when

from imagetune.sources import storage


def _folder_name(split: Column) -> Column:
    """Return a portable partition value. Directory names do not reliably preserve case or empty strings."""
    return when(split.rlike(r"\A[a-z0-9_]{1,64}\z"), split).otherwise(
        concat(lit("other-"), md5(split))
    )


def write_splits(df: DataFrame, target: str, row_bytes: int | None = None) -> None:
    """Write the rows partitioned by ``split``. Readers switch to the new version once it is committed.

    Each task writes its own rows, so there is no shuffle and a large split is written in parallel.
    """
    output_df = df.withColumn("split_value", col("split")).withColumn(
        "split", _folder_name(col("split"))
    )
    storage.publish(output_df, target, ["split"], row_bytes)


def _read(spark: SparkSession, target: str, schema: str) -> DataFrame:
    return storage.read_published(
        spark, target, f"{schema}, split_value string, split string"
    )


def read_splits(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read all splits of a dataset. ``schema`` lists the columns to read in addition to ``split``."""
    return (
        _read(spark, target, schema)
        .drop("split")
        .withColumnRenamed("split_value", "split")
    )


def read_split(
    spark: SparkSession, target: str, schema: str, split: str | None
) -> DataFrame:
    """Read one split, scanning only its partition."""
    partition_value = _folder_name(lit(split).cast("string"))
    return (
        _read(spark, target, schema)
        .filter(col("split").eqNullSafe(partition_value))
        .drop("split", "split_value")
    )
