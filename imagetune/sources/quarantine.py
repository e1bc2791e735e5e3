"""Store a job's results and quarantine its invalid input in a single write.

Both go to one table, partitioned into ``status=accepted`` and ``status=quarantined``. Two separate
writes would have to decode every image twice, or cache them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from imagetune.sources import storage

OK = "ok"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_status(df: DataFrame, payload_col: str = "content") -> DataFrame:
    """Derive ``status`` from ``verdict`` and set ``payload_col`` to null unless the row is quarantined."""
    is_rejected = col("verdict") != OK
    status = when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    return df.withColumns(
        {"status": status, payload_col: when(is_rejected, col(payload_col))}
    )


def write_with_status(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    row_bytes: int | None = None,
) -> DataFrame:
    """Write rows with ``verdict`` and ``content`` columns, partitioned by status, and return the stored table."""
    status_df = with_status(df)
    path = storage.publish(status_df, folder, ["status", *partition_by], row_bytes)
    return df.sparkSession.read.schema(status_df.schema).parquet(path)


def filter_accepted(df: DataFrame, payload_col: str = "content") -> DataFrame:
    return df.filter(col("status") == ACCEPTED).drop("status", "verdict", payload_col)


def filter_quarantined(df: DataFrame) -> DataFrame:
    return df.filter(col("status") == QUARANTINED).drop("status")
