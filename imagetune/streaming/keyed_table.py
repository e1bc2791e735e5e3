"""A Parquet table with one row per key, whose upsert cost is proportional to the number of changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from imagetune.sources import storage

DELETED = "is_deleted"
MIN_CHANGES_TO_FOLD = 8
_WHOLE = "whole"


class KeyedTable:
    """A merge-on-read table. Each upsert is written as a delta version, and reads resolve each key to one row.

    The row with the greatest values in the ``precedence`` columns is kept, with ties broken by the latest write,
    so upserts are idempotent. Once the deltas reach the size of the base version, they are compacted into a new
    base. This keeps reads within twice the table's size and rewrites each row only a few times as the
    table grows.
    """

    def __init__(
        self,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._precedence = list(precedence)

    def read(self, spark: SparkSession, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching``, which holds the leading key columns.

        Rows are stored in key order, so files outside the key range of ``matching`` are skipped.
        """
        schema = f"{self._schema}, {DELETED} boolean, version long"
        stored_df = spark.read.schema(schema).parquet(*self._live_versions(spark))
        output_cols = stored_df.drop(DELETED, "version").columns
        if matching is not None:
            leading_key = col(self._keys[0])
            in_range = leading_key.between(
                *matching.agg(F.min(leading_key), F.max(leading_key)).first()
            )
            stored_df = stored_df.filter(in_range).join(
                matching, matching.columns, "left_semi"
            )
        value_cols = [name for name in stored_df.columns if name not in self._keys]
        current_values = max_by(
            struct(*value_cols), struct(*self._precedence, "version")
        ).alias("winner")
        current_df = (
            stored_df.groupBy(self._keys)
            .agg(current_values)
            .select(*self._keys, "winner.*")
        )
        return current_df.filter(~col(DELETED)).select(output_cols)

    def upsert(self, changes_df: DataFrame) -> None:
        """Atomically upsert rows, which must have unique keys. A row with ``is_deleted`` set deletes its key."""
        spark = changes_df.sparkSession
        self._write(changes_df, "changes")
        *deltas, base = self._live_versions(spark)
        if len(deltas) >= MIN_CHANGES_TO_FOLD:
            if sum(
                storage.folder_size_bytes(spark, path) for path in deltas
            ) >= storage.folder_size_bytes(spark, base):
                self._write(self.read(spark).repartitionByRange(*self._keys), _WHOLE)

    def _write(self, df: DataFrame, suffix: str) -> None:
        path = storage.next_version(df.sparkSession, self._folder, suffix)
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        output_df = df.withColumns(
            {
                DELETED: is_deleted,
                "version": lit(storage.version_number(path)).cast("long"),
            }
        )
        storage.write_table(output_df.sortWithinPartitions(self._keys), path)

    def _live_versions(self, spark: SparkSession) -> list[str]:
        """Return version paths from the newest back to the latest base. Older ones are unused and may be expired."""
        live_paths = []
        for path in storage.committed_versions(spark, self._folder):
            live_paths.append(path)
            if path.endswith(_WHOLE):
                break
        return live_paths
