"""Checkpoint storage for multiple runs, keyed by run and iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from imagetune.model.weights import weights_schema
from imagetune.operators.checkpoints import (
    MODEL,
    VELOCITY,
    deduplicate_chunks,
    complete_checkpoints,
)
from imagetune.sources import storage

CHECKPOINT_KEY = ["run_id", "iteration"]
_PRECEDENCE = ["saved_at", "checkpoint_id", "has_velocity"]
_RECORD_SCHEMA = (
    "iteration long, saved_at timestamp, checkpoint_id long, has_velocity boolean, epochs_done int, "
    "n_values long, save_no int"
)
_CHUNK_OWNER_SCHEMA = "iteration long, checkpoint_id long, save_no int"
_RECORDS_SUCCESS_MARKER = f"records/{storage.SUCCESS_MARKER}"


def _latest_per_key(records_df: DataFrame) -> DataFrame:
    value_columns = [
        name for name in records_df.columns if name not in CHECKPOINT_KEY + _PRECEDENCE
    ]
    return (
        records_df.groupBy(CHECKPOINT_KEY)
        .agg(F.max(struct(*_PRECEDENCE, *value_columns)).alias("latest"))
        .select(*CHECKPOINT_KEY, "latest.*")
    )


class CheckpointArchive:
    """Versioned checkpoint store. Each save appends a version: values first, partitioned by kind, then records.

    Readers start from the records of committed versions, so a checkpoint is visible only once it is fully
    written. The cost of a save depends on the data it adds, not on the size of the archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id_type: str = "long",
        precision: str = "float",
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._record_schema = f"run_id {run_id_type}, {_RECORD_SCHEMA}"
        self._chunk_schema = (
            f"run_id {run_id_type}, {_CHUNK_OWNER_SCHEMA}, {weights_schema(precision)}"
        )

    def records(self) -> DataFrame:
        """Return the latest checkpoint record for each run and iteration."""
        paths = [f"{version}/records" for version in self._versions()]
        return _latest_per_key(
            self._spark.read.schema(self._record_schema).parquet(*paths)
        )

    def chunks(self, kind: str = MODEL) -> DataFrame:
        """Return the model or velocity chunks of the latest checkpoints, reading only the ``kind`` partition."""
        partition_paths = (
            f"{version}/values/kind={kind}" for version in self._versions()
        )
        existing_paths = [
            path for path in partition_paths if storage.exists(self._spark, path)
        ]
        stored_df = self._spark.read.schema(self._chunk_schema).parquet(*existing_paths)
        current_df = stored_df.join(
            self.records(), [*CHECKPOINT_KEY, "save_no"], "left_semi"
        )
        return current_df.drop("save_no").withColumn("kind", lit(kind))

    def save(self, records_df: DataFrame, chunks_df: DataFrame) -> None:
        """Upsert every checkpoint whose model is complete, including its velocity if that is also complete.

        For each key, the newer checkpoint fully replaces the older one. Saving is idempotent.
        """
        incoming_df = complete_checkpoints(records_df, chunks_df).select(
            *CHECKPOINT_KEY, *_PRECEDENCE, "epochs_done", "n_values"
        )
        existing_df = self.records().select(
            *CHECKPOINT_KEY, struct(*_PRECEDENCE).alias("held")
        )
        joined_df = _latest_per_key(incoming_df).join(
            existing_df, CHECKPOINT_KEY, "left"
        )
        version_path = storage.next_version(self._spark, self._folder)
        newer_df = joined_df.filter(
            col("held").isNull() | (struct(*_PRECEDENCE) > col("held"))
        ).drop("held")
        upserts_df = storage.truncate_lineage(
            newer_df.withColumn("save_no", lit(storage.version_number(version_path)))
        )
        if upserts_df.isEmpty():
            return

        should_save = (col("kind") == MODEL) | (
            (col("kind") == VELOCITY) & col("has_velocity")
        )
        keys_df = upserts_df.select(
            "checkpoint_id", *CHECKPOINT_KEY, "save_no", "has_velocity"
        )
        values_df = (
            deduplicate_chunks(chunks_df)
            .join(keys_df, "checkpoint_id")
            .filter(should_save)
            .drop("has_velocity")
        )
        storage.write_table(
            values_df.sortWithinPartitions(
                "kind", *CHECKPOINT_KEY, "layer", "param", "chunk"
            ),
            f"{version_path}/values",
            ["kind"],
        )
        storage.write_table(upserts_df, f"{version_path}/records")

    def _versions(self) -> list[str]:
        return list(
            storage.committed_versions(
                self._spark, self._folder, _RECORDS_SUCCESS_MARKER
            )
        )
