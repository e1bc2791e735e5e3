"""Append-only metric log for training runs: scalar series and parameter histograms."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    create_map,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from imagetune.sources import storage

TRAIN, VALIDATION = "train", "validation"

# Tags of the scalar series logged during training.
LOSS = "Loss"
THROUGHPUT = "Throughput"
LEARNING_RATE = "LearningRate"
IMAGES = "Images"
TOP1_ACCURACY = "Top1Accuracy"
TOP5_ACCURACY = "Top5Accuracy"
TOP1_CORRECT = "Top1Correct"
TOP5_CORRECT = "Top5Correct"
WEIGHT_NORM = "WeightNorm"
CHANGE_NORM = "ChangeNorm"
VELOCITY_NORM = "VelocityNorm"
LAYERS_CHANGED = "LayersChanged"
BATCH_SIZE, LAUNCH = "BatchSize", "Launch"

SCALAR_SCHEMA = "run_id string, phase string, tag string, iteration long, epoch int, value double, written_at timestamp"
HISTOGRAM_SCHEMA = "run_id string, iteration long, layer string, param string, bucket int, n_values long, lo double, hi double"

# Runs are hashed into buckets because one partition per run would not scale to millions of runs.
RUN_BUCKETS = 16


def _run_bucket(run_id: Column) -> Column:
    return pmod(xxhash64(run_id), lit(RUN_BUCKETS)).cast("int")


def _delivery_path(folder: str, log_id: str | None = None) -> str:
    return f"{folder}/delivery={log_id or uuid.uuid4()}"


class MetricLog:
    """A log directory shared by any number of runs. ``run_id`` is a run's name, or its numeric ID as a string.

    Each bulk append and each launch of a run writes to its own ``delivery`` partition, so writers never conflict.
    Within it, scalars are partitioned as ``phase=<phase>/run_group=<n>`` and sorted by run, so reading one run
    prunes nearly all files. Data is never rewritten: an iteration logged again after a restart has two entries,
    and readers use the latest.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._scalars = f"{folder}/scalars"
        self._histograms = f"{folder}/histograms"

    def scalars(
        self, phase: str | None = None, run_id: str | int | None = None
    ) -> DataFrame:
        """Return the scalar entries, optionally filtered by phase and run."""
        scalars_df = self._read(self._scalars, f"{SCALAR_SCHEMA}, run_group int")
        if phase is not None:
            scalars_df = scalars_df.filter(col("phase") == phase)
        if run_id is not None:
            run_key = lit(str(run_id))
            scalars_df = scalars_df.filter(
                (col("run_group") == _run_bucket(run_key)) & (col("run_id") == run_key)
            )
        return scalars_df.to(StructType.fromDDL(SCALAR_SCHEMA))

    def of_launches(self, last_iterations: Mapping[str, int]) -> DataFrame:
        """Return each log ID's entries up to and including its last iteration. No other partitions are listed."""
        iteration_limits = create_map(
            *(lit(item) for pair in last_iterations.items() for item in pair)
        )
        df = self._read(self._scalars, SCALAR_SCHEMA, last_iterations)
        return df.filter(col("iteration") <= iteration_limits[col("delivery")]).to(
            StructType.fromDDL(SCALAR_SCHEMA)
        )

    def histograms(self) -> DataFrame:
        return (
            self._read(self._histograms, HISTOGRAM_SCHEMA).drop("delivery").distinct()
        )

    def write_metrics(self, scalars_df: DataFrame) -> None:
        """Append a batch of any size. Entries already in the log are skipped, so the write is idempotent."""
        batch_df = scalars_df.to(StructType.fromDDL(SCALAR_SCHEMA))
        entries_df = batch_df.withColumn("stored", lit(False))
        if storage.exists(self._spark, self._scalars):
            entries_df = entries_df.unionByName(
                self._stored_during(batch_df).withColumn("stored", lit(True))
            )
        deduplicated_df = entries_df.groupBy(batch_df.columns).agg(
            bool_or("stored").alias("stored")
        )
        new_df = deduplicated_df.filter(~col("stored")).drop("stored")
        sort_cols = ["phase", "run_group", "run_id", "tag", "iteration"]
        bucketed_df = new_df.withColumn("run_group", _run_bucket(col("run_id")))
        self._append(
            bucketed_df.repartitionByRange(
                *sort_cols, "written_at"
            ).sortWithinPartitions(*sort_cols),
            None,
        )

    def record(self, scalars_df: DataFrame, log_id: str | None = None) -> None:
        """Append a small batch of new measurements. They cannot be in the log yet, so deduplication is skipped."""
        self._append(
            scalars_df.coalesce(1).withColumn("run_group", _run_bucket(col("run_id"))),
            log_id,
        )

    def record_histograms(self, df: DataFrame, log_id: str | None = None) -> None:
        df.to(StructType.fromDDL(HISTOGRAM_SCHEMA)).write.parquet(
            _delivery_path(self._histograms, log_id), "append"
        )

    def _stored_during(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored entries in the batch's time range. Parquet statistics let the scan skip the rest."""
        time_range = batch_df.agg(
            unix_micros(F.min("written_at")), unix_micros(F.max("written_at"))
        ).first()
        start_time, end_time = (
            timestamp_micros(lit(micros).cast("long")) for micros in time_range
        )
        return self.scalars().filter(col("written_at").between(start_time, end_time))

    def _append(self, df: DataFrame, log_id: str | None) -> None:
        df.write.parquet(
            _delivery_path(self._scalars, log_id), "append", ["phase", "run_group"]
        )

    def _read(self, folder: str, schema: str, log_ids: Iterable[str] = ()) -> DataFrame:
        requested_paths = [_delivery_path(folder, log_id) for log_id in log_ids] or [
            folder
        ]
        paths = [path for path in requested_paths if storage.exists(self._spark, path)]
        reader = self._spark.read.schema(f"{schema}, delivery string")
        return (
            reader.option("basePath", folder).parquet(*paths)
            if paths
            else reader.parquet()
        )
