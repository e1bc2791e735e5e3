"""Save and load a run's models and checkpoints.

Each save adds a new version to its directory and leaves earlier versions unchanged::

    <folder>/v000003-iteration-2602/velocity/        Parquet, checkpoints only
                                    optimiser.json   options and progress, checkpoints only
                                    model/           Parquet
                                    model.json       network, input constants and precision

``model.json`` is written last as the commit marker, and a version without it is ignored. The loaders
accept either a version path or its parent directory, which resolves to the latest committed version.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, xxhash64

from imagetune.model.network import Network
from imagetune.model.sgd import Optimiser, TrainingProgress, SgdConfig
from imagetune.model.weights import (
    WEIGHT_COLUMNS,
    Model,
    Weights,
    load_weights,
    weights_schema,
    write_values,
)
from imagetune.sources import storage

_MODEL_METADATA_FILE = "model.json"
_OPTIMISER_METADATA_FILE = "optimiser.json"


def save_model(spark: SparkSession, model: Model, folder: str) -> str:
    """Save a model and return the snapshot's path."""
    return save_weights(
        model.network, model.weights.table(spark), model.weights.precision, folder
    )


def save_weights(
    network: Network, weights_df: DataFrame, precision: str, folder: str
) -> str:
    """Save weight chunks as a model and return the snapshot's path. The chunks must match the network exactly."""
    path = storage.next_version(weights_df.sparkSession, folder)
    _write_model(network, weights_df, precision, path)
    return path


def save_checkpoint(
    spark: SparkSession,
    model: Model,
    optimiser: Optimiser,
    folder: str,
    run_name: str = "",
) -> str:
    """Save a model with its optimiser state and return the snapshot's path. Each can be loaded separately."""
    path = storage.next_version(
        spark, folder, f"iteration-{optimiser.progress.iteration}"
    )
    velocity = optimiser.velocity
    if velocity is not None:
        write_values(velocity.table(spark), f"{path}/velocity")
    metadata = {
        "run": run_name,
        "saved_at": datetime.now(timezone.utc).isoformat(),
        "n_values": model.network.n_values,
        "sgd": asdict(optimiser.sgd),
        "progress": asdict(optimiser.progress),
        "velocity_precision": velocity and velocity.precision,
    }
    _write_metadata(spark, f"{path}/{_OPTIMISER_METADATA_FILE}", metadata)
    _write_model(
        model.network, model.weights.table(spark), model.weights.precision, path
    )
    return path


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed snapshot in ``folder``, or ``None`` if there is none."""
    return next(storage.committed_versions(spark, folder, _MODEL_METADATA_FILE), None)


def find_checkpoint_at_iteration(
    spark: SparkSession, folder: str, iteration: int
) -> str:
    """Return the path of the latest committed checkpoint saved at ``iteration``."""
    for path in storage.committed_versions(spark, folder, _MODEL_METADATA_FILE):
        if path.endswith(f"-iteration-{iteration}"):
            return path
    raise FileNotFoundError(f"{folder} has no checkpoint of iteration {iteration}")


def saved_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model's weight chunks."""
    return spark.read.parquet(f"{resolve_snapshot(spark, path)}/model")


def load_model(
    spark: SparkSession,
    path: str,
    precision: str | None = None,
    image_size: int | None = None,
) -> Model:
    """Load a saved model, optionally overriding its stored precision and image size."""
    path = resolve_snapshot(spark, path)
    metadata = json.loads(storage.read_bytes(spark, f"{path}/{_MODEL_METADATA_FILE}"))
    network = Network.from_dict(metadata["network"]).with_image_size(image_size)
    stored_precision = metadata["precision"]
    return Model(
        network,
        _read_weights(
            spark,
            f"{path}/model",
            network,
            stored_precision,
            precision or stored_precision,
        ),
    )


def load_optimiser(spark: SparkSession, path: str, model: Model) -> Optimiser:
    """Load a checkpoint's optimiser. Fails if its velocity is incompatible with ``model``."""
    path = resolve_snapshot(spark, path)
    if not storage.exists(spark, f"{path}/{_OPTIMISER_METADATA_FILE}"):
        raise FileNotFoundError(f"{path} holds a model but no optimiser")
    metadata = json.loads(
        storage.read_bytes(spark, f"{path}/{_OPTIMISER_METADATA_FILE}")
    )
    velocity = None
    if stored_precision := metadata["velocity_precision"]:
        velocity = _read_weights(
            spark,
            f"{path}/velocity",
            model.network,
            stored_precision,
            model.weights.precision,
        )
    return Optimiser(
        SgdConfig(**metadata["sgd"]), TrainingProgress(**metadata["progress"]), velocity
    )


def checkpoint_tables(
    spark: SparkSession, folder_glob: str
) -> tuple[DataFrame, DataFrame]:
    """Read the checkpoints in all directories matching a glob as the metadata records and chunks used by reports.

    A partially written checkpoint has chunks but no metadata record.
    """

    def derive_checkpoint_id(suffix_pattern: str) -> Column:
        return xxhash64(
            regexp_replace("_metadata.file_path", suffix_pattern, "")
        ).alias("checkpoint_id")

    def read_metadata(file_name: str) -> DataFrame:
        schema = "run string, saved_at timestamp, n_values long, progress struct<iteration: long, epochs_done: int>"
        metadata_df = spark.read.json(
            f"{folder_glob}/v*/{file_name}", schema, multiLine=True
        )
        return metadata_df.select(
            derive_checkpoint_id("/[^/]*$"),
            col("run").alias("run_id"),
            "progress.*",
            "n_values",
            "saved_at",
        )

    records_df = read_metadata(_OPTIMISER_METADATA_FILE).join(
        read_metadata(_MODEL_METADATA_FILE), "checkpoint_id", "left_semi"
    )
    chunks_df = spark.read.schema(weights_schema("double")).parquet(
        f"{folder_glob}/v*/{{model,velocity}}"
    )
    kind = regexp_extract("_metadata.file_path", "([^/]*)/[^/]*$", 1).alias("kind")
    return records_df, chunks_df.select(
        derive_checkpoint_id("/[^/]*/[^/]*$"), kind, "*"
    )


def resolve_snapshot(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is a snapshot, otherwise the latest committed snapshot under it."""
    if storage.exists(spark, f"{path}/{_MODEL_METADATA_FILE}"):
        return path
    return storage.current_version(spark, path, _MODEL_METADATA_FILE)


def _read_weights(
    spark: SparkSession,
    path: str,
    network: Network,
    stored_precision: str,
    precision: str,
) -> Weights:
    return load_weights(
        network,
        spark.read.schema(weights_schema(stored_precision)).parquet(path),
        precision,
    )


def _write_model(
    network: Network, weights_df: DataFrame, precision: str, path: str
) -> None:
    write_values(weights_df.select(*WEIGHT_COLUMNS), f"{path}/model")
    metadata = {"network": network.to_dict(), "precision": precision}
    _write_metadata(weights_df.sparkSession, f"{path}/{_MODEL_METADATA_FILE}", metadata)


def _write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    storage.write_bytes(spark, path, json.dumps(metadata, indent=1).encode())
