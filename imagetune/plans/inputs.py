"""Shared readers that load inputs for the named queries from a directory of tables."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from imagetune.functions import paths, pixels
from imagetune.jobs.datasets import stage_splits
from imagetune.model.network import Network, find_network
from imagetune.model.sgd import Optimiser, TrainingProgress, SgdConfig
from imagetune.model.weights import Model, load_weights
from imagetune.operators.checkpoints import MODEL, VELOCITY
from imagetune.operators.images import is_usable
from imagetune.sources.storage import new_scratch_path
from imagetune.sources.tables import deduplicate_scan, read_table

FINE_TUNING = SgdConfig(
    learning_rate=0.0001, weight_decay=0.0001, momentum=0.8, nesterov=True
)


def files(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    """Read image files, deduplicated by path and optionally filtered to the given splits."""
    files_df = read_table(spark, sf_dir, "image_files")
    return deduplicate_scan(
        (
            files_df.filter(paths.extract_split(col("path")).isin(*splits))
            if splits
            else files_df
        ),
        "path",
    )


def read_class_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read files not yet assigned to a split, deduplicated by path."""
    return deduplicate_scan(
        read_table(spark, sf_dir, "image_files").filter(
            paths.in_class_folder(col("path"))
        ),
        "path",
    )


def read_decoded_images(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    """Read decoded images, including duplicates, optionally filtered to the given splits."""
    images_df = read_table(spark, sf_dir, "decoded_images")
    return images_df.filter(col("split").isin(*splits)) if splits else images_df


def sound_images(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    return deduplicate_scan(
        read_decoded_images(spark, sf_dir, *splits).filter(
            pixels.is_valid_image(col("image"))
        ),
        "image_id",
    )


def read_usable_images(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    return deduplicate_scan(
        read_decoded_images(spark, sf_dir, *splits).filter(is_usable()), "image_id"
    )


def prepare_training_splits(
    spark: SparkSession, sf_dir: str, network: Network, *splits: str
) -> list[DataFrame]:
    """Stage each split's usable images at the network's input size, with ``id``, ``label`` and ``image`` columns."""
    images_df = read_usable_images(spark, sf_dir, *splits).select(
        col("image_id").alias("id"), "label", "image", "split"
    )
    return stage_splits(
        images_df, network.image_size, splits, new_scratch_path(spark, "resized")
    )


def network(spark: SparkSession, sf_dir: str, network_name: str) -> Network:
    return find_network(
        network_name, definitions=read_table(spark, sf_dir, "network_layers")
    )


def saved_weights(
    spark: SparkSession, sf_dir: str, model_name: str, kind: str = MODEL
) -> DataFrame:
    weights_df = read_table(spark, sf_dir, "saved_weights")
    return weights_df.filter((col("model") == model_name) & (col("kind") == kind)).drop(
        "model", "kind"
    )


def load_saved_model(
    spark: SparkSession,
    sf_dir: str,
    network_name: str,
    model_name: str,
    precision: str = "double",
) -> Model:
    return Model.from_table(
        network(spark, sf_dir, network_name),
        saved_weights(spark, sf_dir, model_name),
        precision,
    )


def load_saved_optimiser(
    spark: SparkSession, sf_dir: str, model_name: str, model: Model
) -> Optimiser:
    """Restore a saved model's optimiser state: SGD config, training progress and velocity."""
    row = (
        read_table(spark, sf_dir, "saved_models")
        .filter(col("model") == model_name)
        .first()
    )
    if row is None:
        raise ValueError(f"Unknown saved model {model_name!r}")
    velocity = load_weights(
        model.network,
        saved_weights(spark, sf_dir, model_name, VELOCITY),
        model.weights.precision,
    )
    return Optimiser(
        SgdConfig(*(row[field.name] for field in fields(SgdConfig))),
        TrainingProgress(row.epoch, row.iteration),
        velocity,
    )
