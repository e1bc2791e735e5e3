"""Jobs that write model weights and extracted features as tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from imagetune.functions.randomness import DEFAULT_SEED
from imagetune.model.network import DEFAULT_NETWORK, find_network
from imagetune.model.weights import Model, weights_schema, write_values
from imagetune.operators.inference import extract_features
from imagetune.operators.weights import TransferResult, init_weights, transfer_weights
from imagetune.sources import snapshots, storage
from imagetune.sources.arrays import read_npy_weights
from imagetune.sources.files import FileSource


def write_fresh_weights(
    spark: SparkSession,
    output_path: str,
    model_name: str = DEFAULT_NETWORK,
    class_num: int | None = None,
    seed: int = DEFAULT_SEED,
    networks: DataFrame | None = None,
) -> DataFrame:
    """Randomly initialize a network's weights on the executors, write them, and return the table of weight chunks."""
    version_path = storage.next_version(spark, output_path)
    write_values(
        init_weights(spark, find_network(model_name, class_num, networks), seed),
        version_path,
    )
    return spark.read.schema(weights_schema("float")).parquet(version_path)


def import_weights(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    model_name: str = DEFAULT_NETWORK,
    class_num: int | None = None,
    match_all: bool = False,
    networks: DataFrame | None = None,
) -> TransferResult:
    """Import NumPy weight files to ``<output_path>/imported`` and save the resulting model to ``<output_path>/model``.

    Layers are matched by name. Unmatched layers are initialized from scratch, with zeros for a classifier.
    The result lists the unmatched layers on both sides, and its weights are read back from the saved model.
    A rerun writes new versions that supersede the previous ones.
    """
    network = find_network(model_name, class_num, networks)
    imported_path = storage.next_version(spark, f"{output_path}/imported")
    write_values(read_npy_weights(spark, source), imported_path)
    initial_df = init_weights(spark, network, zero_classifier=True)
    result = transfer_weights(
        initial_df,
        spark.read.schema(weights_schema("float")).parquet(imported_path),
        match_all,
    )
    snapshot = snapshots.save_weights(
        network, result.weights, "float", f"{output_path}/model"
    )
    saved_df = snapshots.saved_weights(spark, snapshot)
    origin = when(col("layer").isin(*result.transferred), "pretrained").otherwise(
        "kept"
    )
    return replace(result, weights=saved_df.withColumn("origin", origin))


def write_features(
    images_df: DataFrame, model: Model, output_path: str, layer: str = "flatten"
) -> DataFrame:
    """Write the output of ``layer`` for every image and return the published feature table."""
    features_df = extract_features(images_df, model, layer)
    storage.publish(
        features_df, output_path, row_bytes=8 * model.network.up_to(layer).output_values
    )
    return storage.read_published(
        images_df.sparkSession, output_path, features_df.schema
    )
