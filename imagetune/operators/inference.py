"""Batch inference on a DataFrame with an ``image`` column.

Images can be any size: each task resizes and normalises them for the target network. Inference needs no
shuffle, and rows with a null or invalid image get a null result.
"""

from __future__ import annotations

import functools
import gc
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    exp,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
)

from imagetune import session
from imagetune.functions import arrow, pixels, scores
from imagetune.model import passes
from imagetune.model.network import Network
from imagetune.model.weights import Model

# Image batches are sized so that their activations hold about this many values.
_BATCH_VALUES = 18_000_000
_MIN_BATCH_SIZE = 3
_MAX_BATCH_SIZE = 192

# Scoring retains no activations, so even a large network can amortise reading its weights over this many images.
_SCORING_BATCH_SIZE = 32

# A batch's outputs from all models are copied several times when returned, so they get a much lower limit.
_BATCH_RESULT_VALUES = 1 << 18

# Compute budget per scoring task: a few minutes on one core, so a failed task is cheap to retry.
_TASK_MULTIPLY_ADDS = 4 * 10**12

# Once a block of up to 32 MB has been freed, the C allocator retains twice that much free memory for reuse.
_REUSED_BLOCK_BYTES = 31 << 20


@functools.cache
def settle_worker() -> None:
    """Tune a Python worker's memory management for many image batches and short tasks.

    Warming up the allocator lets each batch reuse the previous batch's memory instead of requesting new pages from
    the OS. Loaded libraries are excluded from post-task garbage collection, which takes longer than a short task.
    """
    np.empty(_REUSED_BLOCK_BYTES, np.uint8)
    gc.collect()
    gc.freeze()


def choose_batch_size(networks: Sequence[Network], scoring: bool = False) -> int:
    activation_limit = _BATCH_VALUES // max(
        network.activation_values for network in networks
    )
    if scoring:
        input_limit = _BATCH_VALUES // max(network.input_values for network in networks)
        activation_limit = max(activation_limit, min(_SCORING_BATCH_SIZE, input_limit))
    output_limit = _BATCH_RESULT_VALUES // sum(
        network.output_values for network in networks
    )
    return max(_MIN_BATCH_SIZE, min(_MAX_BATCH_SIZE, activation_limit, output_limit))


def repartition_by_cost(images: DataFrame, network: Network) -> DataFrame:
    """Repartition images by compute cost for expensive networks, where file size is a poor proxy for task cost."""
    if not network.is_costly:
        return images
    cores = session.cores(images.sparkSession)
    tasks_per_core = max(
        1,
        math.ceil(
            images.count() * network.multiply_adds / (_TASK_MULTIPLY_ADDS * cores)
        ),
    )
    return images.repartition(tasks_per_core * cores)


def model_outputs(
    spark: SparkSession,
    models: Sequence[Model],
    batch_size: int | None = None,
    image_column: str = "image",
) -> Column:
    """Return an array column of each model's flattened output. Images are read once and resized once per input size.

    ``batch_size`` is the number of images per forward pass.
    """
    model_specs = [
        (model.network, model.weights.share(spark, lasting=True), model.dtype)
        for model in models
    ]
    rows_per_batch = batch_size or choose_batch_size(
        [model.network for model in models], scoring=True
    )

    def apply_models(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        model_weights = None
        for images in arrow.pieces(batches, rows_per_batch):
            model_weights = model_weights or [
                shared.value for _, shared, _ in model_specs
            ]
            valid_mask, bgr_arrays = pixels.to_bgr_arrays(images)
            resized = {
                size: pixels.stretch(bgr_arrays, size)
                for size in {network.image_size for network, _, _ in model_specs}
            }
            with np.errstate(all="ignore"):
                outputs = [
                    passes.output(
                        network,
                        weights,
                        passes.preprocess_images(
                            network, resized[network.image_size], dtype
                        ),
                    )
                    for (network, _, dtype), weights in zip(model_specs, model_weights)
                ]
            flat_outputs = arrow.list_array(
                [output for per_image in zip(*outputs) for output in per_image],
                np.float64,
            )
            offsets = np.arange(len(bgr_arrays) + 1, dtype=np.int32) * len(model_specs)
            yield arrow.scatter_with_nulls(
                pa.ListArray.from_arrays(offsets, flat_outputs), valid_mask
            )

    return arrow.map_column(apply_models, "array<array<double>>", col(image_column))


def apply_model(
    images: DataFrame,
    model: Model,
    output_column: str = "log_probs",
    batch_size: int | None = None,
) -> DataFrame:
    """Replace ``image`` with the flattened output of the model's last layer, computed without dropout."""
    outputs = model_outputs(images.sparkSession, [model], batch_size)
    # Using a generator (explode) ensures the network runs only once, even if downstream filters use its output.
    return images.select("*", explode_outer(outputs).alias(output_column)).drop("image")


def apply_each(images: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Return one row per image and ``model`` name, replacing ``image`` with that model's ``log_probs``."""
    outputs = model_outputs(images.sparkSession, list(models.values()))
    scored = images.select(
        "*", posexplode_outer(outputs).alias("model", "log_probs")
    ).drop("image")
    return scored.withColumn("model", lit(list(models))[col("model")])


def extract_features(
    images: DataFrame, model: Model, layer: str = "flatten"
) -> DataFrame:
    """Replace ``image`` with ``features``, the output of ``layer`` in channel, row, column (CHW) order."""
    return apply_model(images, model.up_to(layer), "features")


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the top class in ``log_probs`` as ``prediction`` and its probability as ``confidence``."""
    confidence = exp(array_max("log_probs"))
    return scored.withColumns(
        {"prediction": scores.prediction("log_probs"), "confidence": confidence}
    )


def classify(
    images: DataFrame, model: Model, k: int = 5, batch_size: int | None = None
) -> DataFrame:
    """Replace ``image`` with ``log_probs``, ``prediction``, ``confidence``, ``top_classes`` and ``top_probs``."""
    predictions = with_prediction(apply_model(images, model, batch_size=batch_size))
    ranked = predictions.withColumn("top_classes", scores.top_classes("log_probs", k))
    return ranked.withColumn(
        "top_probs", expr("transform(top_classes, n -> exp(log_probs[n - 1]))")
    )


def unit_activity(images: DataFrame, model: Model) -> DataFrame:
    """Compute activation counts and magnitudes for each ReLU unit. After a convolution, each channel is a unit.

    Each task pre-aggregates its partition, so only one row per unit and task is shuffled.
    """
    spark = images.sparkSession
    network = model.network
    dtype = model.dtype
    shared_weights = model.weights.share(spark, lasting=True)
    batch_size = choose_batch_size([network])

    def aggregate_activations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights, layer_stats = None, {}
        for batch in arrow.pieces(batches, batch_size):
            _, bgr_arrays = pixels.to_bgr_arrays(batch["image"])
            if not bgr_arrays:
                continue
            weights = weights or shared_weights.value
            inputs = passes.preprocess_images(
                network, pixels.stretch(bgr_arrays, network.image_size), dtype
            )
            for layer, layer_output in passes.forward(network, weights, inputs):
                if layer.kind == "relu":
                    activations = layer_output.reshape(-1, layer_output.shape[-1])
                    output_count, active_counts, sums, maxima = layer_stats.get(
                        layer.name, (0, 0, 0.0, 0.0)
                    )
                    layer_stats[layer.name] = (
                        output_count + len(activations),
                        active_counts + np.count_nonzero(activations > 0, axis=0),
                        sums + activations.sum(axis=0, dtype=np.float64),
                        np.maximum(maxima, activations.max(axis=0), dtype=np.float64),
                    )
        for name, (output_count, active_counts, sums, maxima) in layer_stats.items():
            units = np.arange(len(active_counts), dtype=np.int32)
            columns = [
                pa.repeat(name, len(units)),
                units,
                pa.repeat(output_count, len(units)),
                active_counts,
                sums,
                maxima,
            ]
            yield pa.record_batch(
                columns, names=["layer", "unit", "outputs", "active", "total", "peak"]
            )

    session.ship_package(spark)
    schema = (
        "layer string, unit int, outputs long, active long, total double, peak double"
    )
    partition_stats = images.select("image").mapInArrow(aggregate_activations, schema)
    return partition_stats.groupBy("layer", "unit").agg(
        F.sum("outputs").alias("outputs"),
        F.sum("active").alias("active"),
        (F.sum("total") / F.sum("outputs")).alias("mean_output"),
        F.max("peak").alias("max_output"),
        (F.sum("active") == 0).alias("dead"),
    )
