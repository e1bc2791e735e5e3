"""Compute the loss gradient over a DataFrame of labelled images.

Each task sums the gradient over its partition and emits partial gradients (*parts*), one per shard of each
parameter. Parts are then aggregated by shard, so no task has to hold more than one shard of the total.

A dense layer's gradient over a small batch is the product of two low-rank factors. When the factors are smaller
than their product, they are shuffled instead (Xie et al., 2016). With 16 images per task, this cuts
the shuffle size for VGG16 to a fifth.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, transform

from imagetune import session
from imagetune.functions import arrow, pixels
from imagetune.functions.numbers import array_sum, sum_of_squares
from imagetune.model import passes
from imagetune.model.network import Network
from imagetune.model.weights import (
    CHUNK_VALUES,
    Model,
    build_chunk_batch,
    weights_schema,
)
from imagetune.operators.inference import choose_batch_size, settle_worker

SHARD_CHUNKS = 1024
SHARD_KEY = ("trial", "layer", "param", "start")

_PART_TYPES = {
    "trial": ("int", pa.int32()),
    "layer": ("string", pa.string()),
    "param": ("string", pa.string()),
    "start": ("long", pa.int64()),
    "stop": ("long", pa.int64()),
    "task": ("int", pa.int32()),
    "images": ("long", pa.int64()),
    "loss": ("double", pa.float64()),
    "data": ("binary", pa.binary()),
    "inputs": ("binary", pa.binary()),
}
PART_SCHEMA = ", ".join(
    f"{name} {spark_type}" for name, (spark_type, _) in _PART_TYPES.items()
)
_ARROW_PART_SCHEMA = pa.schema(
    {name: arrow_type for name, (_, arrow_type) in _PART_TYPES.items()}
)

# Number of salt buckets (intermediate sums) per shard when aggregating a full-table gradient.
_TABLE_SUM_WAYS = 64

# Every pass reads all dense weights and transforms all wide filters twice, regardless of batch size.
_MIN_IMAGES_PER_PASS = 8


class PartialGradient(NamedTuple):
    """The ``loss`` summed over ``images`` rows and its gradient for flat indices ``start`` to ``stop`` of a parameter.

    ``trial`` is the model index. ``data`` holds the gradient values or, if ``inputs`` is set, the other factor.
    """

    trial: int
    layer: str
    param: str
    start: int
    stop: int
    task: int
    images: int
    loss: float
    data: bytes
    inputs: bytes | None = None

    def values(self, dtype: np.dtype) -> np.ndarray:
        data = np.frombuffer(self.data, dtype)
        if self.inputs is None:
            return data
        inputs = np.frombuffer(self.inputs, dtype).reshape(self.images, -1)
        offset = self.start % inputs.shape[1]
        return (data.reshape(self.images, -1).T @ inputs).ravel()[
            offset : offset + self.stop - self.start
        ]


def iter_parts(batch: pa.Table | pa.RecordBatch) -> Iterator[PartialGradient]:
    return map(
        PartialGradient._make,
        zip(*(batch[name].to_pylist() for name in PartialGradient._fields)),
    )


def _to_record_batch(parts: Sequence[PartialGradient]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*parts)], schema=_ARROW_PART_SCHEMA
    )


def sum_parts(parts: Iterable[PartialGradient], dtype: np.dtype) -> PartialGradient:
    """Sum one or more partial gradients of the same shard."""
    image_count, loss, total = 0, 0.0, 0
    with np.errstate(all="ignore"):
        for part in parts:
            image_count, loss = image_count + part.images, loss + part.loss
            total += part.values(dtype)
    return part._replace(
        images=image_count, loss=loss, data=total.tobytes(), inputs=None
    )


class _GradientAccumulator:
    """Accumulates one parameter's gradient within a task, in factored form while that is smaller than dense."""

    def __init__(self, shape: tuple[int, ...]) -> None:
        self._shape = shape
        self._dense: np.ndarray | None = None
        self._factors: list[passes.FactoredGradient] = []

    def add(self, term: np.ndarray | passes.FactoredGradient) -> None:
        if isinstance(term, passes.FactoredGradient):
            self._factors.append(term)
            if self._factor_rows() * sum(self._shape) >= math.prod(self._shape):
                self._multiply_out()
        elif self._dense is None:
            self._dense = np.ascontiguousarray(term)
        else:
            self._dense += term

    def shards(self, shard_size: int) -> Iterator[tuple[int, int, bytes, bytes | None]]:
        """Yield ``start``, ``stop``, ``data`` and ``inputs`` for each shard."""
        size = math.prod(self._shape)
        if self._dense is not None or self._factor_rows() * sum(self._shape) >= min(
            size, shard_size
        ):
            self._multiply_out()
        deltas, inputs = self._stacked() if self._factors else (None, None)
        for start in range(0, size, shard_size):
            stop = min(start + shard_size, size)
            if inputs is None:
                yield start, stop, self._dense.ravel()[start:stop].tobytes(), None
            else:
                row_slice = slice(
                    start // self._shape[1], math.ceil(stop / self._shape[1])
                )
                yield start, stop, deltas[:, row_slice].tobytes(), inputs.tobytes()

    def _factor_rows(self) -> int:
        return sum(len(factors.inputs) for factors in self._factors)

    def _stacked(self) -> passes.FactoredGradient:
        return passes.FactoredGradient(
            *(np.concatenate(matrices) for matrices in zip(*self._factors))
        )

    def _multiply_out(self) -> None:
        if self._factors:
            deltas, inputs = self._stacked()
            self._factors = []
            self.add(deltas.T @ inputs)


def _prepare_batch(
    batch: pa.RecordBatch, network: Network
) -> tuple[np.ndarray, np.ndarray]:
    valid_mask, bgr_arrays = pixels.to_bgr_arrays(batch["image"])
    labels = batch["label"].fill_null(0).to_numpy()
    if not valid_mask.all() or labels.min() < 1 or labels.max() > network.class_num:
        raise ValueError(
            f"Training needs sound images with labels from 1 to {network.class_num}"
        )
    return pixels.stretch(bgr_arrays, network.image_size), labels


def gradient_parts(
    images: DataFrame, network: Network, dtype: np.dtype, shared_weights: Sequence
) -> DataFrame:
    """Compute per-task partial gradients for each set of weights of a network.

    ``images`` must have ``image`` and ``label`` columns. Dropout is applied if it also has ``dropout_key``.
    """
    if network.layers[-1].kind != "logsoftmax":
        raise ValueError(
            f"Network {network.name} must end in a logsoftmax layer to have a loss"
        )
    batch_size = max(choose_batch_size([network]), _MIN_IMAGES_PER_PASS)
    shard_size = SHARD_CHUNKS * CHUNK_VALUES

    def compute_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        trial_weights, image_count, losses = None, 0, [0.0] * len(shared_weights)
        accumulators = [
            {
                name: _GradientAccumulator(shape)
                for name, shape in network.parameters.items()
            }
            for _ in shared_weights
        ]
        with np.errstate(all="ignore"):
            for batch in arrow.pieces(batches, batch_size):
                trial_weights = trial_weights or [
                    shared.value for shared in shared_weights
                ]
                resized, labels = _prepare_batch(batch, network)
                inputs = passes.preprocess_images(network, resized, dtype)
                dropout_keys = (
                    batch["dropout_key"].to_numpy()
                    if "dropout_key" in batch.schema.names
                    else None
                )
                image_count += len(labels)
                for trial, weights in enumerate(trial_weights):
                    loss, gradient = passes.loss_and_gradient(
                        network, weights, inputs, labels, dropout_keys
                    )
                    losses[trial] += loss
                    for name, accumulator in accumulators[trial].items():
                        accumulator.add(gradient.pop(name))
            partition_id = TaskContext.get().partitionId()
            yield from _batch_parts(
                PartialGradient(
                    trial,
                    *name,
                    start,
                    stop,
                    partition_id,
                    image_count,
                    losses[trial],
                    data,
                    inputs,
                )
                for trial, trial_accumulators in enumerate(
                    accumulators if image_count else []
                )
                for name, accumulator in trial_accumulators.items()
                for start, stop, data, inputs in accumulator.shards(shard_size)
            )

    session.ship_package(images.sparkSession)
    return images.mapInArrow(compute_partition_gradients, PART_SCHEMA)


def _batch_parts(
    parts: Iterable[PartialGradient], limit_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Buffer partial gradients into record batches, flushing once the buffer reaches ``limit_bytes``."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += len(part.data) + len(part.inputs or b"")
        if buffered_bytes >= limit_bytes:
            yield _to_record_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def combine_parts(parts: DataFrame, num_buckets: int, dtype: np.dtype) -> DataFrame:
    """Pre-aggregate on the executors to at most ``num_buckets`` parts per shard. Groups are streamed, not buffered."""

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(
            [
                sum_parts(
                    (part for batch in batches for part in iter_parts(batch)), dtype
                )
            ]
        )

    salted = parts.withColumn("task", col("task") % num_buckets)
    return salted.groupBy(*SHARD_KEY, "task").applyInArrow(sum_group, PART_SCHEMA)


def batch_gradient(images: DataFrame, model: Model) -> DataFrame:
    """Compute the gradient of the mean loss over all rows, without dropout, in the weights table schema.

    Each row also includes the ``images`` count and ``mean_loss``. Empty input produces an empty result.
    """
    network, dtype = model.network, model.dtype

    def finalize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum_parts(
            (part for batch in batches for part in iter_parts(batch)), dtype
        )
        param_key = total.layer, total.param
        chunks = build_chunk_batch(
            param_key,
            network.parameters[param_key],
            total.values(dtype) / total.images,
            total.start // CHUNK_VALUES,
        )
        with_count = chunks.append_column(
            "images", pa.repeat(total.images, len(chunks))
        )
        yield with_count.append_column(
            "mean_loss", pa.repeat(total.loss / total.images, len(chunks))
        )

    parts = gradient_parts(
        images.select("image", "label"),
        network,
        dtype,
        [model.weights.share(images.sparkSession)],
    )
    schema = f"{weights_schema(model.weights.precision)}, images long, mean_loss double"
    return (
        combine_parts(parts, _TABLE_SUM_WAYS, dtype)
        .groupBy(*SHARD_KEY)
        .applyInArrow(finalize_shard, schema)
    )


def describe_gradient(gradient: DataFrame) -> DataFrame:
    """Compute each parameter's gradient norm, plus a position-weighted sum that detects layout errors."""
    chunk_start = col("chunk").cast("long") * CHUNK_VALUES + 1
    moment = array_sum(
        transform(
            "vals", lambda value, index: value.cast("double") * (chunk_start + index)
        )
    )
    return gradient.groupBy("layer", "param").agg(
        F.max("images").alias("images"),
        F.max("mean_loss").alias("mean_loss"),
        F.sum(F.size("vals")).alias("n_values"),
        sqrt(F.sum(sum_of_squares(col("vals")))).alias("grad_norm"),
        F.sum(moment).alias("grad_moment"),
    )
