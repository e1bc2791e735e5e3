"""Training steps: one weight update per batch. Gradients are always computed by the tasks that hold the images.

Broadcast weights are updated on the driver, from partial gradients that are pre-aggregated on the
executors if there are many. Stored weights are never collected: the task that receives a shard's partial
gradients reads that shard from storage, and the updated shards are written to a new table.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit

from imagetune import session
from imagetune.functions.numbers import integer_divide
from imagetune.model.sgd import Optimiser, SgdConfig
from imagetune.model.weights import (
    CHUNK_VALUES,
    InMemoryWeights,
    Model,
    Weights,
    chunked,
    pack,
    write_values,
)
from imagetune.operators import gradients
from imagetune.sources import storage
from imagetune.training.batches import Batch
from imagetune.training.launches import RunOrigin

# Limits on the gradient data collected per update, and on the partial gradients per shard in the final sum.
COLLECT_LIMIT_BYTES = 128 << 20
PARTS_PER_SHARD = 16

_STEP_SCHEMA = "layer string, param string, images long, loss double, chunk int, weights binary, velocity binary"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Run:
    """A model being trained. ``name`` identifies its log entries and checkpoints."""

    name: str
    model: Model
    optimiser: Optimiser = Optimiser()
    origin: RunOrigin = RunOrigin()

    def rate(self, batch: Batch) -> float:
        return self.optimiser.sgd.rate(batch.epoch, self.optimiser.progress.iteration)

    def updated(self, batch: Batch, weights: Weights, velocity: Weights) -> Run:
        optimiser = Optimiser(self.optimiser.sgd, batch.progress, velocity)
        return Run(self.name, Model(self.model.network, weights), optimiser)


@dataclass(frozen=True)
class StepResult:
    """An updated run, with the learning rate used, the batch's image count and its mean loss before the update."""

    run: Run
    rate: float
    images: int
    loss: float


def _parts(
    batch: Batch, model: Model, shared_weights: Sequence, max_partials: int
) -> DataFrame:
    partials_df = gradients.gradient_parts(
        batch.rows, model.network, model.dtype, shared_weights
    )
    return (
        gradients.combine_parts(partials_df, max_partials, model.dtype)
        if batch.tasks > max_partials
        else partials_df
    )


def step_held(runs: Sequence[Run], batch: Batch) -> list[StepResult]:
    """Update the in-memory weights of several runs of one network in a single pass over the batch."""
    model = runs[0].model
    gradient_bytes = len(runs) * model.network.n_values * model.dtype.itemsize
    max_partials = max(1, min(PARTS_PER_SHARD, COLLECT_LIMIT_BYTES // gradient_bytes))
    shared_weights = [run.model.weights.share(batch.spark) for run in runs]
    try:
        partials_table = _parts(batch, model, shared_weights, max_partials).toArrow()
    finally:
        for shared in shared_weights:
            if isinstance(shared, Broadcast):
                shared.destroy()
    shards_by_run = [defaultdict(list) for _ in runs]
    for partial in gradients.iter_parts(partials_table):
        shards_by_run[partial.trial][
            partial.layer, partial.param, partial.start
        ].append(partial)
    return [
        _update_in_memory_weights(
            run,
            batch,
            [
                gradients.sum_parts(partials, model.dtype)
                for partials in shards.values()
            ],
        )
        for run, shards in zip(runs, shards_by_run)
    ]


def _update_in_memory_weights(
    run: Run, batch: Batch, totals: Sequence[gradients.PartialGradient]
) -> StepResult:
    weights = run.model.weights
    velocity = run.optimiser.velocity
    learning_rate = run.rate(batch)
    mean_grads = {
        name: np.empty(values.shape, values.dtype)
        for name, values in weights.arrays.items()
    }
    for total in totals:
        flat_grad = mean_grads[total.layer, total.param].reshape(-1)
        flat_grad[total.start : total.stop] = (
            total.values(flat_grad.dtype) / total.images
        )
    values, new_velocity = {}, {}
    for name, mean_grad in mean_grads.items():
        values[name], new_velocity[name] = run.optimiser.sgd.update(
            weights.arrays[name],
            velocity and velocity.arrays[name],
            mean_grad,
            learning_rate,
        )
    updated_run = run.updated(
        batch,
        InMemoryWeights(values, weights.precision),
        InMemoryWeights(new_velocity, weights.precision),
    )
    return StepResult(
        updated_run, learning_rate, totals[0].images, totals[0].loss / totals[0].images
    )


def _update_shards(
    totals: Sequence[gradients.PartialGradient],
    stored_weights: Weights,
    optimiser: Optimiser,
    learning_rate: float,
) -> Iterator[pa.RecordBatch]:
    """Apply the summed gradients of adjacent shards and yield each shard's updated rows."""
    ranges = {}
    for total in sorted(totals, key=lambda total: total.start):
        name = total.layer, total.param
        ranges[name] = range(ranges.get(name, total).start, total.stop)
    values = stored_weights.read(ranges)
    velocity = optimiser.velocity and optimiser.velocity.read(ranges)
    for total in totals:
        name = total.layer, total.param
        shard_slice = slice(
            total.start - ranges[name].start, total.stop - ranges[name].start
        )
        mean_grad = total.values(values[name].dtype) / total.images
        yield _build_shard_batch(
            total,
            optimiser.sgd.update(
                values[name][shard_slice],
                velocity and velocity[name][shard_slice],
                mean_grad,
                learning_rate,
            ),
        )


def _build_shard_batch(
    total: gradients.PartialGradient, updated_arrays: tuple[np.ndarray, np.ndarray]
) -> pa.RecordBatch:
    first_chunk = total.start // CHUNK_VALUES
    weights, velocity = (pack(chunked(values)) for values in updated_arrays)
    metadata = {
        name: pa.repeat(getattr(total, name), len(weights))
        for name in ("layer", "param", "images", "loss")
    }
    chunk_ids = np.arange(first_chunk, first_chunk + len(weights), dtype=np.int32)
    return pa.record_batch(
        {**metadata, "chunk": chunk_ids, "weights": weights, "velocity": velocity}
    )


def _partition_gradients_by_shard(run: Run, batch: Batch) -> DataFrame:
    """Repartition the batch's partial gradients so that each partition covers about one shard's worth of values."""
    shard_size = gradients.SHARD_CHUNKS * CHUNK_VALUES
    partials_df = _parts(batch, run.model, [run.model.weights], PARTS_PER_SHARD)
    offsets, total = defaultdict(dict), 0
    for (layer, param), shape in run.model.network.parameters.items():
        offsets[layer][param] = total
        total += math.prod(shape)
    offset = from_json(lit(json.dumps(offsets)), "map<string, map<string, long>>")[
        col("layer")
    ][col("param")]
    partition_id = integer_divide(offset + col("start"), shard_size).cast("int")
    return partials_df.repartitionById(math.ceil(total / shard_size), partition_id)


def update_stored_weights(run: Run, batch: Batch, path: str) -> StepResult:
    """Update stored weights shard by shard, and write the new weights and velocity to ``path``."""
    spark, dtype = batch.spark, run.model.dtype
    stored_weights = run.model.weights
    optimiser = run.optimiser
    learning_rate = run.rate(batch)

    def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Consume all input before yielding: sending and receiving this much data at once can stall a worker's socket.
        shards = defaultdict(list)
        for partial in (
            partial
            for record_batch in batches
            for partial in gradients.iter_parts(record_batch)
        ):
            shards[partial.layer, partial.param, partial.start].append(partial)
        if totals := [
            gradients.sum_parts(shards.pop(shard_key), dtype)
            for shard_key in list(shards)
        ]:
            yield from _update_shards(totals, stored_weights, optimiser, learning_rate)

    with session.settings(spark, _SHUFFLE_CLEANUP_CONF):
        write_values(
            _partition_gradients_by_shard(run, batch).mapInArrow(
                update_shards, _STEP_SCHEMA
            ),
            path,
        )
    stats = spark.read.schema("images long, loss double").parquet(path).first()
    weights, velocity = (
        replace(run.model.weights, path=path, column=column)
        for column in ("weights", "velocity")
    )
    return StepResult(
        run.updated(batch, weights, velocity),
        learning_rate,
        stats.images,
        stats.loss / stats.images,
    )


class StepExecutor:
    """Applies the in-memory or stored-weights update to runs as appropriate, and deletes superseded weight tables."""

    def __init__(self) -> None:
        self._current: list[storage.ScratchFolder] = []

    def step(self, runs: Sequence[Run], batch: Batch) -> list[StepResult]:
        if isinstance(runs[0].model.weights, InMemoryWeights):
            return step_held(runs, batch)
        folders = [storage.ScratchFolder(batch.spark, "step") for _ in runs]
        # Several large models don't fit in one task, so update them sequentially and cache the batch to read it once.
        with (
            session.cached(batch.rows)
            if len(runs) > 1 and not batch.segment.is_cached
            else nullcontext()
        ):
            steps = [
                update_stored_weights(run, batch, folder.path)
                for run, folder in zip(runs, folders)
            ]
        for stale_folder in self._current:
            stale_folder.remove()
        self._current = folders
        return steps
