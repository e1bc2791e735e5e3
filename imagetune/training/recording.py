"""Recording of training outputs: log entries, validation metrics, histograms and checkpoints."""

from __future__ import annotations

import logging
import math
import sys
import time
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from imagetune import session
from imagetune.model.network import ParameterName
from imagetune.model.weights import InMemoryWeights, Weights
from imagetune.operators.evaluation import evaluate_models
from imagetune.operators.weights import (
    compare_weights,
    parameter_histograms,
    parameter_norms,
)
from imagetune.sources import metric_log as tags
from imagetune.sources import snapshots, storage
from imagetune.sources.metric_log import SCALAR_SCHEMA, TRAIN, VALIDATION, MetricLog
from imagetune.training import launches
from imagetune.training.batches import Batch
from imagetune.training.steps import Run, StepResult

EVERY_EPOCH = "epoch"
_FLUSH_INTERVAL_SECONDS = 60
_MAX_PENDING_WRITES = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputConfig:
    """Output locations and write intervals. An interval is an iteration count, ``EVERY_EPOCH``, or None to disable.

    Runs with the same ``folder`` share one log, which is stored in ``log_folder`` if set. With ``track_norms``,
    each epoch also logs the norms of the weights, the velocity and the weight change since the launch started.
    """

    folder: str
    checkpoint_every: int | str | None = 1000
    histogram_every: int | str | None = 20
    track_norms: bool = False
    log_folder: str | None = None

    def __post_init__(self) -> None:
        for interval in (self.checkpoint_every, self.histogram_every):
            if interval not in (None, EVERY_EPOCH) and not (
                isinstance(interval, int) and interval > 0
            ):
                raise ValueError(
                    f"An interval is a positive number of iterations, {EVERY_EPOCH!r} or None, not {interval!r}"
                )

    def log(self, spark: SparkSession) -> MetricLog:
        return MetricLog(spark, self.log_folder or f"{self.folder}/log")

    def run_folder(self, run_name: str) -> str:
        return f"{self.folder}/run-{quote(run_name, safe='')}"

    def launches(self, run_name: str) -> str:
        return f"{self.run_folder(run_name)}/launches"

    def launch(
        self, spark: SparkSession, run_name: str, number: int | None = None
    ) -> launches.Launch | None:
        """Return the launch with the given 1-based number. Defaults to the latest, or None if there are none."""
        folder = self.launches(run_name)
        return (
            launches.read(spark, storage.version_path(folder, number))
            if number
            else launches.latest(spark, folder)
        )

    def checkpoints(self, run_name: str, launch: int = 1) -> str:
        return f"{storage.version_path(self.launches(run_name), launch)}/checkpoints"

    def snapshot(
        self, spark: SparkSession, run_name: str, launch: int, iteration: int
    ) -> str:
        """Return the path of the checkpoint that a launch saved at ``iteration``."""
        return snapshots.find_checkpoint_at_iteration(
            spark, self.checkpoints(run_name, launch), iteration
        )

    def history(
        self, spark: SparkSession, launch: launches.Launch, inherited: bool = True
    ) -> DataFrame:
        """Return a launch's log entries, by default including its ancestors' up to the checkpoint it resumed from."""
        return self.log(spark).of_launches(
            (launch.inherited if inherited else {}) | {launch.log_id: sys.maxsize}
        )

    def final_model(self, run_name: str) -> str:
        return f"{self.run_folder(run_name)}/model"

    def checkpoint_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return the record and chunk tables of every run's checkpoints, for auditing, comparison or archiving."""
        return snapshots.checkpoint_tables(
            spark, f"{self.folder}/run-*/launches/v*/checkpoints"
        )


def _is_due(interval: int | str | None, batch: Batch) -> bool:
    if interval == EVERY_EPOCH:
        return batch.ends_epoch
    return interval is not None and batch.progress.iteration % interval == 0


def _compute_norms(
    spark: SparkSession, weights: Weights, baseline: Weights | None = None
) -> dict[ParameterName, float]:
    """Compute each parameter's L2 norm, or its L2 distance from ``baseline`` if given."""
    if isinstance(weights, InMemoryWeights):
        return {
            name: float(
                np.linalg.norm(
                    values.astype(np.float64)
                    - (baseline.arrays[name] if baseline else 0)
                )
            )
            for name, values in weights.arrays.items()
        }
    if baseline is None:
        norms_df = parameter_norms(weights.table(spark))
    else:
        norms_df = compare_weights(weights.table(spark), baseline.table(spark)).drop(
            "norm"
        )
    return {(layer, param): norm for layer, param, norm in norms_df.collect()}


def _build_log_entries(
    run: Run, batch: Batch, phase: str, metrics: Mapping[str, float | None]
) -> list[tuple]:
    now = datetime.now(timezone.utc)
    return [
        (run.name, phase, tag, batch.progress.iteration, batch.epoch, value, now)
        for tag, value in metrics.items()
    ]


class Recorder:
    """Writes a training loop's outputs in order, so that a checkpoint never gets ahead of the log.

    In-memory weights are immutable, so a background thread writes their outputs while training continues.
    Stored weights are replaced by the next step, so training blocks until their outputs are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        runs: Sequence[Run],
        outputs: OutputConfig,
        valid: DataFrame | None,
    ) -> None:
        self._spark = spark
        self._outputs = outputs
        self._valid = valid
        self._log = outputs.log(spark)
        self.launches = {
            run.name: launches.register_launch(
                spark,
                outputs.launches(run.name),
                run.origin,
                run.optimiser.progress.iteration,
            )
            for run in runs
        }
        self._origins = {run.name: run.model.weights for run in runs}
        self._may_wait = (
            _MAX_PENDING_WRITES
            if isinstance(runs[0].model.weights, InMemoryWeights)
            else 0
        )
        self._writer = session.BackgroundJobRunner(spark)
        self._waiting: deque[Future] = deque()
        self._unwritten: list[tuple] = []
        self._flushed_at = time.monotonic()

    def __enter__(self) -> Recorder:
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        with self._writer:
            if exc_type is None:
                self._submit(self._write_entries, self._unwritten)
                self._wait_until(0)

    def after_step(
        self, steps: Sequence[StepResult], batch: Batch, elapsed_seconds: float
    ) -> None:
        runs = [step.run for step in steps]
        for step in steps:
            metrics = {
                tags.LOSS: step.loss,
                tags.THROUGHPUT: step.images / elapsed_seconds,
                tags.LEARNING_RATE: step.rate,
                tags.IMAGES: step.images,
                tags.BATCH_SIZE: batch.size,
                tags.LAUNCH: self.launches[step.run.name].number,
            }
            self._unwritten += _build_log_entries(step.run, batch, TRAIN, metrics)
            log.info(
                "%s epoch %d iteration %d: loss %.6g",
                step.run.name,
                batch.epoch,
                batch.progress.iteration,
                step.loss,
            )
            if batch.ends_epoch and self._outputs.track_norms:
                self._unwritten += _build_log_entries(
                    step.run, batch, TRAIN, self._movement(step.run)
                )

        should_validate = batch.ends_epoch and self._valid is not None
        should_checkpoint = _is_due(self._outputs.checkpoint_every, batch)
        if (
            should_validate
            or should_checkpoint
            or time.monotonic() - self._flushed_at > _FLUSH_INTERVAL_SECONDS
        ):
            entries, self._unwritten, self._flushed_at = (
                self._unwritten,
                [],
                time.monotonic(),
            )
            self._submit(
                lambda: self._write_entries(
                    entries + (self._validate(runs, batch) if should_validate else [])
                )
            )
        if _is_due(self._outputs.histogram_every, batch):
            self._submit(self._write_histograms, runs, batch)
        if should_checkpoint:
            self._submit(self._write_checkpoints, runs)

    def _submit(self, func: Callable, *args) -> None:
        self._waiting.append(self._writer.submit(func, *args))
        self._wait_until(self._may_wait)

    def _wait_until(self, max_pending: int) -> None:
        while self._waiting and (
            len(self._waiting) > max_pending or self._waiting[0].done()
        ):
            self._waiting.popleft().result()

    def _movement(self, run: Run) -> dict[str, float]:
        change_norms = _compute_norms(
            self._spark, run.model.weights, self._origins[run.name]
        )
        return {
            tags.WEIGHT_NORM: math.hypot(
                *_compute_norms(self._spark, run.model.weights).values()
            ),
            tags.VELOCITY_NORM: math.hypot(
                *_compute_norms(self._spark, run.optimiser.velocity).values()
            ),
            tags.CHANGE_NORM: math.hypot(*change_norms.values()),
            tags.LAYERS_CHANGED: sum(
                norm != 0
                for (_, param), norm in change_norms.items()
                if param == "weight"
            ),
        }

    def _validate(self, runs: Sequence[Run], batch: Batch) -> list[tuple]:
        """Return each run's validation log entries. Images that a diverged model cannot score count as incorrect."""
        results = {
            row.model: row
            for row in evaluate_models(
                self._valid, {run.name: run.model for run in runs}
            ).collect()
        }
        entries = []
        for run in runs:
            result = results[run.name]
            num_images = result.total + result.rejected
            metrics = {
                tags.IMAGES: num_images,
                tags.LOSS: math.nan if result.rejected else result.mean_loss,
                tags.TOP1_CORRECT: result.top1_correct,
                tags.TOP5_CORRECT: result.top5_correct,
                tags.TOP1_ACCURACY: (
                    result.top1_correct / num_images if num_images else None
                ),
                tags.TOP5_ACCURACY: (
                    result.top5_correct / num_images if num_images else None
                ),
            }
            log.info("%s epoch %d validation: %s", run.name, batch.epoch, metrics)
            entries += _build_log_entries(run, batch, VALIDATION, metrics)
        return entries

    def _write_entries(self, entries: Sequence[tuple]) -> None:
        for run_name, launch in self.launches.items():
            if run_entries := [entry for entry in entries if entry[0] == run_name]:
                self._log.record(
                    session.create_local_df(self._spark, run_entries, SCALAR_SCHEMA),
                    launch.log_id,
                )

    def _write_histograms(self, runs: Sequence[Run], batch: Batch) -> None:
        for run in runs:
            key_columns = {
                "run_id": lit(run.name),
                "iteration": lit(batch.progress.iteration),
            }
            histograms_df = parameter_histograms(
                run.model.weights.table(self._spark)
            ).withColumns(key_columns)
            self._log.record_histograms(histograms_df, self.launches[run.name].log_id)

    def _write_checkpoints(self, runs: Sequence[Run]) -> None:
        for run in runs:
            folder = self.launches[run.name].checkpoints
            snapshots.save_checkpoint(
                self._spark, run.model, run.optimiser, folder, run.name
            )
