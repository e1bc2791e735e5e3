"""Synchronous data-parallel training: each batch is distributed across the cluster and produces one update.

Results match single-machine training regardless of partitioning. ``images`` must have a unique ``id``, a
1-based ``label`` and a valid ``image``. It is read once per epoch, so it should be a materialised table of
already resized images.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame

from imagetune.model.weights import InMemoryWeights
from imagetune.training.batches import BatchLoader, Schedule
from imagetune.training.launches import RunOrigin
from imagetune.training.recording import OutputConfig, Recorder
from imagetune.training.steps import Run, StepExecutor


def train(
    images: DataFrame,
    run: Run,
    schedule: Schedule,
    outputs: OutputConfig,
    valid: DataFrame | None = None,
) -> Run:
    """Train all layers from the run's current optimiser state, validating on ``valid`` after every epoch.

    Each call creates a new launch of the run, with its own checkpoints and log id.
    """
    return train_runs(images, [run], schedule, outputs, valid)[0]


def train_runs(
    images: DataFrame,
    runs: Sequence[Run],
    schedule: Schedule,
    outputs: OutputConfig,
    valid: DataFrame | None = None,
) -> list[Run]:
    """Train several runs of one network on the same batches, sharing every scan and shuffle of the images.

    Each run's result is identical to training it alone.
    """
    if (
        len(
            {
                (run.model.network, run.model.weights.precision, run.optimiser.progress)
                for run in runs
            }
        )
        != 1
    ):
        raise ValueError(
            "Runs trained together need the same network, precision and progress"
        )
    if len({run.name for run in runs}) != len(runs):
        raise ValueError("Runs trained together need different names")
    loader = BatchLoader(images, runs[0].model.network, schedule, len(runs))
    # Don't prefetch with stored weights: their update changes the session config and far outlasts batch preparation.
    step_executor = StepExecutor()
    prefetch = isinstance(runs[0].model.weights, InMemoryWeights)
    with Recorder(images.sparkSession, runs, outputs, valid) as recorder:
        with closing(loader.batches(runs[0].optimiser.progress, prefetch)) as batches:
            for batch in batches:
                start_time = time.perf_counter()
                steps = step_executor.step(runs, batch)
                recorder.after_step(steps, batch, time.perf_counter() - start_time)
                runs = [
                    replace(
                        step.run,
                        origin=RunOrigin(launch=recorder.launches[step.run.name]),
                    )
                    for step in steps
                ]
    return list(runs)
