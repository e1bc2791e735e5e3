"""Stochastic gradient descent: configuration, update rule and optimiser state."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np

from imagetune.model.weights import Weights

# Step decay: multiply the learning rate by RATE_STEP_FACTOR every RATE_STEP_EPOCHS epochs.
RATE_STEP_FACTOR = 0.1
RATE_STEP_EPOCHS = 20

DEFAULT_MAX_EPOCH = 10


@dataclass(frozen=True)
class SgdConfig:
    """SGD hyperparameters and their defaults."""

    learning_rate: float = 0.1
    learning_rate_decay: float = 0.0
    weight_decay: float = 0.0
    momentum: float = 0.9
    dampening: float = 0.0
    nesterov: bool = False

    def __post_init__(self) -> None:
        if not all(0 <= option < math.inf for option in astuple(self)):
            raise ValueError(
                f"Optimiser options must be finite and not negative: {self}"
            )
        if self.nesterov and (self.momentum == 0 or self.dampening != 0):
            raise ValueError(
                "Nesterov momentum needs a momentum above 0 and no dampening"
            )

    def rate(self, epoch: int, iterations_done: int) -> float:
        """Return the learning rate after step decay and per-iteration decay. ``epoch`` is 1-based."""
        epoch_rate = self.learning_rate * RATE_STEP_FACTOR ** (
            (epoch - 1) // RATE_STEP_EPOCHS
        )
        return epoch_rate / (1 + iterations_done * self.learning_rate_decay)

    @np.errstate(all="ignore")
    def update(
        self,
        params: np.ndarray,
        velocity: np.ndarray | None,
        gradient: np.ndarray,
        learning_rate: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated parameters and velocity, given the gradient of a batch's mean loss.

        ``velocity`` is None on the first update.
        """
        gradient = gradient + self.weight_decay * params
        velocity = (
            gradient
            if velocity is None
            else self.momentum * velocity + (1 - self.dampening) * gradient
        )
        if self.momentum == 0:
            direction = gradient
        elif self.nesterov:
            direction = gradient + self.momentum * velocity
        else:
            direction = velocity
        return params - learning_rate * direction, velocity


@dataclass(frozen=True)
class TrainingProgress:
    """Progress of a training run. ``images_done`` is the offset into the current epoch, shuffled with ``seed``."""

    epochs_done: int = 0
    iteration: int = 0
    images_done: int = 0
    seed: int | None = None

    def after_batch(
        self, batch_size: int, images_per_epoch: int, seed: int
    ) -> TrainingProgress:
        if self.images_done + batch_size >= images_per_epoch:
            return TrainingProgress(self.epochs_done + 1, self.iteration + 1, 0, seed)
        return TrainingProgress(
            self.epochs_done, self.iteration + 1, self.images_done + batch_size, seed
        )


@dataclass(frozen=True)
class Optimiser:
    """The state needed, in addition to the model weights, to resume training exactly where it stopped."""

    sgd: SgdConfig = SgdConfig()
    progress: TrainingProgress = TrainingProgress()
    velocity: Weights | None = None
