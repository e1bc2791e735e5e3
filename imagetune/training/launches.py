"""Launch metadata for training runs. Each launch has a versioned checkpoint folder and its own log id::

<folder>/v000002/launch.json     the launch's starting state
                 checkpoints/
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from imagetune.sources import storage

_LAUNCH_FILENAME = "launch.json"


@dataclass(frozen=True)
class Launch:
    """A launch that started after ``first_iteration`` iterations and writes to the log under ``log_id``.

    ``inherited`` maps the log id of each ancestor launch, whose counters this launch continues, to its last
    iteration in this launch's lineage.
    """

    folder: str
    log_id: str
    first_iteration: int
    model_snapshot: str | None = None
    optimiser_snapshot: str | None = None
    inherited: dict[str, int] = field(default_factory=dict)

    @property
    def number(self) -> int:
        return storage.version_number(self.folder)

    @property
    def checkpoints(self) -> str:
        return f"{self.folder}/checkpoints"


@dataclass(frozen=True)
class RunOrigin:
    """The snapshots that a run was loaded from, and the launch that produced its optimiser state."""

    model_snapshot: str | None = None
    optimiser_snapshot: str | None = None
    launch: Launch | None = None


def register_launch(
    spark: SparkSession, folder: str, origin: RunOrigin, iteration: int
) -> Launch:
    """Register a new launch as the next version in ``folder``."""
    inherited = (
        origin.launch.inherited | {origin.launch.log_id: iteration}
        if origin.launch
        else {}
    )
    snapshots = origin.model_snapshot, origin.optimiser_snapshot
    launch = Launch(
        storage.next_version(spark, folder),
        str(uuid.uuid4()),
        iteration,
        *snapshots,
        inherited,
    )
    storage.write_bytes(
        spark,
        f"{launch.folder}/{_LAUNCH_FILENAME}",
        json.dumps(asdict(launch), indent=1).encode(),
    )
    return launch


def read(spark: SparkSession, folder: str) -> Launch:
    return Launch(
        **json.loads(storage.read_bytes(spark, f"{folder}/{_LAUNCH_FILENAME}"))
        | {"folder": folder}
    )


def latest(spark: SparkSession, folder: str) -> Launch | None:
    path = next(storage.committed_versions(spark, folder, _LAUNCH_FILENAME), None)
    return path and read(spark, path)


def find_checkpoint_launch(spark: SparkSession, snapshot: str) -> Launch | None:
    """Return the launch that saved a checkpoint, or None if it was saved or moved outside a launch folder."""
    folder, separator, _ = snapshot.rpartition("/checkpoints/")
    return (
        read(spark, folder)
        if separator and storage.exists(spark, f"{folder}/{_LAUNCH_FILENAME}")
        else None
    )
