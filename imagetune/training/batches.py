"""Mini-batch loading for training runs. Each batch is a DataFrame partitioned evenly across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from imagetune import session
from imagetune.functions.numbers import integer_divide
from imagetune.functions.randomness import DEFAULT_SEED, epoch_key
from imagetune.model.network import Network
from imagetune.model.sgd import DEFAULT_MAX_EPOCH, TrainingProgress
from imagetune.operators.sampling import DEFAULT_BATCH_SIZE, RandomOrder
from imagetune.sources import storage

# The image data cached per task at any one time, and the size of one cache block.
TASK_CACHE_BYTES = 64 << 20
_CACHE_BLOCK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 200

# Write one file per batch and task only if each reaches this size and the epoch stays within this file count.
MIN_BATCH_FILE_BYTES = 4 << 20
MAX_BATCH_FILES = 8192

# Scanning a table this many times is still cheaper than shuffling, writing and reading it once.
MAX_SCANS_PER_EPOCH = 8

# At this many multiply-adds per byte, repartitioning a batch is cheaper than leaving cores idle behind straggler
# file splits, unless every core has at least this many splits.
MIN_REPARTITION_MULTIPLY_ADDS = 500
MIN_SPLITS_PER_TASK = 8

# Below this many multiply-adds, a task's startup overhead outweighs the gain in parallelism.
MIN_TASK_MULTIPLY_ADDS = 20_000_000

# Up to this many split points per epoch, batches are divided equally among tasks; above it, assignment is random.
MAX_EXACT_CUTS = 8192

# For an expensive network, every task reads all weights for each batch, which costs about as much as one image.
MIN_IMAGES_PER_EXPENSIVE_TASK = 8


@dataclass(frozen=True)
class BatchesPerEpoch:
    """A batch size that scales with the data: ``max(images / batches, at_least)``, rounded up to a multiple of 16."""

    batches: int
    at_least: int = DEFAULT_BATCH_SIZE

    def size_for(self, images: int) -> int:
        return DEFAULT_BATCH_SIZE * math.ceil(
            max(images / self.batches, self.at_least) / DEFAULT_BATCH_SIZE
        )


@dataclass(frozen=True)
class Schedule:
    """Batching settings and stopping criteria for training.

    Every batch is one Spark job, so use large batches for large datasets. Both limits are cumulative and
    include a resumed run's earlier progress. A very small final batch gives a noisy update that can undo a
    whole epoch; ``even_ends`` splits the images of the last two batches equally between them.
    """

    batch_size: int | BatchesPerEpoch = DEFAULT_BATCH_SIZE
    max_epoch: int = DEFAULT_MAX_EPOCH
    seed: int = DEFAULT_SEED
    max_iteration: int | None = None
    even_ends: bool = False

    def __post_init__(self) -> None:
        if (
            self.batch_size.batches
            if isinstance(self.batch_size, BatchesPerEpoch)
            else self.batch_size
        ) < 1:
            raise ValueError(f"The batch size must be positive, not {self.batch_size}")

    def batch_size_for(self, images: int) -> int:
        return (
            self.batch_size.size_for(images)
            if isinstance(self.batch_size, BatchesPerEpoch)
            else self.batch_size
        )

    def edges(self, images: int, images_done: int = 0) -> list[int]:
        """Return the start offset of each batch from ``images_done`` onwards, followed by the epoch's end offset."""
        boundaries = [*range(images_done, images, self.batch_size_for(images)), images]
        if self.even_ends and len(boundaries) > 2:
            boundaries[-2] = (boundaries[-3] + images + 1) // 2
        return boundaries

    def is_finished(self, progress: TrainingProgress) -> bool:
        at_iteration_limit = (
            self.max_iteration is not None and progress.iteration >= self.max_iteration
        )
        return at_iteration_limit or progress.epochs_done >= self.max_epoch


@dataclass(frozen=True)
class Batch:
    """One batch of ``segment``, or all of it if ``number`` is None. ``progress`` is the run's state after the batch."""

    segment: DataFrame
    number: int | None
    tasks: int
    size: int
    epoch: int
    progress: TrainingProgress

    @property
    def spark(self) -> SparkSession:
        return self.segment.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The batch's rows, with ``image``, ``label`` and ``dropout_key`` columns."""
        return (
            self.segment
            if self.number is None
            else self.segment.filter(f"batch_id = {self.number}")
        )

    @property
    def ends_epoch(self) -> bool:
        return self.progress.epochs_done == self.epoch


class _Segment(NamedTuple):
    """Consecutive batches that are ready to read, with the resources to release once they are consumed."""

    rows: DataFrame
    numbers: Sequence[int]
    tasks: int
    resources: ExitStack


class BatchLoader:
    """Loads a table's batches in each epoch's order, at a per-epoch cost that is linear in the table size.

    A batch is a range of random keys, with boundaries computed from the ids alone. Each image is assigned a batch
    at scan time and shuffled once, to the task that trains on it. An epoch is split into *segments* of as many
    batches as the tasks can cache. A single segment is cached directly from the shuffle; multiple segments are
    staged in the shared folder and read sequentially. A large table with only a few batches is rescanned for each
    batch instead of cached. Partitions on a lost executor are recomputed from the table or the shared folder.
    """

    def __init__(
        self,
        images: DataFrame,
        network: Network,
        schedule: Schedule,
        num_trials: int = 1,
    ) -> None:
        self._spark = images.sparkSession
        self._images = images.select("id", "label", "image")
        self._schedule = schedule
        self._count = images.count()
        self._size = schedule.batch_size_for(self._count)
        self._row_bytes = network.input_values + _ROW_OVERHEAD_BYTES
        self._costly = network.is_costly
        self._worth_dealing = (
            network.multiply_adds
            >= MIN_REPARTITION_MULTIPLY_ADDS * network.input_values
        )

        rows_per_batch = max(1, min(self._size, self._count))
        max_tasks_by_compute = math.ceil(
            3
            * rows_per_batch
            * num_trials
            * network.multiply_adds
            / MIN_TASK_MULTIPLY_ADDS
        )
        max_tasks_by_rows = (
            math.ceil(rows_per_batch / MIN_IMAGES_PER_EXPENSIVE_TASK)
            if self._costly
            else rows_per_batch
        )
        self._tasks = min(
            session.cores(self._spark), max_tasks_by_rows, max_tasks_by_compute
        )
        self._segment_batches = (
            self._tasks * TASK_CACHE_BYTES // (rows_per_batch * self._row_bytes)
        )

    def batches(
        self, progress: TrainingProgress, prefetch: bool = True
    ) -> Iterator[Batch]:
        """Yield the batches that remain after ``progress``. Each is only valid until the next is requested.

        With ``prefetch``, a background thread prepares the next segment during training on the current one. The
        caller must not change the Spark session's configuration in that case.
        """
        cache_conf = {
            "spark.sql.inMemoryColumnarStorage.batchSize": max(
                1, _CACHE_BLOCK_BYTES // self._row_bytes
            )
        }
        with ExitStack() as resources, session.BackgroundJobRunner(
            self._spark
        ) as job_runner:
            resources.enter_context(session.settings(self._spark, cache_conf))
            plan = self._plan(progress, resources)
            for segment, batches in job_runner.ahead_of(plan) if prefetch else plan:
                with segment.resources:
                    yield from batches

    def _plan(
        self, progress: TrainingProgress, resources: ExitStack
    ) -> Iterator[tuple[_Segment, list[Batch]]]:
        if progress.images_done >= self._count > 0:
            raise ValueError(
                f"The run stopped after {progress.images_done} images, but there are only {self._count}"
            )
        seed = self._schedule.seed if progress.seed is None else progress.seed
        while self._count and not self._schedule.is_finished(progress):
            epoch = progress.epochs_done + 1
            boundaries = self._schedule.edges(self._count, progress.images_done)
            for segment in self._segments(seed, epoch, boundaries, resources):
                batches = []
                for batch_id in segment.numbers:
                    if not self._schedule.is_finished(progress):
                        progress = progress.after_batch(
                            boundaries[batch_id + 1] - boundaries[batch_id],
                            self._count,
                            seed,
                        )
                        filter_id = batch_id if len(segment.numbers) > 1 else None
                        batches.append(
                            Batch(
                                segment.rows,
                                filter_id,
                                segment.tasks,
                                self._size,
                                epoch,
                                progress,
                            )
                        )
                yield segment, batches
                if self._schedule.is_finished(progress):
                    return

    def _segments(
        self, seed: int, epoch: int, boundaries: Sequence[int], resources: ExitStack
    ) -> Iterator[_Segment]:
        images = self._images.withColumn(
            "dropout_key", xxhash64(lit(f"{seed}:dropout{epoch}"), "id")
        )
        if boundaries == [0, self._count]:
            yield self._scanned(images, 0)
            return
        order = RandomOrder(images, epoch_key(col("id"), seed, epoch))
        batch_ids = range(len(boundaries) - 1)
        if self._segment_batches < len(batch_ids) <= MAX_SCANS_PER_EPOCH:
            for batch_id, (before_start, before_end) in enumerate(
                pairwise(order.among_first(boundaries))
            ):
                yield self._scanned(images.filter(before_end & ~before_start), batch_id)
            return
        assigned_df = self._placed(images, order, boundaries)
        if len(batch_ids) <= self._segment_batches:
            yield self._cached(
                assigned_df.repartitionById(self._tasks, "task"),
                batch_ids,
                self._tasks,
                resources,
            )
        else:
            yield from self._staged(assigned_df, batch_ids, resources)

    def _placed(
        self, images: DataFrame, order: RandomOrder, boundaries: Sequence[int]
    ) -> DataFrame:
        """Assign a ``batch_id`` and ``task`` to each image remaining in the epoch."""
        buckets_per_batch = (
            self._tasks if self._tasks * len(boundaries) <= MAX_EXACT_CUTS else 1
        )
        starts = [
            start + (end - start) * i // buckets_per_batch
            for start, end in pairwise(boundaries)
            for i in range(buckets_per_batch)
        ]
        bucket_id = col("stretch")
        bucketed_df = images.withColumn("stretch", order.stretch(starts))
        task_id = pmod(
            bucket_id if buckets_per_batch > 1 else col("dropout_key"), lit(self._tasks)
        ).cast("int")
        remaining_df = (
            bucketed_df.filter(bucket_id >= 0) if boundaries[0] else bucketed_df
        )
        return remaining_df.withColumns(
            {"batch_id": integer_divide(bucket_id, buckets_per_batch), "task": task_id}
        ).drop("id", "stretch")

    def _staged(
        self, assigned_df: DataFrame, batch_ids: range, resources: ExitStack
    ) -> Iterator[_Segment]:
        """Stage one file per segment and task, yield the segments, and delete the files after the last is consumed.

        A large batch gets its own segment and is not cached. This avoids a copy and lets any free core read it,
        whereas tasks on cached data queue on whichever executor holds the most blocks.
        """
        is_large_batch = (
            self._size * self._row_bytes >= self._tasks * MIN_BATCH_FILE_BYTES
        )
        segment_per_batch = (
            is_large_batch and len(batch_ids) * self._tasks <= MAX_BATCH_FILES
        )
        folder = storage.ScratchFolder(self._spark, "epoch")
        segment_size = 1 if segment_per_batch else max(1, self._segment_batches)
        resources.callback(folder.remove)
        segmented_df = assigned_df.withColumn(
            "segment", integer_divide(col("batch_id"), segment_size).cast("int")
        )
        num_files = len(batch_ids[::segment_size]) * self._tasks
        file_id = col("segment") * self._tasks + col("task")
        storage.write_table(
            segmented_df.repartitionById(num_files, file_id),
            folder.path,
            ["segment"],
            self._row_bytes,
        )
        for segment_id, start in enumerate(batch_ids[::segment_size]):
            df = self._spark.read.schema(assigned_df.schema).parquet(
                f"{folder.path}/segment={segment_id}"
            )
            segment_batch_ids = batch_ids[start : start + segment_size]
            num_tasks = df.rdd.getNumPartitions()
            segment = (
                self._cached(df, segment_batch_ids, num_tasks, resources)
                if segment_batch_ids[1:]
                else _Segment(df, segment_batch_ids, num_tasks, ExitStack())
            )
            if segment_batch_ids[-1] == batch_ids[-1]:
                segment.resources.callback(folder.remove)
            yield segment

    def _scanned(self, df: DataFrame, number: int) -> _Segment:
        """Read a large batch directly from the source, repartitioning only if cores would otherwise be idle."""
        if self._costly or (num_splits := df.rdd.getNumPartitions()) < self._tasks:
            return _Segment(
                df.repartition(self._tasks), [number], self._tasks, ExitStack()
            )
        if self._worth_dealing and num_splits < MIN_SPLITS_PER_TASK * self._tasks:
            return _Segment(
                df.repartition(self._tasks, "dropout_key"),
                [number],
                self._tasks,
                ExitStack(),
            )
        return _Segment(df, [number], num_splits, ExitStack())

    def _cached(
        self, df: DataFrame, batch_ids: range, num_tasks: int, resources: ExitStack
    ) -> _Segment:
        """Cache a segment in small blocks sorted by ``batch_id``, so each job can prune the other batches."""
        sorted_df = df.drop("task").sortWithinPartitions("batch_id")
        segment_resources = resources.enter_context(ExitStack())
        segment_resources.callback(sorted_df.unpersist)
        sorted_df.persist().count()
        return _Segment(sorted_df, batch_ids, num_tasks, segment_resources)
