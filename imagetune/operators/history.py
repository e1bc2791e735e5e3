"""Reports built from the metric logs of training runs.

``scalars`` has one row per logged value: ``run_id``, ``phase``, ``tag``, ``iteration``, ``epoch``,
``value`` and ``written_at``. A *point* is keyed by (run, phase, tag, iteration); restarted runs log
duplicate points. Logs can be heavily skewed by run, so no operator here windows over an entire run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from imagetune.functions.numbers import is_finite, integer_divide
from imagetune.operators import ordered
from imagetune.sources import metric_log as tags
from imagetune.sources.metric_log import TRAIN, VALIDATION

POINT_KEY = ["run_id", "phase", "tag", "iteration"]
PRECEDENCE = ["written_at", "value", "epoch"]
BLOCK_ITERATIONS = 1 << 16

# Smoothing scales a value by at most exp(260), which keeps sums of doubles far from overflow.
_LOG_SCALE_LIMIT = 260


def iteration_block() -> Column:
    return integer_divide(col("iteration"), BLOCK_ITERATIONS)


def is_series(phase: str, tag: str) -> Column:
    return (col("phase") == phase) & (col("tag") == tag)


def latest_points(scalars: DataFrame) -> DataFrame:
    """Deduplicate points, keeping the latest record. Ties are broken by highest value, then highest epoch."""
    latest = scalars.groupBy(POINT_KEY).agg(F.max(struct(*PRECEDENCE)).alias("latest"))
    return latest.select(
        *POINT_KEY, "latest.epoch", "latest.value", "latest.written_at"
    )


def select_series(scalars: DataFrame, phase: str, tag: str) -> DataFrame:
    """Return the deduplicated points for a phase and tag."""
    return latest_points(scalars.filter(is_series(phase, tag))).drop("phase", "tag")


def select_finite_series(scalars: DataFrame, phase: str, tag: str) -> DataFrame:
    """Return the points of a series whose latest value is finite, with no fallback to older records."""
    finite_points = select_series(scalars, phase, tag).filter(is_finite(col("value")))
    return finite_points.select(
        "run_id", "iteration", "epoch", col("value").cast("double")
    )


def read_metric(
    scalars: DataFrame, phase: str, tag: str, run_id: str | int | None = None
) -> DataFrame:
    """Return a series for one run or all runs, with a 1-based ``position`` per run ordered by iteration."""
    if run_id is not None:
        scalars = scalars.filter(col("run_id") == run_id)
    points = select_series(scalars, phase, tag)
    numbered = ordered.with_running_aggregates(
        points, ["run_id"], iteration_block(), ["iteration"], position=ordered.count()
    )
    return numbered.select(
        "run_id", "iteration", "position", "epoch", "value", "written_at"
    )


def _when_series(phase: str, tag: str, column: str = "value") -> Column:
    return when(is_series(phase, tag), col(column))


def _last_value(phase: str, tag: str) -> Column:
    return max_by("value", _when_series(phase, tag, "iteration")).cast("double")


def epoch_curves(scalars: DataFrame) -> DataFrame:
    """Aggregate finite points by run and epoch: mean training loss and throughput, and last validation accuracies."""
    finite_points = latest_points(scalars).filter(is_finite(col("value")))
    return finite_points.groupBy("run_id", "epoch").agg(
        count(_when_series(TRAIN, tags.LOSS)).alias("loss_points"),
        avg(_when_series(TRAIN, tags.LOSS)).alias("mean_loss"),
        avg(_when_series(TRAIN, tags.THROUGHPUT)).alias("mean_throughput"),
        _last_value(VALIDATION, tags.TOP1_ACCURACY).alias("top1_accuracy"),
        _last_value(VALIDATION, tags.TOP5_ACCURACY).alias("top5_accuracy"),
    )


# Maps each training report column to its source phase, tag and data type.
_REPORT_SERIES = {
    "loss": (TRAIN, tags.LOSS, "double"),
    "batch_images": (TRAIN, tags.IMAGES, "long"),
    "batch_size": (TRAIN, tags.BATCH_SIZE, "long"),
    "launch": (TRAIN, tags.LAUNCH, "int"),
    "learning_rate": (TRAIN, tags.LEARNING_RATE, "double"),
    "weight_norm": (TRAIN, tags.WEIGHT_NORM, "double"),
    "change_norm": (TRAIN, tags.CHANGE_NORM, "double"),
    "velocity_norm": (TRAIN, tags.VELOCITY_NORM, "double"),
    "layers_changed": (TRAIN, tags.LAYERS_CHANGED, "int"),
    "valid_images": (VALIDATION, tags.IMAGES, "long"),
    "valid_loss": (VALIDATION, tags.LOSS, "double"),
    "top1_correct": (VALIDATION, tags.TOP1_CORRECT, "long"),
    "top5_correct": (VALIDATION, tags.TOP5_CORRECT, "long"),
    "top1_accuracy": (VALIDATION, tags.TOP1_ACCURACY, "double"),
    "top5_accuracy": (VALIDATION, tags.TOP5_ACCURACY, "double"),
}


def iteration_report(scalars: DataFrame) -> DataFrame:
    """Pivot this library's training metrics to one row per run and iteration, with one column per series."""
    columns = (
        expr(
            f"CAST(max(IF(phase = '{phase}' AND tag = '{tag}', value, NULL)) AS {data_type}) AS {name}"
        )
        for name, (phase, tag, data_type) in _REPORT_SERIES.items()
    )
    return latest_points(scalars).groupBy("run_id", "epoch", "iteration").agg(*columns)


def epoch_report(scalars: DataFrame) -> DataFrame:
    """Return the metrics at each epoch's last iteration, plus its total ``train_images`` and mean ``train_loss``."""
    batch_images = col("batch_images")
    metric_names = [
        name for name in _REPORT_SERIES if name not in ("loss", "batch_images")
    ]
    last_values = (
        expr(f"max_by({name}, iteration) AS {name}") for name in metric_names
    )
    return (
        iteration_report(scalars)
        .groupBy("run_id", "epoch")
        .agg(
            F.max("iteration").alias("iteration"),
            count("loss").alias("loss_points"),
            F.sum(batch_images).alias("train_images"),
            (F.sum(col("loss") * batch_images) / F.sum(batch_images)).alias(
                "train_loss"
            ),
            *last_values,
        )
    )


def smoothed_loss(scalars: DataFrame, weight: float = 0.6) -> DataFrame:
    """Return each finite training loss with its exponential moving average (``smoothed``) and ``best_so_far``.

    The recurrence is smoothed = weight * previous + (1 - weight) * loss. Dividing each loss by weight ** position
    turns it into a running sum. Each run is split into segments, and each segment is summed together with the
    preceding one. Older values have a weight below 1e-112, far below double precision, so they can be ignored.
    """
    if not 0 < weight < 1:
        raise ValueError(f"The smoothing weight must lie between 0 and 1, not {weight}")
    loss, position = col("loss"), col("position")
    points = select_finite_series(scalars, TRAIN, tags.LOSS).withColumnRenamed(
        "value", "loss"
    )
    numbered = ordered.with_running_aggregates(
        points,
        ["run_id"],
        iteration_block(),
        ["iteration"],
        position=ordered.count(),
        best_so_far=ordered.running_min(loss),
    )

    segment_length = math.ceil(-_LOG_SCALE_LIMIT / math.log(weight))
    segment_id = integer_divide(position, segment_length)
    segments = numbered.withColumn(
        "stretch", explode(array(segment_id, segment_id + 1))
    )
    offset = position - col("stretch") * segment_length
    scaled_loss = when(position == 1, loss).otherwise((1 - weight) * loss) / F.pow(
        weight, offset
    )
    window = (
        Window.partitionBy("run_id", "stretch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    smoothed = segments.withColumn(
        "smoothed", F.sum(scaled_loss).over(window) * F.pow(weight, offset)
    ).filter(offset >= 0)
    return smoothed.select("run_id", "iteration", "loss", "smoothed", "best_so_far")


def diverged_runs(scalars: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find runs whose training loss became NaN, infinite or over ``factor`` times its prior minimum, and when."""
    value = col("value").cast("double")
    points = select_series(scalars, TRAIN, tags.LOSS).filter(value.isNotNull())
    min_loss = ordered.running_min(when(is_finite(value), value))
    with_prior_min = ordered.with_running_aggregates(
        points,
        ["run_id"],
        iteration_block(),
        ["iteration"],
        include_current=False,
        best_before=min_loss,
    )
    is_diverged = ~is_finite(value) | coalesce(
        value > factor * col("best_before"), lit(False)
    )
    diverged_iteration = when(is_diverged, col("iteration"))
    runs = with_prior_min.groupBy("run_id").agg(
        F.min(diverged_iteration).alias("first_iteration"),
        min_by("epoch", diverged_iteration).alias("first_epoch"),
        min_by("best_before", diverged_iteration).alias("best_before"),
        count(diverged_iteration).alias("bad_points"),
        (F.max(diverged_iteration) < F.max("iteration")).alias("recovered"),
    )
    return runs.filter(col("bad_points") > 0)
