"""Reports that join run options (one row per ``run_id``) to the runs' metric logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
)

from imagetune.model.network import DEFAULT_CLASS_NUM, DEFAULT_NETWORK
from imagetune.model.sgd import (
    DEFAULT_MAX_EPOCH,
    RATE_STEP_EPOCHS,
    RATE_STEP_FACTOR,
    SgdConfig,
)
from imagetune.operators import history, ordered
from imagetune.operators.sampling import DEFAULT_BATCH_SIZE
from imagetune.sources.metric_log import LOSS, TOP1_ACCURACY, TRAIN, VALIDATION

OPTION_DEFAULTS = {
    "model_name": DEFAULT_NETWORK,
    "class_num": DEFAULT_CLASS_NUM,
    "batch_size": DEFAULT_BATCH_SIZE,
    "max_epoch": DEFAULT_MAX_EPOCH,
    **asdict(SgdConfig()),
}
COMPARED_OPTIONS = ("learning_rate", "momentum", "weight_decay", "nesterov")

# Sketch sizes for a rank error of 0.1% in quantiles and a standard error of 0.8% in distinct counts.
_QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 14


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill null (unspecified) run options with their defaults."""
    option_columns = [name for name in OPTION_DEFAULTS if name in runs.columns]
    return runs.withColumns(
        {name: coalesce(name, lit(OPTION_DEFAULTS[name])) for name in option_columns}
    )


def _with_options(
    points: DataFrame, scalars: DataFrame, runs: DataFrame, options: Sequence[str]
) -> DataFrame:
    """Join points to their run's options, salting the join key by iteration block to avoid skew from long runs."""
    block = history.iteration_block().alias("_block")
    block_options = (
        scalars.select("run_id", block)
        .distinct()
        .join(with_defaults(runs).select("run_id", *options), "run_id")
    )
    return (
        points.select("*", block)
        .join(block_options, ["run_id", "_block"])
        .drop("_block")
    )


def learning_rate_schedule(scalars: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's learning ``rate`` at every iteration with a logged training loss."""
    points = _with_options(
        history.select_series(scalars, TRAIN, LOSS),
        scalars,
        runs,
        ["learning_rate", "learning_rate_decay"],
    )
    step_decay_rate = col("learning_rate") * F.pow(
        RATE_STEP_FACTOR, floor((col("epoch") - 1) / RATE_STEP_EPOCHS)
    )
    rate = try_divide(
        step_decay_rate, 1 + (col("iteration") - 1) * col("learning_rate_decay")
    )
    return points.select("run_id", "iteration", "epoch", rate.alias("rate"))


def validation_results(scalars: DataFrame) -> DataFrame:
    """Return each run's best top-1 accuracy, the epoch that first reached it, and its last top-1 accuracy."""
    return (
        history.select_finite_series(scalars, VALIDATION, TOP1_ACCURACY)
        .groupBy("run_id")
        .agg(
            F.max("value").alias("best_top1"),
            max_by("epoch", struct("value", -col("iteration"))).alias("best_epoch"),
            max_by("value", "iteration").alias("last_top1"),
        )
    )


def rank_runs(scalars: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank validated runs (``place``) per model and class count, and flag those that ended below their best top-1."""
    group_columns = ["model_name", "class_num"]
    results = (
        with_defaults(runs)
        .select("run_id", *group_columns)
        .join(validation_results(scalars), "run_id")
    )
    results = results.withColumn("past_peak", col("last_top1") < col("best_top1"))
    return ordered.with_running_aggregates_by_range(
        results,
        group_columns,
        [desc("best_top1"), "best_epoch", "run_id"],
        place=ordered.count(),
    )


def compare_option_settings(
    scalars: DataFrame, runs: DataFrame, options: Sequence[str] = COMPARED_OPTIONS
) -> DataFrame:
    """Aggregate final top-1 accuracy for each combination of options, weighting all runs equally."""
    results = with_defaults(runs).join(validation_results(scalars), "run_id", "left")
    return results.groupBy(*options).agg(
        count("*").alias("runs"),
        count("last_top1").alias("validated_runs"),
        avg("last_top1").alias("mean_top1"),
        F.max("last_top1").alias("max_top1"),
    )


def loss_bands(
    scalars: DataFrame, runs: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate training loss quantiles per model, class count and epoch, using mergeable sketches."""
    group_columns = ["model_name", "class_num"]
    points = _with_options(
        history.select_finite_series(scalars, TRAIN, LOSS), scalars, runs, group_columns
    )
    bands = points.groupBy(*group_columns, "epoch").agg(
        count("*").alias("points"),
        hll_sketch_estimate(hll_sketch_agg("run_id", _DISTINCT_SKETCH_BITS)).alias(
            "runs"
        ),
        percentile_approx(
            "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    percentile_columns = {
        f"p{pct:02d}": col("quantiles")[index] for index, pct in enumerate(percentiles)
    }
    return bands.withColumns(percentile_columns).drop("quantiles")
