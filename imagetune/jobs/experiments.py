"""Experiment jobs that compare hyperparameters, weight initializations and training set sizes.

Image DataFrames have ``id``, ``label`` and ``image`` columns. Runs that use the same batches are trained together,
so a sweep over six configurations needs no more reads or shuffles than a single run.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from imagetune import session
from imagetune.functions.randomness import random_key
from imagetune.model.network import Network
from imagetune.model.sgd import Optimiser, SgdConfig
from imagetune.model.weights import Model
from imagetune.operators import inference, metrics
from imagetune.operators.evaluation import evaluate_models
from imagetune.operators.sampling import RandomOrder
from imagetune.sources import snapshots, splits
from imagetune.sources.tables import SGD_COLUMNS
from imagetune.training.batches import Schedule
from imagetune.training.head import MAX_FEATURES, apply_head, fit_head
from imagetune.training.loop import train, train_runs
from imagetune.training.recording import OutputConfig
from imagetune.training.steps import Run


def _train_candidates(
    images_df: DataFrame,
    model: Model,
    sgd_configs: Sequence[SgdConfig],
    schedule: Schedule,
    outputs: OutputConfig,
) -> list[Run]:
    runs = [
        Run(f"trial-{trial}", model, Optimiser(sgd))
        for trial, sgd in enumerate(sgd_configs, 1)
    ]
    return train_runs(images_df, runs, schedule, outputs)


def _evaluate_runs(images_df: DataFrame, runs: Sequence[Run]) -> dict[str, Row]:
    return {
        row.model: row
        for row in evaluate_models(
            images_df, {run.name: run.model for run in runs}
        ).collect()
    }


def _get_mean_loss(result: Row) -> float | None:
    return math.nan if result.rejected else result.mean_loss


def _get_top1_accuracy(result: Row) -> float:
    """Return the top-1 accuracy, or 0 if the model diverged or no images were evaluated."""
    return 0.0 if result.rejected or not result.total else result.top1_accuracy


def _save_final_model(spark: SparkSession, run: Run, outputs: OutputConfig) -> None:
    snapshots.save_model(spark, run.model, outputs.final_model(run.name))


def sweep_by_loss(
    train_df: DataFrame,
    valid_df: DataFrame,
    model: Model,
    sgd_configs: Sequence[SgdConfig],
    schedule: Schedule,
    outputs: OutputConfig,
) -> DataFrame:
    """Train one model per SGD configuration and return the final training and validation losses.

    The model with the lowest validation loss is saved and flagged as ``best``. Ties go to the earlier configuration.
    """
    spark = train_df.sparkSession
    runs = _train_candidates(train_df, model, sgd_configs, schedule, outputs)
    train_losses, valid_losses = (
        {name: _get_mean_loss(row) for name, row in _evaluate_runs(df, runs).items()}
        for df in (train_df, valid_df)
    )
    finite_runs = [
        run
        for run in runs
        if valid_losses[run.name] is not None and math.isfinite(valid_losses[run.name])
    ]
    best_run = min(finite_runs, key=lambda run: valid_losses[run.name], default=runs[0])
    _save_final_model(spark, best_run, outputs)
    rows = [
        (
            run.name,
            *astuple(run.optimiser.sgd),
            train_losses[run.name],
            valid_losses[run.name],
            run is best_run,
        )
        for run in runs
    ]
    return session.create_local_df(
        spark,
        rows,
        f"run_id string, {SGD_COLUMNS}, train_loss double, valid_loss double, best boolean",
    )


def search_by_accuracy(
    train_df: DataFrame,
    valid_df: DataFrame,
    test_df: DataFrame,
    model: Model,
    sgd_configs: Sequence[SgdConfig],
    schedule: Schedule,
    outputs: OutputConfig,
) -> DataFrame:
    """Train one model per SGD configuration and select the best by validation top-1 accuracy.

    Only the ``chosen`` model is saved and evaluated on the test set. Ties go to the earlier configuration.
    """
    spark = train_df.sparkSession
    runs = _train_candidates(train_df, model, sgd_configs, schedule, outputs)
    valid_top1 = {
        name: _get_top1_accuracy(row)
        for name, row in _evaluate_runs(valid_df, runs).items()
    }
    best_run = max(runs, key=lambda run: valid_top1[run.name])
    _save_final_model(spark, best_run, outputs)
    test_top1 = {
        best_run.name: _evaluate_runs(test_df, [best_run])[best_run.name].top1_accuracy
    }
    train_count = train_df.count()
    rows = [
        (
            run.name,
            *astuple(run.optimiser.sgd),
            train_count,
            valid_top1[run.name],
            run is best_run,
            test_top1.get(run.name),
        )
        for run in runs
    ]
    schema = f"run_id string, {SGD_COLUMNS}, train_images long, valid_top1 double, chosen boolean, test_top1 double"
    return session.create_local_df(spark, rows, schema)


def compare_initializations(
    train_df: DataFrame,
    test_df: DataFrame,
    initial_models: Mapping[str, Model],
    sgd: SgdConfig,
    schedule: Schedule,
    outputs: OutputConfig,
) -> DataFrame:
    """Train the initial models on the same batches, save them, and return per-image test results for each ``model``."""
    runs = train_runs(
        train_df,
        [Run(name, model, Optimiser(sgd)) for name, model in initial_models.items()],
        schedule,
        outputs,
    )
    for run in runs:
        _save_final_model(train_df.sparkSession, run, outputs)
    return metrics.evaluate_scores(
        inference.apply_each(test_df, {run.name: run.model for run in runs})
    )


def learning_curve(
    train_df: DataFrame,
    test_df: DataFrame,
    model: Model,
    percents: Sequence[int],
    sgd: SgdConfig,
    schedule: Schedule,
    outputs: OutputConfig,
) -> DataFrame:
    """Train on nested random subsets of the training set, then save each model and evaluate it on the test set.

    The batch size is fixed across subsets, so smaller subsets have fewer batches.
    """
    spark = train_df.sparkSession
    order = RandomOrder(train_df, random_key(col("id"), schedule.seed, "share"))
    subset_sizes = [-(-order.total * percent // 100) for percent in percents]
    schedule = replace(schedule, batch_size=schedule.batch_size_for(order.total))
    runs = []
    for percent, in_subset in zip(percents, order.among_first(subset_sizes)):
        runs.append(
            train(
                train_df.filter(in_subset),
                Run(f"share-{percent}", model, Optimiser(sgd)),
                schedule,
                outputs,
            )
        )
        _save_final_model(spark, runs[-1], outputs)
    results = _evaluate_runs(test_df, runs)
    rows = [
        (
            percent,
            size,
            result.total + result.rejected,
            result.top1_accuracy,
            result.top5_accuracy,
        )
        for percent, size, result in zip(
            percents, subset_sizes, (results[run.name] for run in runs)
        )
    ]
    return session.create_local_df(
        spark,
        rows,
        "percent int, train_images long, test_images long, top1_accuracy double, top5_accuracy double",
    )


def train_head_on_features(
    images_df: DataFrame,
    network: Network,
    pretrained_df: DataFrame,
    output_path: str,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Train only a new classifier head on the ``train`` split and return predictions for the ``test`` split.

    The pretrained backbone runs once per image, and its features are written to ``<output_path>/features``.
    The backbone and head are saved as a single model in ``<output_path>/model``.
    """
    spark = images_df.sparkSession
    classifier = network.classifier
    backbone_network = network.up_to(
        network.layers[network.layers.index(classifier) - 1].name
    )
    backbone = Model.from_table(backbone_network, pretrained_df, "double")
    features_df = inference.apply_model(images_df, backbone, "features")
    splits.write_splits(
        features_df, f"{output_path}/features", row_bytes=8 * classifier.n_in
    )
    train_df, test_df = (
        splits.read_split(
            spark,
            f"{output_path}/features",
            features_df.drop("split").schema.toDDL(),
            name,
        )
        for name in ("train", "test")
    )

    head = fit_head(train_df, classifier, max_features=max_features)
    full_model = Model.from_table(
        network, backbone.weights.table(spark).unionByName(head.table(spark)), "double"
    )
    snapshots.save_model(spark, full_model, f"{output_path}/model")
    return inference.with_prediction(apply_head(test_df, classifier, head)).drop(
        "log_probs"
    )
