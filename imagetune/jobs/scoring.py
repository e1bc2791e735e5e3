"""Batch inference and evaluation jobs for image files. Each job decodes and scores in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from imagetune import session
from imagetune.functions.errors import raise_error
from imagetune.model.weights import Model
from imagetune.operators import inference, metrics
from imagetune.operators.files import inspect_files
from imagetune.sources import quarantine, snapshots, storage
from imagetune.sources.files import FileSource, read_files

log = logging.getLogger(__name__)


def evaluate_files(
    files_df: DataFrame,
    model: Model,
    batch_size: int | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """Return each file's validation ``verdict``, with evaluation results for the valid files.

    The query fails if the model has diverged and produces non-finite scores.
    """
    inspected_df = inspect_files(
        inference.repartition_by_cost(files_df, model.network),
        model.network.class_num,
        on_error,
    )
    evaluated_df = metrics.evaluate_scores(
        inference.apply_model(inspected_df, model, batch_size=batch_size),
        on_error="reject",
    )
    has_invalid_scores = (col("verdict") == quarantine.OK) & ~col("usable")
    error_expr = raise_error("The model's scores are not finite for", col("path"))
    return evaluated_df.withColumn(
        "usable", when(has_invalid_scores, error_expr).otherwise(col("usable"))
    )


def evaluate_folder(
    spark: SparkSession,
    source: FileSource,
    model_path: str,
    image_size: int | None = None,
    batch_size: int | None = None,
    output_path: str | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """Log and return a saved model's top-1 and top-5 accuracy on labelled files, one row per metric.

    ``image_size`` defaults to the model's input size; an incompatible size fails before any file is read.
    Per-file results are written to ``output_path``, along with any quarantined files.
    """
    model = snapshots.load_model(spark, model_path, image_size=image_size)
    evaluated_df = evaluate_files(
        read_files(spark, source).select("path", "content"), model, batch_size, on_error
    )
    saved_df = quarantine.write_with_status(
        evaluated_df, output_path or storage.new_scratch_path(spark, "evaluation")
    )
    accuracy_df = metrics.top_k_accuracy(quarantine.filter_accepted(saved_df))
    results = accuracy_df.collect()
    for result in results:
        log.info(
            "%s: %s (%d of %d)",
            result.metric,
            result.accuracy,
            result.correct,
            result.total,
        )
    return session.create_local_df(spark, results, accuracy_df.schema.toDDL())


def evaluate_by_group(
    spark: SparkSession, source: FileSource, model: Model, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate a model's evaluation metrics by ``group_cols``, counting invalid files as rejected."""
    return metrics.summarize_metrics(
        evaluate_files(read_files(spark, source), model, on_error="quarantine"),
        group_cols,
    )


def predict_folder(
    spark: SparkSession,
    source: FileSource,
    model: Model,
    model_name: str,
    output_path: str,
) -> DataFrame:
    """Classify every image, labelled or not, and return the saved predictions.

    Each model has its own table under ``output_path``, so a rerun overwrites only that model's rows.
    Files that are not valid images are quarantined alongside the predictions.
    """
    files_df = inference.repartition_by_cost(read_files(spark, source), model.network)
    inspected_df = inspect_files(files_df, class_num=None, on_error="quarantine")
    predictions_df = inference.classify(inspected_df, model).select(
        lit(model_name).alias("model"),
        "path",
        "label",
        "prediction",
        "confidence",
        "verdict",
        "content",
    )
    return quarantine.filter_accepted(
        quarantine.write_with_status(
            predictions_df, f"{output_path}/model-{quote(model_name, safe='')}"
        )
    )
