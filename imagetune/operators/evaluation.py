"""Model evaluation on DataFrames with ``image`` and ``label`` columns. Multiple models are scored in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    row_number,
)

from imagetune import session
from imagetune.functions import scores
from imagetune.functions.randomness import DEFAULT_SEED
from imagetune.model.weights import Model
from imagetune.operators import inference, metrics, sampling


def evaluate_images(
    images: DataFrame, model: Model, batch_size: int | None = None
) -> DataFrame:
    """Replace ``image`` with the model's prediction and confidence, and the true label's rank and loss."""
    repartitioned_df = inference.repartition_by_cost(images, model.network)
    return metrics.evaluate_scores(
        inference.apply_model(repartitioned_df, model, batch_size=batch_size)
    )


def evaluate(
    images: DataFrame,
    model: Model,
    by: Sequence[str] = (),
    batch_size: int | None = None,
) -> DataFrame:
    """Compute top-1 and top-5 accuracy, with one row per metric."""
    return metrics.top_k_accuracy(evaluate_images(images, model, batch_size), by)


def evaluate_models(images: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Return summary metrics for each ``model``, even if the input is empty.

    Images scored by a diverged model count as rejected.
    """
    costliest_network = max(
        (model.network for model in models.values()),
        key=lambda network: network.multiply_adds,
    )
    repartitioned_df = inference.repartition_by_cost(
        images.select("image", "label"), costliest_network
    )
    evaluated_df = metrics.evaluate_scores(
        inference.apply_each(repartitioned_df, models), on_error="reject"
    )
    model_names_df = session.create_local_df(
        images.sparkSession, [(name,) for name in models], "model string"
    )
    metrics_df = model_names_df.join(
        metrics.summarize_metrics(evaluated_df, ["model"]), "model", "left"
    )
    return metrics_df.fillna(0, ["total", "rejected", "top1_correct", "top5_correct"])


def select_best(images: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Return summary metrics for each model, with ``best`` flagging the top model per network.

    Models are ranked by correct top-1 predictions, with ties broken by top-5 and then by order in ``models``.
    """
    rows = [
        (name, model.network.name, order)
        for order, (name, model) in enumerate(models.items())
    ]
    candidates_df = session.create_local_df(
        images.sparkSession, rows, "model string, network string, order int"
    )
    rank_window = Window.partitionBy("network").orderBy(
        desc("top1_correct"), desc("top5_correct"), "order"
    )
    metrics_df = candidates_df.join(evaluate_models(images, models), "model")
    return metrics_df.withColumn("best", row_number().over(rank_window) == 1).drop(
        "order"
    )


def compare_models(images: DataFrame, old_model: Model, new_model: Model) -> DataFrame:
    """Compare two models per label, reporting improved and regressed prediction counts and both mean losses."""
    label = col("label")
    outputs_df = images.select(
        "label",
        inference.model_outputs(images.sparkSession, [old_model, new_model]).alias(
            "outputs"
        ),
    )
    predictions_df = outputs_df.selectExpr(
        "label", "outputs[0] AS old", "outputs[1] AS new"
    ).select(
        "label",
        *(scores.prediction(version).alias(version) for version in ("old", "new")),
        *(
            (-element_at(version, label)).alias(f"{version}_loss")
            for version in ("old", "new")
        ),
    )
    old_correct = col("old") == label
    new_correct = col("new") == label
    return predictions_df.groupBy("label").agg(
        count("*").alias("images"),
        count_if(old_correct & new_correct).alias("both_right"),
        count_if(~old_correct & new_correct).alias("gained"),
        count_if(old_correct & ~new_correct).alias("lost"),
        count_if(~old_correct & ~new_correct).alias("both_wrong"),
        count_if(col("old") != col("new")).alias("changed"),
        avg("old_loss").alias("old_loss"),
        avg("new_loss").alias("new_loss"),
    )


def estimate_accuracy(
    images: DataFrame,
    model: Model,
    id_column: str,
    group_column: str,
    sample_size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each group's top-1 and top-5 accuracy from a uniform sample. The input may contain duplicate IDs.

    Sampling uses only the IDs, and only the sampled images are scored.
    """
    ids_df = images.select(id_column, group_column).distinct()
    sampled_ids_df, _ = session.broadcast_if_small(
        sampling.sample_groups(ids_df, id_column, group_column, sample_size, seed).drop(
            group_column
        )
    )
    sample_df = images.join(sampled_ids_df, id_column).dropDuplicates([id_column])
    evaluated_df = evaluate_images(
        sample_df.repartition(session.cores(images.sparkSession)), model
    )
    return metrics.summarize_metrics(evaluated_df, [group_column, "population"]).select(
        group_column,
        "population",
        col("total").alias("sample_size"),
        col("top1_accuracy").alias("top1_estimate"),
        col("top5_accuracy").alias("top5_estimate"),
    )
