"""Loss, accuracy and error analysis from class scores.

:func:`evaluate_scores` reduces each row's scores to scalar metrics. All other functions take its output, so score
arrays are never shuffled. ``by`` lists the grouping columns, such as run or model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from imagetune.functions import scores
from imagetune.functions.errors import raise_error, should_fail

_BIN_EDGE_TOLERANCE = 1e-9
_LOSS_DECIMALS = 6


def evaluate_scores(
    scored: DataFrame, scores_column: str = "log_probs", on_error: str = "fail"
) -> DataFrame:
    """Replace the scores with ``usable``, ``prediction``, ``confidence``, ``label_rank`` and ``loss``.

    A row with an invalid ``label`` or score fails the job. With ``on_error="reject"``, the row is kept
    with ``usable`` set to false and nulls in the other four columns.
    """
    is_valid = scores.is_valid_prediction(scores_column, "label")
    if should_fail(on_error, "reject"):
        error_expr = raise_error(
            "Cannot judge label", col("label"), "by the scores", col(scores_column)
        )
        is_valid = when(is_valid, True).otherwise(error_expr)
    metrics = {
        "prediction": scores.prediction(scores_column),
        "confidence": scores.confidence(scores_column),
        "label_rank": scores.label_rank(scores_column, "label"),
        "loss": scores.loss(scores_column, "label"),
    }
    masked_metrics = {
        name: when(col("usable"), metric) for name, metric in metrics.items()
    }
    return (
        scored.withColumn("usable", is_valid)
        .withColumns(masked_metrics)
        .drop(scores_column)
    )


def summarize_metrics(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute valid (``total``) and ``rejected`` row counts, top-1/top-5 counts and accuracies, and ``mean_loss``."""
    aggregates = (
        "count_if(usable) AS total",
        "count_if(NOT usable) AS rejected",
        "count_if(label_rank = 1) AS top1_correct",
        "count_if(label_rank <= 5) AS top5_correct",
        "avg(int(label_rank = 1)) AS top1_accuracy",
        "avg(int(label_rank <= 5)) AS top5_accuracy",
        "avg(loss) AS mean_loss",
    )
    return evaluated.groupBy(*by).agg(*map(expr, aggregates))


def nll_loss(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean negative log-likelihood of the true class."""
    return summarize_metrics(evaluated, by).select(
        *by, "total", "rejected", "mean_loss"
    )


def top_k_accuracy(
    evaluated: DataFrame, by: Sequence[str] = (), ks: Sequence[int] = (1, 5)
) -> DataFrame:
    """Compute the fraction of valid rows whose label is in the top k, one row per ``metric`` (``Top<k>Accuracy``)."""
    results = array(
        [
            expr(
                f"struct('Top{k}Accuracy' AS metric, count_if(label_rank <= {k}) AS correct)"
            )
            for k in ks
        ]
    )
    counts = evaluated.groupBy(*by).agg(
        results.alias("results"), count_if("usable").alias("total")
    )
    return counts.select(*by, inline("results"), "total").withColumn(
        "accuracy", try_divide("correct", "total")
    )


def top1_accuracy(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of valid rows whose top class matches the label."""
    return top_k_accuracy(evaluated, by, [1])


def top5_accuracy(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of valid rows whose label is in the top five classes."""
    return top_k_accuracy(evaluated, by, [5])


def _pair_counts(evaluated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count valid rows per (label, prediction). Each group yields at most classes ** 2 rows for any input size."""
    counts = evaluated.groupBy(*by, "label", "prediction").agg(
        count_if("usable").alias("images")
    )
    return counts.filter(col("images") > 0)


def per_class_metrics(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for every class that appears as a label or a prediction."""
    exploded = _pair_counts(evaluated, by).select(
        "*", posexplode(array("label", "prediction")).alias("role", "class_no")
    )
    is_label = col("role") == 0
    is_correct = col("label") == col("prediction")
    conditions = {
        "support": is_label,
        "predicted": ~is_label,
        "correct": is_label & is_correct,
    }
    sums = (
        F.sum(when(condition, col("images")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    ratios = {
        "precision": try_divide("correct", "predicted"),
        "recall": try_divide("correct", "support"),
        "f1": 2 * col("correct") / (col("support") + col("predicted")),
    }
    return exploded.groupBy(*by, "class_no").agg(*sums).withColumns(ratios)


def confusion_counts(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return confusion matrix counts with each cell's ``share`` of its label and, if misclassified, ``error_rank``."""
    is_error = col("label") != col("prediction")
    rank_window = Window.partitionBy(*by).orderBy(
        is_error.desc(), desc("images"), "label", "prediction"
    )
    ranked = _pair_counts(evaluated, by).withColumn(
        "error_rank", when(is_error, row_number().over(rank_window))
    )
    share = col("images") / F.sum("images").over(Window.partitionBy(*by, "label"))
    return ranked.select(
        *by, "label", "prediction", "images", share.alias("share"), "error_rank"
    )


def hardest_images(
    evaluated: DataFrame, id_column: str, by: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-loss rows per group. Each task keeps only its local top ``k`` before the shuffle.

    Losses are rounded to six decimal places so that ties are broken by ID rather than floating-point noise.
    """
    rounded = evaluated.withColumn("loss", F.round("loss", _LOSS_DECIMALS))
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(desc_nulls_last("loss"), id_column)
    )
    top_k = rounded.withColumn("place", rank).filter(
        (col("place") <= k) & col("loss").isNotNull()
    )
    return top_k.select(
        *by, "place", id_column, "label", "loss", "prediction", "label_rank"
    )


def confidence_calibration(
    evaluated: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute accuracy and mean confidence for equal-width confidence bins."""
    bin_index = least(
        lit(bins - 1), floor(bins * col("confidence") + _BIN_EDGE_TOLERANCE)
    ).cast("int")
    correct_count = count_if(col("prediction") == col("label"))
    return (
        evaluated.filter("usable")
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            count("*").alias("images"),
            correct_count.alias("correct"),
            (correct_count / count("*")).alias("accuracy"),
            avg("confidence").alias("mean_confidence"),
        )
    )
