"""Named queries over the model outputs in ``image_scores``. Each ``*_SQL`` is the equivalent DuckDB query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imagetune.operators import metrics
from imagetune.sources.tables import read_table

_BY_RUN = ["run_id"]


def _read_evaluated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and evaluate the scores. Deduplicate last, when rows hold a few scalars instead of a logits array."""
    scores_df = read_table(spark, sf_dir, "image_scores")
    return metrics.evaluate_scores(
        scores_df, "logits", on_error="reject"
    ).dropDuplicates(["score_id"])


EVALUATED_SCORES_SQL = """
WITH checked AS (
    SELECT DISTINCT score_id, run_id, label, logits::DOUBLE[] AS z,
           (label BETWEEN 1 AND len(logits)
            AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits)) IS TRUE AS usable
    FROM image_scores
), classes AS (
    SELECT score_id, label, z[label] AS own, list_max(z) AS best,
           unnest(z) AS score, generate_subscripts(z, 1) AS class_no
    FROM checked WHERE usable
), measured AS (
    SELECT score_id, (min(class_no) FILTER (score = best))::INTEGER AS prediction,
           (1 + count(*) FILTER (score > own OR (score = own AND class_no < label)))::INTEGER AS label_rank,
           1 / sum(exp(score - best)) AS confidence, any_value(best - own) + ln(sum(exp(score - best))) AS loss
    FROM classes GROUP BY score_id
)
SELECT * EXCLUDE (z) FROM checked LEFT JOIN measured USING (score_id)
"""


def nll_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean negative log-likelihood of the true class for each run."""
    return metrics.nll_loss(_read_evaluated_scores(spark, sf_dir), _BY_RUN)


MEAN_LOSS_SQL = f"""
SELECT run_id, count(*) FILTER (usable) AS total, count(*) FILTER (NOT usable) AS rejected, avg(loss) AS mean_loss
FROM ({EVALUATED_SCORES_SQL}) GROUP BY run_id
"""


def _accuracy_sql(*ks: int) -> str:
    return f"""
    SELECT run_id, 'Top' || k || 'Accuracy' AS metric, count(*) FILTER (label_rank <= k) AS correct,
           count(*) FILTER (usable) AS total, correct / nullif(total, 0) AS accuracy
    FROM (SELECT *, unnest({list(ks)}) AS k FROM ({EVALUATED_SCORES_SQL})) GROUP BY run_id, k
    """


def top_k_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute top-1 and top-5 accuracy for each run."""
    return metrics.top_k_accuracy(_read_evaluated_scores(spark, sf_dir), _BY_RUN)


TOP_K_ACCURACY_SQL = _accuracy_sql(1, 5)


def top1_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of each run's images whose predicted class matches the label."""
    return metrics.top1_accuracy(_read_evaluated_scores(spark, sf_dir), _BY_RUN)


TOP1_ACCURACY_SQL = _accuracy_sql(1)


def top5_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of each run's images whose label is among the five highest-scoring classes."""
    return metrics.top5_accuracy(_read_evaluated_scores(spark, sf_dir), _BY_RUN)


TOP5_ACCURACY_SQL = _accuracy_sql(5)


def per_class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    return metrics.per_class_metrics(_read_evaluated_scores(spark, sf_dir), _BY_RUN)


PER_CLASS_METRICS_SQL = f"""
SELECT run_id, class_no, count(*) FILTER (label = class_no) AS support,
       count(*) FILTER (prediction = class_no) AS predicted,
       count(*) FILTER (label = prediction) AS correct, correct / nullif(predicted, 0) AS "precision",
       correct / nullif(support, 0) AS recall, 2 * correct / (support + predicted) AS f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_no FROM ({EVALUATED_SCORES_SQL}) WHERE usable)
GROUP BY run_id, class_no
"""


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each run."""
    return metrics.confusion_counts(_read_evaluated_scores(spark, sf_dir), _BY_RUN)


CONFUSION_COUNTS_SQL = f"""
SELECT *, images / sum(images) OVER (PARTITION BY run_id, label) AS share,
       CASE WHEN label <> prediction THEN
           row_number() OVER (PARTITION BY run_id, label = prediction ORDER BY images DESC, label, prediction)
       END::INTEGER AS error_rank
FROM (SELECT run_id, label, prediction, count(*) AS images FROM ({EVALUATED_SCORES_SQL}) WHERE usable GROUP BY ALL)
"""


def hardest_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten images with the highest loss in each run."""
    return metrics.hardest_images(
        _read_evaluated_scores(spark, sf_dir), "score_id", _BY_RUN
    )


HARDEST_IMAGES_SQL = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY loss DESC, score_id))::INTEGER AS place,
       score_id, label, loss, prediction, label_rank
FROM (SELECT * REPLACE (round(loss, 6) AS loss) FROM ({EVALUATED_SCORES_SQL}) WHERE usable)
QUALIFY place <= 10
"""


def confidence_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare mean confidence with accuracy across ten confidence bins for each run."""
    return metrics.confidence_calibration(
        _read_evaluated_scores(spark, sf_dir), _BY_RUN
    )


CALIBRATION_SQL = f"""
SELECT run_id, least(9, floor(10 * confidence + 1e-9))::INTEGER AS bin, count(*) AS images,
       count(*) FILTER (prediction = label) AS correct, correct / images AS accuracy, avg(confidence) AS mean_confidence
FROM ({EVALUATED_SCORES_SQL}) WHERE usable GROUP BY run_id, bin
"""
