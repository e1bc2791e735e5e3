"""Named queries over ``run_scalars`` and ``training_runs``. Each ``*_SQL`` constant is the DuckDB equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from imagetune.functions.numbers import is_finite
from imagetune.operators import history, runs
from imagetune.sources.metric_log import LOSS, TRAIN, MetricLog
from imagetune.sources.storage import new_scratch_path
from imagetune.sources.tables import read_table

LATEST_POINTS_SQL = """
SELECT * FROM run_scalars
QUALIFY row_number() OVER (
    PARTITION BY run_id, phase, tag, iteration ORDER BY written_at DESC, value DESC NULLS LAST, epoch DESC
) = 1
"""
_LOSS_POINTS_SQL = (
    f"SELECT * FROM ({LATEST_POINTS_SQL}) WHERE phase = 'train' AND tag = 'Loss'"
)
TOP1_POINTS_SQL = f"""
SELECT run_id, iteration, epoch, value::DOUBLE AS value FROM ({LATEST_POINTS_SQL})
WHERE phase = 'validation' AND tag = 'Top1Accuracy' AND isfinite(value)
"""


def _scalars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "run_scalars")


def _read_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "training_runs")


def write_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append metrics to a new log in two batches (first two epochs, then the rest) and summarise each stored series."""
    metric_log = MetricLog(spark, new_scratch_path(spark, "log"))
    scalars_df = _scalars(spark, sf_dir)
    metric_log.write_metrics(scalars_df.filter(col("epoch") <= 2))
    metric_log.write_metrics(scalars_df.filter(col("epoch") > 2))
    return (
        metric_log.scalars()
        .groupBy(col("run_id").cast("long").alias("run_id"), "phase", "tag")
        .agg(
            count("*").alias("entries"),
            count_distinct("iteration").alias("points"),
            count_if(is_finite(col("value"))).alias("finite_entries"),
            F.max("iteration").alias("last_iteration"),
            F.max("written_at").alias("last_written_at"),
        )
    )


STORED_SERIES_SQL = """
SELECT run_id, phase, tag, count(*) AS entries, count(DISTINCT iteration) AS points,
       count(*) FILTER (isfinite(value)) AS finite_entries, max(iteration) AS last_iteration,
       max(written_at) AS last_written_at
FROM (SELECT DISTINCT * FROM run_scalars) GROUP BY run_id, phase, tag
"""


def read_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's training loss in iteration order, keeping the latest entry per iteration after a resume."""
    return history.read_metric(_scalars(spark, sf_dir), TRAIN, LOSS)


LOSS_SERIES_SQL = f"""
SELECT run_id, iteration, row_number() OVER (PARTITION BY run_id ORDER BY iteration) AS position,
       epoch, value, written_at
FROM ({_LOSS_POINTS_SQL})
"""


def epoch_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate training loss, throughput and validation accuracy by run and epoch."""
    return history.epoch_curves(_scalars(spark, sf_dir))


EPOCH_CURVES_SQL = f"""
SELECT run_id, epoch, count(*) FILTER (phase = 'train' AND tag = 'Loss') AS loss_points,
       avg(value) FILTER (phase = 'train' AND tag = 'Loss') AS mean_loss,
       avg(value) FILTER (phase = 'train' AND tag = 'Throughput') AS mean_throughput,
       arg_max(value::DOUBLE, iteration) FILTER (phase = 'validation' AND tag = 'Top1Accuracy') AS top1_accuracy,
       arg_max(value::DOUBLE, iteration) FILTER (phase = 'validation' AND tag = 'Top5Accuracy') AS top5_accuracy
FROM ({LATEST_POINTS_SQL}) WHERE isfinite(value) GROUP BY run_id, epoch
"""


def smoothed_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an exponential moving average of each run's training loss for plotting."""
    return history.smoothed_loss(_scalars(spark, sf_dir))


SMOOTHED_LOSS_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT run_id, iteration, value::DOUBLE AS loss, row_number() OVER (PARTITION BY run_id ORDER BY iteration) AS n
    FROM ({_LOSS_POINTS_SQL}) WHERE isfinite(value)
), curve AS (
    SELECT *, loss AS smoothed, loss AS best_so_far FROM points WHERE n = 1
    UNION ALL
    SELECT points.*, 0.6 * smoothed + 0.4 * points.loss, least(best_so_far, points.loss)
    FROM curve JOIN points ON points.run_id = curve.run_id AND points.n = curve.n + 1
)
SELECT * EXCLUDE (n) FROM curve
"""


def diverged_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs whose training loss diverged, and the iteration where divergence began."""
    return history.diverged_runs(_scalars(spark, sf_dir))


DIVERGED_RUNS_SQL = f"""
WITH compared AS (
    SELECT *, min(value::DOUBLE) FILTER (isfinite(value)) OVER (
                  PARTITION BY run_id ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best,
           NOT isfinite(value) OR coalesce(value::DOUBLE > 10 * best, false) AS bad
    FROM ({_LOSS_POINTS_SQL}) WHERE value IS NOT NULL
)
SELECT run_id, min(iteration) FILTER (bad) AS first_iteration,
       first(epoch ORDER BY iteration) FILTER (bad) AS first_epoch,
       first(best ORDER BY iteration) FILTER (bad) AS best_before, count(*) FILTER (bad) AS bad_points,
       NOT last(bad ORDER BY iteration) AS recovered
FROM compared GROUP BY run_id HAVING bad_points > 0
"""


def learning_rate_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's learning rate at every logged iteration."""
    return runs.learning_rate_schedule(
        _scalars(spark, sf_dir), _read_runs(spark, sf_dir)
    )


LEARNING_RATES_SQL = f"""
SELECT run_id, iteration, epoch,
       coalesce(learning_rate, 0.1) * pow(0.1, floor((epoch - 1) / 20))
           / nullif(1 + (iteration - 1) * coalesce(learning_rate_decay, 0), 0) AS rate
FROM ({_LOSS_POINTS_SQL}) JOIN training_runs USING (run_id)
"""


def rank_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank comparable runs by best validation accuracy, and flag those that ended below their peak."""
    return runs.rank_runs(_scalars(spark, sf_dir), _read_runs(spark, sf_dir))


RUN_RANKING_SQL = f"""
WITH results AS (
    SELECT run_id, coalesce(model_name, 'vgg16') AS model_name, coalesce(class_num, 257) AS class_num,
           max(value) AS best_top1, first(epoch ORDER BY value DESC, iteration) AS best_epoch,
           arg_max(value, iteration) AS last_top1
    FROM ({TOP1_POINTS_SQL}) JOIN training_runs USING (run_id) GROUP BY ALL
)
SELECT *, last_top1 < best_top1 AS past_peak,
       row_number() OVER (PARTITION BY model_name, class_num ORDER BY best_top1 DESC, best_epoch, run_id) AS place
FROM results
"""


def compare_option_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare optimiser hyperparameters across all runs by final validation accuracy."""
    return runs.compare_option_settings(
        _scalars(spark, sf_dir), _read_runs(spark, sf_dir)
    )


OPTION_RESULTS_SQL = f"""
SELECT coalesce(learning_rate, 0.1) AS learning_rate, coalesce(momentum, 0.9) AS momentum,
       coalesce(weight_decay, 0) AS weight_decay, coalesce(nesterov, false) AS nesterov,
       count(*) AS runs, count(result) AS validated_runs, avg(result) AS mean_top1, max(result) AS max_top1
FROM training_runs
LEFT JOIN (SELECT run_id, arg_max(value, iteration) AS result FROM ({TOP1_POINTS_SQL}) GROUP BY run_id) USING (run_id)
GROUP BY ALL
"""


def approx_loss_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the typical training loss range per model and epoch, as a baseline for new runs."""
    return runs.loss_bands(_scalars(spark, sf_dir), _read_runs(spark, sf_dir))
