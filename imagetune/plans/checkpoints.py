"""Named queries over training run checkpoints. Each ``*_SQL`` constant is the DuckDB equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from imagetune.functions.numbers import array_sum, finite_values
from imagetune.operators import checkpoints, weights
from imagetune.operators.checkpoints import MODEL, VELOCITY
from imagetune.plans.history import TOP1_POINTS_SQL
from imagetune.sources.checkpoint_archive import CHECKPOINT_KEY, CheckpointArchive
from imagetune.sources.storage import new_scratch_path
from imagetune.sources.tables import read_table

_CHUNKS_SQL = "SELECT DISTINCT * FROM checkpoint_chunks"
INVENTORY_SQL = f"""
SELECT checkpoint_id, run_id, iteration, epochs_done, n_values, saved_at,
       count(*) FILTER (kind = 'model') AS model_values, count(*) FILTER (kind = 'velocity') AS velocity_values,
       count(*) FILTER (kind = 'model' AND isfinite(v) IS NOT TRUE) AS model_bad,
       count(*) FILTER (kind = 'velocity' AND isfinite(v) IS NOT TRUE) AS velocity_bad,
       coalesce(sum(abs(v::DOUBLE)) FILTER (kind = 'model' AND isfinite(v)), 0) AS model_abs_sum
FROM (SELECT DISTINCT * FROM run_checkpoints)
FULL JOIN (SELECT checkpoint_id, kind, unnest(vals) AS v FROM ({_CHUNKS_SQL})) USING (checkpoint_id)
GROUP BY ALL
"""
_COMPLETE_CHECKPOINTS_SQL = (
    f"SELECT * FROM ({INVENTORY_SQL}) WHERE model_values = n_values"
)
_NEWEST_FIRST_SQL = "iteration DESC, saved_at DESC, checkpoint_id DESC"


def _read_checkpoint_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "run_checkpoints"), read_table(
        spark, sf_dir, "checkpoint_chunks"
    )


def _read_distinct_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checkpoints.deduplicate_chunks(
        read_table(spark, sf_dir, "checkpoint_chunks")
    )


def save_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive complete checkpoints keyed by run and iteration, and summarise the data stored under each key."""
    archive = CheckpointArchive(spark, new_scratch_path(spark, "archive"))
    archive.save(*_read_checkpoint_tables(spark, sf_dir))
    value_count = F.sum(size("vals"))
    abs_sum = F.sum(array_sum(finite_values(col("vals")), F.abs))
    model_df = (
        archive.chunks(MODEL)
        .groupBy(CHECKPOINT_KEY)
        .agg(value_count.alias("model_values"), abs_sum.alias("model_abs_sum"))
    )
    velocity_df = (
        archive.chunks(VELOCITY)
        .groupBy(CHECKPOINT_KEY)
        .agg(value_count.alias("velocity_values"))
    )
    summary_df = (
        archive.records()
        .join(model_df, CHECKPOINT_KEY, "left")
        .join(velocity_df, CHECKPOINT_KEY, "left")
        .fillna(0)
    )
    return summary_df.select(
        *CHECKPOINT_KEY,
        "checkpoint_id",
        "epochs_done",
        "model_values",
        "velocity_values",
        "model_abs_sum",
    )


ARCHIVED_CHECKPOINTS_SQL = f"""
SELECT run_id, iteration, checkpoint_id, epochs_done, model_values,
       CASE WHEN velocity_values = n_values THEN n_values ELSE 0 END AS velocity_values, model_abs_sum
FROM ({_COMPLETE_CHECKPOINTS_SQL}) QUALIFY row_number() OVER (PARTITION BY run_id, iteration ORDER BY {_NEWEST_FIRST_SQL}) = 1
"""


def load_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each run's latest complete checkpoint, reassembling its parameters from chunks."""
    return checkpoints.load_latest(*_read_checkpoint_tables(spark, sf_dir))


LATEST_PARAMETERS_SQL = f"""
WITH latest AS (
    SELECT * FROM ({_COMPLETE_CHECKPOINTS_SQL}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {_NEWEST_FIRST_SQL}) = 1
)
SELECT run_id, layer, param, checkpoint_id, iteration, first(shape ORDER BY chunk) FILTER (kind = 'model') AS shape,
       flatten(list(vals ORDER BY chunk) FILTER (kind = 'model')) AS vals,
       flatten(list(vals ORDER BY chunk) FILTER (kind = 'velocity' AND velocity_values = n_values)) AS velocity
FROM latest JOIN ({_CHUNKS_SQL}) USING (checkpoint_id)
GROUP BY run_id, layer, param, checkpoint_id, iteration HAVING bool_or(kind = 'model')
"""


def audit_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each checkpoint is resumable and, if not, why."""
    return checkpoints.audit_checkpoints(*_read_checkpoint_tables(spark, sf_dir))


CHECKPOINT_AUDIT_SQL = f"""
SELECT checkpoint_id, run_id, model_values, velocity_values, model_bad + velocity_bad AS bad_values,
       CASE WHEN n_values IS NULL THEN 'unfinished'
            WHEN model_values <> n_values OR velocity_values NOT IN (0, n_values) THEN 'torn'
            WHEN bad_values > 0 THEN 'diverged'
            WHEN velocity_values = 0 THEN 'model_only'
            ELSE 'resumable' END AS status
FROM ({INVENTORY_SQL})
"""


def parameter_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of each model parameter in each checkpoint."""
    chunks_df = read_table(spark, sf_dir, "checkpoint_chunks").filter(
        col("kind") == MODEL
    )
    return weights.parameter_histograms(chunks_df, by=["checkpoint_id"])


PARAMETER_HISTOGRAMS_SQL = f"""
WITH ranged AS (
    SELECT *, min(v) OVER own AS lo, max(v) OVER own AS hi
    FROM (SELECT checkpoint_id, layer, param, unnest(vals)::DOUBLE AS v FROM ({_CHUNKS_SQL}) WHERE kind = 'model')
    WHERE isfinite(v) WINDOW own AS (PARTITION BY checkpoint_id, layer, param)
)
SELECT checkpoint_id, layer, param,
       CASE WHEN hi = lo THEN 0 ELSE least(9, floor((10 * (v - lo)) / (hi - lo))) END::INTEGER AS bucket,
       count(*) AS n_values, lo, hi
FROM ranged GROUP BY ALL
"""


def approx_parameter_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate weight and velocity quantiles per parameter across all checkpoints."""
    return weights.parameter_quantiles(
        _read_distinct_chunks(spark, sf_dir), by=["kind"], percents=[5, 50, 95]
    )


def weight_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the L2 distance per layer between consecutive checkpoints of a run."""
    return checkpoints.weight_drift(*_read_checkpoint_tables(spark, sf_dir))


WEIGHT_DRIFT_SQL = f"""
WITH steps AS (
    SELECT checkpoint_id, run_id,
           lag(checkpoint_id) OVER (PARTITION BY run_id ORDER BY iteration, saved_at, checkpoint_id) AS previous_id
    FROM ({_COMPLETE_CHECKPOINTS_SQL})
), cells AS (
    SELECT checkpoint_id AS id, layer, param, chunk, generate_subscripts(vals, 1) AS i, unnest(vals)::DOUBLE AS v
    FROM ({_CHUNKS_SQL}) WHERE kind = 'model'
)
SELECT checkpoint_id, a.layer, run_id, previous_id, count(*) AS pairs, sqrt(sum((a.v - b.v) ** 2)) AS distance,
       distance / nullif(sqrt(sum(b.v ** 2)), 0) AS relative_distance
FROM steps JOIN cells a ON a.id = checkpoint_id
JOIN cells b ON b.id = previous_id AND a.layer = b.layer AND a.param = b.param AND a.chunk = b.chunk AND a.i = b.i
WHERE isfinite(a.v) AND isfinite(b.v) GROUP BY checkpoint_id, a.layer, run_id, previous_id
"""


def best_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each run's best checkpoint by the latest validation accuracy as of its iteration."""
    return checkpoints.best_checkpoint(
        *_read_checkpoint_tables(spark, sf_dir),
        read_table(spark, sf_dir, "run_scalars"),
    )


BEST_CHECKPOINTS_SQL = f"""
SELECT c.run_id, checkpoint_id, c.iteration, p.iteration AS validated_iteration, value AS top1_accuracy
FROM ({_COMPLETE_CHECKPOINTS_SQL}) c ASOF JOIN ({TOP1_POINTS_SQL}) p ON c.run_id = p.run_id AND c.iteration >= p.iteration
QUALIFY row_number() OVER (
    PARTITION BY c.run_id ORDER BY value DESC, c.iteration, saved_at DESC, checkpoint_id DESC
) = 1
"""


def restart_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List unfinished runs and the checkpoint each should restart from."""
    runs_df, scalars_df = (
        read_table(spark, sf_dir, name) for name in ("training_runs", "run_scalars")
    )
    return checkpoints.restart_plan(
        runs_df, scalars_df, *_read_checkpoint_tables(spark, sf_dir)
    )


RESTART_PLAN_SQL = f"""
WITH stopped AS (
    SELECT run_id, max(iteration) FILTER (phase = 'train') AS last_iteration
    FROM training_runs JOIN run_scalars USING (run_id) GROUP BY run_id
    HAVING last_iteration IS NOT NULL AND NOT bool_or(phase = 'validation' AND epoch >= coalesce(max_epoch, 10))
), starts AS (
    SELECT *, velocity_values = n_values AND velocity_bad = 0 AS resumable FROM ({_COMPLETE_CHECKPOINTS_SQL}) WHERE model_bad = 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY resumable DESC, {_NEWEST_FIRST_SQL}) = 1
)
SELECT run_id, last_iteration,
       CASE WHEN resumable THEN 'resume' WHEN NOT resumable THEN 'model_only' ELSE 'start_over' END AS action,
       checkpoint_id, coalesce(iteration, 0) AS from_iteration,
       greatest(0, last_iteration - from_iteration) AS lost_iterations
FROM stopped LEFT JOIN starts USING (run_id)
"""
