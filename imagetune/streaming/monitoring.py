"""Streaming jobs that keep tables up to date while runs write scores, logs and checkpoints.

Each job starts a query and has a ``*_table`` function for reading its result. Only the keys
updated by a micro-batch are written.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, nanvl, when, window
from pyspark.sql.streaming import StreamingQuery

from imagetune.functions.numbers import is_finite
from imagetune.operators import checkpoints, history, metrics
from imagetune.sources.metric_log import LOSS, TRAIN
from imagetune.sources.tables import SCHEMAS
from imagetune.streaming import running
from imagetune.streaming.keyed_table import DELETED, KeyedTable


def accuracy_table(target: str) -> KeyedTable:
    return KeyedTable(
        f"{target}/totals",
        "run_id long, total long, top1_correct long, top5_correct long, mean_loss double",
        ["run_id"],
    )


def running_accuracy(
    scores: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each run's loss and accuracy metrics over its valid scores, deduplicated by ``score_id``."""
    valid_df = metrics.evaluate_scores(scores, "logits", on_error="reject").filter(
        "usable"
    )
    deduplicated_df = running.deduplicate_stream(
        valid_df.select("score_id", "run_id", "usable", "label_rank", "loss"),
        ["score_id"],
    )
    totals_df = metrics.summarize_metrics(deduplicated_df, ["run_id"]).select(
        "run_id", "total", "top1_correct", "top5_correct", "mean_loss"
    )
    return running.start_foreach_batch(
        totals_df, accuracy_table(target).upsert, target, every
    )


def points_table(target: str) -> KeyedTable:
    return KeyedTable(
        f"{target}/points",
        SCHEMAS["run_scalars"],
        history.POINT_KEY,
        history.PRECEDENCE,
    )


def upsert_metrics(
    scalars: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest row for each logged point.

    The table's precedence columns prevent a late-arriving older row from replacing a newer one.
    """
    table = points_table(target)
    return running.start_foreach_batch(
        scalars,
        lambda batch_df: table.upsert(history.latest_points(batch_df)),
        target,
        every,
    )


def hourly_loss_table(target: str) -> KeyedTable:
    schema = "run_id long, hour_start timestamp, entries long, bad_entries long, mean_loss double, last_iteration long"
    return KeyedTable(f"{target}/hours", schema, ["run_id", "hour_start"])


def hourly_loss(
    scalars: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate each run's training loss per UTC hour. Only rows equal in every column count as duplicates."""
    value = col("value")
    # State keys are compared as bytes, so normalise signed zeros and NaNs to one representation each.
    normalised_value = nanvl(value + 0.0, lit(math.nan)).alias("value")
    loss_df = scalars.filter(history.is_series(TRAIN, LOSS)).select(
        "run_id", "iteration", "epoch", normalised_value, "written_at"
    )
    hourly_df = (
        running.deduplicate_stream(loss_df, loss_df.columns)
        .groupBy("run_id", window("written_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("entries"),
            count_if(~is_finite(value)).alias("bad_entries"),
            avg(when(is_finite(value), value)).alias("mean_loss"),
            F.max("iteration").alias("last_iteration"),
        )
    )
    return running.start_foreach_batch(
        hourly_df, hourly_loss_table(target).upsert, target, every
    )


def get_ready_checkpoints_table(target: str) -> KeyedTable:
    schema = "checkpoint_id long, run_id long, iteration long, has_optimiser boolean, all_finite boolean"
    return KeyedTable(f"{target}/ready", schema, ["checkpoint_id"])


def ready_checkpoints(
    records: DataFrame, chunks: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Track the checkpoints whose metadata record and model chunks have all arrived, regardless of order or delay.

    Both streams feed one aggregate per checkpoint, so the state holds counts and chunk keys but no values.
    A checkpoint is removed from the table if more model values arrive than its record declares.
    """
    events_df = checkpoints.chunk_sizes(chunks).unionByName(
        records.select("checkpoint_id", "run_id", "iteration", "n_values"),
        allowMissingColumns=True,
    )
    metadata_aggs = (
        F.max(name).alias(name) for name in ("run_id", "iteration", "n_values")
    )
    counts_df = (
        running.deduplicate_stream(events_df, checkpoints.CHUNK_KEY)
        .groupBy("checkpoint_id")
        .agg(*metadata_aggs, *checkpoints.value_counts())
    )
    changes_df = counts_df.filter(col("model_values") >= col("n_values")).select(
        "checkpoint_id",
        "run_id",
        "iteration",
        (col("velocity_values") == col("n_values")).alias("has_optimiser"),
        (col("model_bad") == 0).alias("all_finite"),
        (col("model_values") > col("n_values")).alias(DELETED),
    )
    return running.start_foreach_batch(
        changes_df, get_ready_checkpoints_table(target).upsert, target, every
    )
