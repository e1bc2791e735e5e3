"""Incremental sessionization of each run's streaming metric log.

Spark's session windows need a watermark and put all of a run's rows into one task, so sessions are merged
here from *partial sessions*. A partial session is a time span of one run with the set of iterations seen in it,
one per range of 32,768 iterations. The merge is idempotent, so duplicate rows and replayed micro-batches need
no special handling, and earlier micro-batches are never reread.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    flatten,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from imagetune import session
from imagetune.functions.numbers import integer_divide
from imagetune.streaming import running
from imagetune.streaming.keyed_table import DELETED, KeyedTable

DEFAULT_GAP = timedelta(minutes=30)

# A micro-batch with more runs than this skips the broadcast run filter and is merged with all stored sessions.
_MAX_BROADCAST_RUNS = 2_000_000

_ITERATIONS_PER_RANGE = 1 << 15
_PARTIAL_SESSION_KEY = ["run_id", "started_at", "iteration_range"]
_PARTIAL_SESSION_SCHEMA = (
    "run_id long, started_at timestamp, iteration_range long, ended_at timestamp, first_iteration long, "
    "last_iteration long, seen array<short>"
)


def _get_partial_sessions_table(target: str) -> KeyedTable:
    return KeyedTable(
        f"{target}/sessions", _PARTIAL_SESSION_SCHEMA, _PARTIAL_SESSION_KEY
    )


def _build_bounds_aggregates() -> list[Column]:
    return [
        F.max("ended_at").alias("ended_at"),
        F.min("first_iteration").alias("first_iteration"),
        F.max("last_iteration").alias("last_iteration"),
    ]


def _build_partial_sessions(scalars: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate by tumbling windows of length ``gap``, since a run's rows in one window always share a session."""
    time_window = window(
        "written_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        scalars.groupBy(
            "run_id",
            time_window,
            integer_divide(col("iteration"), _ITERATIONS_PER_RANGE).alias(
                "iteration_range"
            ),
        )
        .agg(
            F.min("written_at").alias("started_at"),
            F.max("written_at").alias("ended_at"),
            F.min("iteration").alias("first_iteration"),
            F.max("iteration").alias("last_iteration"),
            collect_set((col("iteration") % _ITERATIONS_PER_RANGE).cast("short")).alias(
                "seen"
            ),
        )
        .drop("window")
    )


def _merge_partial_sessions(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions into one row per session and iteration range.

    The window only processes a run's distinct spans: at most two per ``gap`` interval and iteration range.
    """
    spans_df = partials_df.groupBy("run_id", "started_at").agg(
        F.max("ended_at").alias("ended_at")
    )
    run_window = Window.partitionBy("run_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(previous_end)
    flagged_df = spans_df.withColumn(
        "opens",
        when(
            idle_micros.isNull() | (idle_micros > gap // timedelta(microseconds=1)),
            col("started_at"),
        ),
    )
    session_starts_df = flagged_df.select(
        "run_id", "started_at", F.max("opens").over(run_window).alias("session_start")
    )
    return (
        partials_df.join(session_starts_df, ["run_id", "started_at"])
        .groupBy("run_id", col("session_start").alias("started_at"), "iteration_range")
        .agg(
            *_build_bounds_aggregates(),
            sort_array(array_distinct(flatten(collect_set("seen")))).alias("seen"),
        )
    )


def _compute_changes(stored_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return new and updated partial sessions, plus a tombstone for each stored one that no longer exists."""
    payload = struct(
        *(name for name in merged_df.columns if name not in _PARTIAL_SESSION_KEY)
    )
    joined_df = merged_df.join(
        stored_df.select(*_PARTIAL_SESSION_KEY, payload.alias("before")),
        _PARTIAL_SESSION_KEY,
        "full",
    )
    changed_df = joined_df.filter(~payload.eqNullSafe(col("before"))).drop("before")
    return changed_df.withColumn(DELETED, col("seen").isNull())


def upsert_sessions(
    scalars: DataFrame, target: str, gap: timedelta = DEFAULT_GAP
) -> None:
    """Merge log rows into their runs' stored sessions, and delete sessions that were merged into others."""
    table = _get_partial_sessions_table(target)
    with session.cached(_build_partial_sessions(scalars, gap)) as incoming_df:
        run_ids_df = incoming_df.select("run_id").distinct()
        run_filter_df = (
            broadcast(run_ids_df) if run_ids_df.count() <= _MAX_BROADCAST_RUNS else None
        )
        with session.cached(
            table.read(scalars.sparkSession, matching=run_filter_df)
        ) as stored_df:
            table.upsert(
                _compute_changes(
                    stored_df,
                    _merge_partial_sessions(incoming_df.unionByName(stored_df), gap),
                )
            )


def training_sessions(
    scalars: DataFrame,
    target: str,
    gap: timedelta = DEFAULT_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize the stream by run. Inactivity longer than ``gap`` starts a new session; a late row may merge two."""
    return running.start_foreach_batch(
        scalars, lambda batch_df: upsert_sessions(batch_df, target, gap), target, every
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per session, with its time span, iteration range and distinct iteration count."""
    partials_df = _get_partial_sessions_table(target).read(spark)
    return partials_df.groupBy("run_id", "started_at").agg(
        *_build_bounds_aggregates(), F.sum(size("seen")).alias("iterations")
    )
