"""Checkpoint reports across training runs.

``records`` holds the commit record written at the end of each save, and ``chunks`` holds the saved values.
Both may contain duplicate rows. A checkpoint's model or velocity is *complete* if a record exists and the
chunks of that kind contain exactly ``n_values`` values. Checkpoint selection uses only per-chunk counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_size,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    max_by,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from imagetune import session
from imagetune.functions.numbers import finite_values, is_finite, sum_of_squares
from imagetune.operators import history, ordered
from imagetune.operators.runs import with_defaults
from imagetune.sources.metric_log import TOP1_ACCURACY, TRAIN, VALIDATION
from imagetune.sources.tables import split_by_bloom_filter

MODEL, VELOCITY = "model", "velocity"
CHUNK_KEY = ["checkpoint_id", "kind", "layer", "param", "chunk"]
AGE_ORDER = ["iteration", "saved_at", "checkpoint_id"]
VALUE_COUNTS = ["model_values", "model_bad", "velocity_values", "velocity_bad"]


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by ``CHUNK_KEY``.

    Call this before joining: duplicates compress so well that adaptive query execution would not detect the skew.
    """
    return chunks.dropDuplicates(CHUNK_KEY)


def chunk_sizes(chunks: DataFrame) -> DataFrame:
    """Return each chunk's key, value count (``values``) and non-finite value count (``bad``)."""
    size = F.size("vals")
    return chunks.select(
        *CHUNK_KEY,
        size.alias("values"),
        (size - F.size(finite_values(col("vals")))).alias("bad"),
    )


def value_counts() -> list[Column]:
    """Return the aggregate expressions that compute ``VALUE_COUNTS`` from deduplicated ``chunk_sizes`` rows."""
    return [
        F.sum(when(col("kind") == kind, col(count_column)).otherwise(0)).alias(
            f"{kind}_{count_column}"
        )
        for kind in (MODEL, VELOCITY)
        for count_column in ("values", "bad")
    ]


def _join_value_counts(records: DataFrame, chunks: DataFrame, how: str) -> DataFrame:
    counts_df = (
        chunk_sizes(chunks)
        .dropDuplicates(CHUNK_KEY)
        .groupBy("checkpoint_id")
        .agg(*value_counts())
    )
    return (
        records.dropDuplicates(["checkpoint_id"])
        .join(counts_df, "checkpoint_id", how)
        .fillna(0, VALUE_COUNTS)
    )


def complete_checkpoints(records: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the records of checkpoints with a complete model, adding value counts and ``has_velocity``."""
    complete_df = _join_value_counts(records, chunks, "left").filter(
        col("model_values") == col("n_values")
    )
    return complete_df.withColumn(
        "has_velocity", col("velocity_values") == col("n_values")
    )


def audit_checkpoints(records: DataFrame, chunks: DataFrame) -> DataFrame:
    """Report each checkpoint's ``status``: unfinished, torn, diverged, model_only or resumable."""
    expected_count = col("n_values")
    velocity_count = col("velocity_values")
    non_finite_count = col("model_bad") + col("velocity_bad")
    status = (
        when(expected_count.isNull(), "unfinished")
        .when(
            (col("model_values") != expected_count)
            | ((velocity_count != 0) & (velocity_count != expected_count)),
            "torn",
        )
        .when(non_finite_count > 0, "diverged")
        .when(velocity_count == 0, "model_only")
        .otherwise("resumable")
    )
    return _join_value_counts(records, chunks, "full").select(
        "checkpoint_id",
        "run_id",
        "model_values",
        "velocity_values",
        non_finite_count.alias("bad_values"),
        status.alias("status"),
    )


def load_latest(
    records: DataFrame, chunks: DataFrame, kinds: Sequence[str] = (MODEL, VELOCITY)
) -> DataFrame:
    """Load each run's latest checkpoint with a complete model, concatenating chunks into one row per parameter.

    ``kinds`` selects the ``vals`` column, ``velocity`` or both; an incomplete velocity is null. Row size is
    bounded by the network's largest parameter. Other checkpoints are filtered out during the scan, using a
    broadcast join on the selected checkpoints, or a Bloom filter if there are too many to broadcast.
    """
    latest_checkpoint = F.max(struct(*AGE_ORDER, "has_velocity")).alias("newest")
    latest_df = (
        complete_checkpoints(records, chunks)
        .groupBy("run_id")
        .agg(latest_checkpoint)
        .select("run_id", "newest.*")
    )
    (latest_df, is_broadcast), chunks = session.broadcast_if_small(
        latest_df
    ), chunks.filter(col("kind").isin(*kinds))
    if is_broadcast:
        latest_chunks_df = deduplicate_chunks(chunks.join(latest_df, "checkpoint_id"))
    else:
        candidates_df, _ = split_by_bloom_filter(chunks, latest_df, "checkpoint_id")
        latest_chunks_df = deduplicate_chunks(candidates_df).join(
            latest_df, "checkpoint_id"
        )
    valid_chunks_df = latest_chunks_df.filter(
        (col("kind") == MODEL) | col("has_velocity")
    )

    def concat_chunks(kind: str) -> Column:
        sorted_chunks = sort_array(
            collect_list(when(col("kind") == kind, struct("chunk", "vals")))
        )
        return when(F.size(sorted_chunks) > 0, flatten(sorted_chunks["vals"])).alias(
            "vals" if kind == MODEL else kind
        )

    primary_kind = MODEL if MODEL in kinds else VELOCITY
    shape = min_by("shape", when(col("kind") == primary_kind, col("chunk"))).alias(
        "shape"
    )
    checkpoint_columns = (
        F.max(name).alias(name) for name in ("checkpoint_id", "iteration")
    )
    parameters_df = valid_chunks_df.groupBy("run_id", "layer", "param").agg(
        *checkpoint_columns, shape, *map(concat_chunks, kinds)
    )
    return parameters_df.filter(col("shape").isNotNull())


def weight_drift(records: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the per-layer L2 distance between consecutive complete checkpoints of each run.

    Only values that are finite in both checkpoints are compared.
    """
    complete_df = complete_checkpoints(records, chunks).select("run_id", *AGE_ORDER)
    previous_checkpoint = ordered.running_max(struct(*AGE_ORDER))
    lagged_df = ordered.with_running_aggregates_by_range(
        complete_df,
        ["run_id"],
        AGE_ORDER,
        include_current=False,
        previous=previous_checkpoint,
    )
    checkpoint_pairs_df = lagged_df.select(
        "checkpoint_id", "run_id", col("previous.checkpoint_id").alias("previous_id")
    ).dropna()

    sources_df = checkpoint_pairs_df.withColumn(
        "source_id", explode(array("checkpoint_id", "previous_id"))
    )
    model_chunks_df = deduplicate_chunks(chunks).filter(col("kind") == MODEL)
    values_df = model_chunks_df.withColumnRenamed("checkpoint_id", "source_id").join(
        sources_df, "source_id"
    )
    chunk_pairs_df = values_df.groupBy(
        *checkpoint_pairs_df.columns, "layer", "param", "chunk"
    ).agg(
        any_value(
            when(col("source_id") == col("checkpoint_id"), col("vals")), True
        ).alias("now"),
        any_value(
            when(col("source_id") == col("previous_id"), col("vals")), True
        ).alias("before"),
    )

    finite_pairs = F.filter(
        arrays_zip("now", "before"),
        lambda pair: is_finite(pair["now"]) & is_finite(pair["before"]),
    )
    deltas = transform(
        "finite", lambda pair: pair["now"].cast("double") - pair["before"]
    )
    deltas_df = chunk_pairs_df.withColumn("finite", finite_pairs).withColumns(
        {"moves": deltas, "bases": col("finite.before")}
    )
    distance = sqrt(F.sum(sum_of_squares(col("moves"))))
    drift_df = deltas_df.groupBy("checkpoint_id", "layer", "run_id", "previous_id").agg(
        F.sum(array_size("moves")).alias("pairs"),
        distance.alias("distance"),
        try_divide(distance, sqrt(F.sum(sum_of_squares(col("bases"))))).alias(
            "relative_distance"
        ),
    )
    return drift_df.filter(col("pairs") > 0)


def best_checkpoint(
    records: DataFrame, chunks: DataFrame, scalars: DataFrame
) -> DataFrame:
    """Return each run's complete checkpoint with the highest top-1 validation accuracy.

    Each checkpoint is matched to the latest validation at or before its iteration. This as-of join unions
    both sides into one timeline to avoid joining every checkpoint to every validation point.
    """
    accuracy_df = history.select_finite_series(scalars, VALIDATION, TOP1_ACCURACY)
    validations_df = accuracy_df.select(
        "run_id", "iteration", struct("iteration", "value").alias("point")
    )
    checkpoints_df = complete_checkpoints(records, chunks).select(
        "run_id", "iteration", struct(*AGE_ORDER).alias("save")
    )
    events_df = validations_df.unionByName(checkpoints_df, allowMissingColumns=True)
    timeline_df = events_df.groupBy("run_id", "iteration").agg(
        F.max("point").alias("point"), F.max("save").alias("save")
    )
    as_of_df = ordered.with_running_aggregates(
        timeline_df,
        ["run_id"],
        history.iteration_block(),
        ["iteration"],
        last=ordered.running_max(col("point")),
    )

    candidate = struct(
        "save.checkpoint_id",
        "iteration",
        col("last.iteration").alias("validated_iteration"),
        col("last.value").alias("top1_accuracy"),
    )
    best = max_by(candidate, struct("last.value", -col("iteration"))).alias("best")
    return (
        as_of_df.dropna(subset=["save", "last"])
        .groupBy("run_id")
        .agg(best)
        .select("run_id", "best.*")
    )


def restart_plan(
    runs: DataFrame, scalars: DataFrame, records: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return the restart action and lost iterations for runs that trained but never validated their final epoch.

    The ``action`` is ``resume`` from the latest checkpoint whose model and velocity are complete and finite.
    It falls back to ``model_only`` from the latest complete, finite model, and then to ``start_over``.
    """
    progress_df = scalars.groupBy("run_id").agg(
        F.max(when(col("phase") == TRAIN, col("iteration"))).alias("last_iteration"),
        F.max(when(col("phase") == VALIDATION, col("epoch"))).alias("validated_epoch"),
    )
    is_unfinished = col("validated_epoch").isNull() | (
        col("validated_epoch") < col("max_epoch")
    )
    unfinished_runs_df = (
        with_defaults(runs)
        .join(progress_df, "run_id")
        .filter(col("last_iteration").isNotNull() & is_unfinished)
    )

    is_resumable = (col("has_velocity") & (col("velocity_bad") == 0)).alias("resumable")
    valid_df = complete_checkpoints(records, chunks).filter(col("model_bad") == 0)
    restart_points_df = valid_df.groupBy("run_id").agg(
        F.max(struct(is_resumable, *AGE_ORDER)).alias("start")
    )

    can_resume = col("start.resumable")
    action = (
        when(can_resume, "resume")
        .when(~can_resume, "model_only")
        .otherwise("start_over")
    )
    from_iteration = zeroifnull(col("start.iteration"))
    return unfinished_runs_df.join(restart_points_df, "run_id", "left").select(
        "run_id",
        "last_iteration",
        action.alias("action"),
        "start.checkpoint_id",
        from_iteration.alias("from_iteration"),
        greatest(lit(0), col("last_iteration") - from_iteration).alias(
            "lost_iterations"
        ),
    )
