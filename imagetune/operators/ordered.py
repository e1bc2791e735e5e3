"""Row numbers and running aggregates over groups of any size.

A standard window sends each group to a single task. This module splits each group into ordered blocks,
windows over each block independently, then merges in the aggregates of the preceding blocks. The only
step that spans an entire group processes just one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from imagetune.sources import storage


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with a function to ``merge`` two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def count() -> RunningAggregate:
    return total(lit(1))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    *,
    include_current: bool = True,
    size_as: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate within a group, plus the group size if ``size_as`` is set.

    ``block`` must be non-decreasing in ``order_by`` order, and each block must be small enough for one task to sort.
    """
    group_key = struct(lit(0).alias("_all"), *groups)
    with_block = df.withColumn(
        "_block", struct(group_key.alias("group"), block.alias("number"))
    )

    block_aggs = (
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    )
    summaries = with_block.groupBy("_block").agg(
        F.count("*").alias("_rows"), *block_aggs
    )
    group_window = Window.partitionBy("_block.group")
    prefix_window = group_window.orderBy("_block.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggs = {
        f"_before_{name}": agg.aggregate(col(name)).over(prefix_window)
        for name, agg in aggregates.items()
    }
    sizes = {size_as: F.sum("_rows").over(group_window)} if size_as else {}
    block_prefixes = summaries.withColumns(prefix_aggs | sizes).drop(
        "_rows", *aggregates
    )

    frame_end = Window.currentRow if include_current else -1
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    partial = with_block.withColumns(
        {
            name: agg.aggregate(agg.value).over(block_window)
            for name, agg in aggregates.items()
        }
    )
    merged = {
        name: agg.merge(col(f"_before_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return (
        partial.join(block_prefixes, "_block")
        .withColumns(merged)
        .drop("_block", *prefix_aggs)
    )


def with_running_aggregates_by_range(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    include_current: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Apply :func:`with_running_aggregates` using range partitions as blocks, for orderings with no natural blocks.

    Range boundaries are sampled, so the data is checkpointed to keep them stable for downstream steps.
    """
    partitioned = df.repartitionByRange(*groups, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    checkpointed = storage.truncate_lineage(partitioned)
    return with_running_aggregates(
        checkpointed,
        groups,
        col("_range"),
        order_by,
        include_current=include_current,
        **aggregates,
    ).drop("_range")
