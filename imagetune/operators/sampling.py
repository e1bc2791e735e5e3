"""Seeded splits, samples, shuffles and mini-batches.

Every operator requires a unique ID column. Results depend only on the IDs and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    floor,
    lit,
    row_number,
    substring,
    transform,
    when,
)

from imagetune import session
from imagetune.functions.numbers import integer_divide
from imagetune.functions.randomness import DEFAULT_SEED, epoch_key, random_key, uniform
from imagetune.operators import ordered

# Default mini-batch, validation set and test set sizes, in images.
DEFAULT_BATCH_SIZE = 16
DEFAULT_VALID_SIZE = 5000
DEFAULT_TEST_SIZE = 6000

_BUCKETS_PER_PARTITION = 32
_MAX_BUCKETS = 1 << 18
_MIN_KEY_SENTINEL = " " * 32


def _bucket(df: DataFrame, key: Column) -> Column:
    """Map a random key to an order-preserving bucket. Buckets are equally likely, with many per shuffle partition."""
    num_buckets = min(
        _MAX_BUCKETS,
        _BUCKETS_PER_PARTITION * session.shuffle_partitions(df.sparkSession),
    )
    return floor(uniform(key) * num_buckets)


@dataclass(frozen=True)
class Percentage:
    """A split size given as a percentage of the row count, rounded down, with an optional upper limit."""

    percent: int
    at_most: float = math.inf

    def of(self, total: int) -> int:
        return min(self.at_most, total * self.percent // 100)


class RandomOrder:
    """Identifies the first N rows by random key without sorting or shuffling the full rows.

    One pass over the IDs counts the keys in a bounded number of buckets. A second pass ranks only the
    buckets that contain a cutoff. Rows can then be selected by comparing their key with the cutoff key.
    """

    def __init__(self, df: DataFrame, key: Column) -> None:
        self._key = key
        self._keys = df.select(self._key.alias("key")).withColumn(
            "bucket", _bucket(df, col("key"))
        )
        counts = self._keys.groupBy("bucket").count().toArrow().sort_by("bucket")
        self._buckets = counts["bucket"].to_pylist()
        self._starts = np.cumsum([0, *counts["count"].to_pylist()])
        self.total = int(self._starts[-1])

    def among_first(self, sizes: Sequence[int]) -> list[Column]:
        """For each size N, return a predicate that matches exactly the first N rows."""
        return [self._key <= cutoff for cutoff in self._last_keys(sizes)]

    def stretch(self, offsets: Sequence[int]) -> Column:
        """Return each row's range index, given ascending range start offsets, or -1 before the first range."""
        cutoffs = lit("".join(self._last_keys(offsets)).encode())
        key_width = len(_MIN_KEY_SENTINEL)
        steps = lit(
            [1 << power for power in reversed(range(len(offsets).bit_length()))]
        )

        def binary_search(key: Column) -> Column:
            def advance(acc: Column, step: Column) -> Column:
                exceeds_cutoff = (
                    substring(cutoffs, (acc + step - 1) * key_width + 1, lit(key_width))
                    < key
                )
                return when(
                    (acc + step <= len(offsets)) & exceeds_cutoff, acc + step
                ).otherwise(acc)

            return aggregate(steps, lit(0), advance) - 1

        return transform(array(self._key.cast("binary")), binary_search)[0]

    def _last_keys(self, sizes: Sequence[int]) -> list[str]:
        """For each size N, return the largest key among the first N rows."""
        if not all(0 <= size <= self.total for size in sizes):
            raise ValueError(f"Cannot draw {list(sizes)} rows from {self.total}")
        positions = {size: self._place_of(size) for size in sizes if size}
        buckets_sql = ", ".join(
            map(str, {-1, *(bucket for bucket, _ in positions.values())})
        )
        positions_sql = ", ".join(
            map(
                str,
                {
                    -1,
                    *(
                        rank * _MAX_BUCKETS + bucket
                        for bucket, rank in positions.values()
                    ),
                },
            )
        )
        rank = row_number().over(Window.partitionBy("bucket").orderBy("key"))
        ranked_df = self._keys.filter(f"bucket IN ({buckets_sql})").withColumn(
            "rank", rank
        )
        cutoff_rows = ranked_df.filter(
            f"rank * {_MAX_BUCKETS}L + bucket IN ({positions_sql})"
        ).collect()
        cutoffs = {(row.bucket, row.rank): row.key for row in cutoff_rows}
        return [
            cutoffs[positions[size]] if size else _MIN_KEY_SENTINEL for size in sizes
        ]

    def _place_of(self, rank: int) -> tuple[int, int]:
        index = int(np.searchsorted(self._starts, rank)) - 1
        return self._buckets[index], rank - int(self._starts[index])


def split_dataset(
    df: DataFrame,
    id_column: str,
    valid_size: int | Percentage = DEFAULT_VALID_SIZE,
    test_size: int | Percentage = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly set ``split`` to ``valid`` and ``test`` for exact row counts, and to ``train`` for the rest.

    The split is not stratified. Raises ``ValueError`` if there are too few rows for the two holdout sets.
    """
    order = RandomOrder(df, random_key(col(id_column), seed, "split"))
    n_valid, n_test = (
        size.of(order.total) if isinstance(size, Percentage) else size
        for size in (valid_size, test_size)
    )
    if min(n_valid, n_test) < 0 or n_valid + n_test > order.total:
        raise ValueError(
            f"Cannot take {n_valid} validation and {n_test} test rows from {order.total}"
        )
    is_validation, is_held_out = order.among_first([n_valid, n_valid + n_test])
    return df.withColumn(
        "split",
        when(is_validation, "valid").when(is_held_out, "test").otherwise("train"),
    )


def _sample_key(id_column: str, seed: int) -> Column:
    return random_key(col(id_column), seed, "sample")


def sample_rows(
    df: DataFrame,
    id_column: str,
    fraction: float | Column = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take a Bernoulli sample with probability ``fraction``. For a fixed seed, larger samples contain smaller ones."""
    if not isinstance(fraction, Column) and not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be from 0 to 1, not {fraction}")
    return df.filter(uniform(_sample_key(id_column, seed)) < fraction)


def at_most(
    df: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of up to ``size`` rows in random order. Only about ``2 * size`` rows are sorted."""
    candidates_df = sample_rows(
        df, id_column, min(1.0, (2 * size + 100) / max(df.count(), 1)), seed
    )
    return candidates_df.orderBy(_sample_key(id_column, seed)).limit(size)


def sample_groups(
    df: DataFrame,
    id_column: str,
    group_column: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform sample of up to ``size`` rows per group, with the group's row count in ``population``.

    Only rows with keys below a threshold are ranked. This prefilter keeps 2 * size + 100 rows on average, so
    the probability of keeping too few is below 1e-40.
    """
    counts_df = df.groupBy(col(group_column).alias("_group")).agg(
        count("*").alias("population")
    )
    populations_df, _ = session.broadcast_if_small(counts_df)
    joined_df = df.join(
        populations_df, col(group_column).eqNullSafe(col("_group"))
    ).drop("_group")
    candidates_df = sample_rows(
        joined_df, id_column, (2 * size + 100) / col("population"), seed
    )
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(_sample_key(id_column, seed))
    )
    return (
        candidates_df.withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .drop("_rank")
    )


def _assign_random_positions(
    df: DataFrame, id_column: str, seed: int, epoch: int | Column, groups: Sequence[str]
) -> DataFrame:
    keyed_df = df.withColumn("_key", epoch_key(col(id_column), seed, epoch))
    numbered_df = ordered.with_running_aggregates(
        keyed_df,
        groups,
        _bucket(df, col("_key")),
        ["_key", id_column],
        size_as="_size",
        position=ordered.count(),
    )
    return numbered_df.withColumn("position", col("position") - 1).drop("_key")


def shuffle_rows(
    df: DataFrame,
    id_column: str,
    seed: int = DEFAULT_SEED,
    epoch: int | Column = 1,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``position`` within each group, using a new random order for each epoch."""
    return _assign_random_positions(df, id_column, seed, epoch, groups).drop("_size")


def assign_batches(
    df: DataFrame,
    id_column: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
    epoch: int | Column = 1,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Assign rows to random batches, adding ``batch_id``, ``pos`` (index in batch) and ``batches`` (count per group).

    Only the last batch may have fewer than ``batch_size`` rows.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    position = col("position")
    batch_columns = {
        "batches": integer_divide(col("_size") + batch_size - 1, batch_size),
        "batch_id": integer_divide(position, batch_size),
        "pos": (position % batch_size).cast("int"),
    }
    return (
        _assign_random_positions(df, id_column, seed, epoch, groups)
        .withColumns(batch_columns)
        .drop("position", "_size")
    )
