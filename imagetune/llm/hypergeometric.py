"""Seeded sampling without replacement, as SQL expressions. The same seed gives the same sample on any executor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
)


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` draws. The arguments should be cheap to evaluate.

    Uses the Gumbel-max trick: add Gumbel noise to each count's log-probability and take the argmax. By Hoeffding's
    bound, counts more than ``max_deviation`` from the mean have a total probability under 1e-17, which is negligible
    at double precision.
    """
    mean = n_draws * (n_good / greatest(n_good + n_bad, lit(1)))
    max_deviation = sqrt(20.0 * least(n_good, n_bad, n_draws, n_good + n_bad - n_draws))
    low = greatest(lit(0), n_draws - n_bad, floor(mean - max_deviation))
    high = least(n_good, n_draws, ceil(mean + max_deviation))

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / float(1 << 52)
        candidate = struct(
            (acc["weight"] - log(-log(uniform))).alias("noisy"), count.alias("count")
        )
        pmf_ratio = (
            (n_good - count)
            / (count + 1)
            * ((n_draws - count) / (n_bad - n_draws + count + 1))
        )
        return struct(
            (acc["weight"] + log(pmf_ratio)).alias("weight"),
            greatest(acc["best"], candidate).alias("best"),
        )

    initial = struct(
        lit(0.0).alias("weight"),
        lit(None).cast("struct<noisy: double, count: long>").alias("best"),
    )
    return aggregate(sequence(low, high), initial, update_argmax)["best"]["count"]


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of items per category in ``n_draws`` draws, given the array ``counts`` of category sizes.

    The category range is repeatedly bisected, and each range's draws are split between its halves.
    """

    def make_range(start: Column, size: Column, drawn: Column) -> Column:
        return struct(
            start.cast("int").alias("first"),
            size.cast("int").alias("size"),
            drawn.alias("drawn"),
        )

    def sum_counts(start: Column, size: Column) -> Column:
        return aggregate(
            F.slice(counts, start + 1, size),
            lit(0).cast("long"),
            lambda total, count: total + count,
        )

    def split_range(parent: Column) -> Column:
        start = parent["first"]
        size = parent["size"]
        drawn = parent["drawn"]
        half = shiftright(parent["size"], 1)
        urns = array(
            struct(
                sum_counts(start, half).alias("good"),
                sum_counts(start + half, size - half).alias("bad"),
            )
        )
        range_seed = xxhash64(seed, start, size)
        right_range = (start + half, size - half)
        left_draws = transform(
            urns, lambda urn: hypergeometric(urn["good"], urn["bad"], drawn, range_seed)
        )
        halves = transform(
            left_draws,
            lambda count: array(
                make_range(start, half, count), make_range(*right_range, drawn - count)
            ),
        )
        return F.filter(halves[0], lambda child: child["size"] > 0)

    levels = sequence(lit(0), ceil(log2(greatest(F.size(counts), lit(1)))))
    initial = array(make_range(lit(0), F.size(counts), n_draws.cast("long")))
    return aggregate(
        levels, initial, lambda ranges, _: flatten(transform(ranges, split_range))
    )["drawn"]
