"""Tests for seeded sampling and the block-wise window aggregates it relies on."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from imagetune import session
from imagetune.operators import ordered, sampling
from tests.comparing import assert_rows


def test_splits_are_exact_uniform_and_independent_of_partitioning(spark):
    first, second = (
        sampling.split_dataset(spark.range(200_000, numPartitions=partitions), "id")
        .toArrow()
        .sort_by("id")
        for partitions in (1, 7)
    )
    assert first.equals(second)
    splits = first["split"].to_pylist()
    assert Counter(splits) == {"valid": 5000, "test": 6000, "train": 189_000}
    assert all(
        abs(splits[start : start + 20_000].count("valid") - 500) < 100
        for start in range(0, 200_000, 20_000)
    )


@pytest.mark.parametrize(
    ("total", "valid", "test"),
    [(0, 0, 0), (5, 0, 0), (5, 5, 0), (5, 0, 5), (5, 2, 3), (1, 1, 0)],
)
def test_split_dataset_handles_boundary_sizes(spark, total, valid, test):
    splits = [
        row.split
        for row in sampling.split_dataset(
            spark.range(total), "id", valid, test
        ).collect()
    ]
    assert (splits.count("valid"), splits.count("test"), len(splits)) == (
        valid,
        test,
        total,
    )


def test_rejects_invalid_split_sizes_and_sample_fraction(spark):
    with pytest.raises(ValueError, match="from 10"):
        sampling.split_dataset(spark.range(10), "id", 5, 6)
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample_rows(spark.range(10), "id", 1.5)


def test_samples_are_nested_and_depend_on_seed(spark):
    def sample_ids(fraction, seed=123):
        return {
            row.id
            for row in sampling.sample_rows(
                spark.range(4000), "id", fraction, seed
            ).collect()
        }

    assert sample_ids(0) == set() and len(sample_ids(1)) == 4000
    assert sample_ids(0.1) < sample_ids(0.5) and abs(len(sample_ids(0.5)) - 2000) < 150
    assert sample_ids(0.1) != sample_ids(0.1, seed=4)


def test_stratified_samples_have_exact_size(spark):
    df = spark.range(5003).withColumn("kind", when(col("id") >= 3, "large"))
    sample_counts_df = (
        sampling.sample_groups(df, "id", "kind", 50)
        .groupBy("kind", "population")
        .count()
    )
    assert_rows(sample_counts_df, [("large", 5000, 50), (None, 3, 3)])


def test_batches_cover_every_row_once_and_reshuffle_each_epoch(spark):
    def get_positions(epoch):
        table = (
            sampling.assign_batches(spark.range(20_812), "id", 16, epoch=epoch)
            .toArrow()
            .sort_by("id")
        )
        assert set(table["batches"].to_pylist()) == {1301}
        return 16 * table["batch_id"].to_numpy() + table["pos"].to_numpy()

    first, second = get_positions(1), get_positions(2)
    assert sorted(first) == sorted(second) == list(range(20_812))
    correlations = np.corrcoef([first, second, np.arange(20_812)]) - np.eye(3)
    assert np.abs(correlations).max() < 5 / np.sqrt(20_812)


@pytest.mark.parametrize("include_current", [True, False])
def test_block_wise_running_aggregates_match_window_functions(spark, include_current):
    df = spark.range(600).select(
        "id",
        when(col("id") % 3 > 0, col("id") % 4).alias("group"),
        when(col("id") % 5 > 0, F.hash("id") % 100).alias("value"),
    )
    value = col("value")
    options = {"include_current": include_current}
    aggregates = {
        "n": ordered.count(),
        "low": ordered.running_min(value),
        "high": ordered.running_max(value),
    }
    window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    expected = df.select(
        "*", *(agg.over(window) for agg in (count("*"), F.min(value), F.max(value)))
    ).collect()

    assert_rows(
        ordered.with_running_aggregates(
            df, ["group"], floor(col("id") / 7), ["id"], **options, **aggregates
        ),
        expected,
    )
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            ordered.with_running_aggregates_by_range(
                df, ["group"], ["id"], **options, **aggregates
            ),
            expected,
        )
