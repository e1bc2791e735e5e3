"""Tests for hypergeometric sampling, tree-based quota splitting and source mixing."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from imagetune.llm import mixing, queries
from imagetune.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from imagetune.session import create_local_df
from tests.llm.helpers import (
    collect_by_id,
    get_executed_plan,
    read_rows,
    split_on_whitespace,
)

SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(sizes):
    """Allocate 150% of the total size across sources, cycling through the weights 5, 2, 1.

    Cap each source at twice its size and redistribute the excess until no source exceeds its cap.
    """
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining * weight / total_weight
            for source, weight in weights.items()
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_on_target(usage, rows):
    sizes, sampled_counts = Counter(), Counter()
    assert len(usage) == len(rows)
    for doc_id, source, text in rows:
        assert (
            0
            <= usage[doc_id].taken
            <= 2 * usage[doc_id].size
            == 2 * len(split_on_whitespace(text))
        )
        sizes[source] += usage[doc_id].size
        sampled_counts[source] += usage[doc_id].taken
    targets = compute_expected_targets(sizes)
    for doc_id, source, _ in rows:
        assert (usage[doc_id].source_size, usage[doc_id].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_counts[source] - targets[source]) <= 0.5 + 1e-6


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [3, 0, 5, 1, 4], 20_000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(6), col("id")
    )
    observed = {
        tuple(row[0]): row[1]
        for row in spark.range(trials)
        .groupBy(sample_col.alias("drawn"))
        .count()
        .collect()
    }
    expected = {
        outcome: trials * math.prod(map(math.comb, counts, outcome)) / math.comb(13, 6)
        for outcome in observed
    }
    assert all(sum(outcome) == 6 for outcome in observed) and sum(
        expected.values()
    ) == pytest.approx(trials)
    assert sum(
        (observed[outcome] - expected[outcome]) ** 2 / expected[outcome]
        for outcome in observed
    ) < 2 * len(observed)


def test_large_samples_have_expected_mean_and_stddev(spark):
    n_good, n_bad, n_draws = (
        lit(value).cast("long") for value in (30_000, 90_000, 60_000)
    )
    samples_df = spark.range(600).select(
        hypergeometric(n_good, n_bad, n_draws, col("id")).alias("good")
    )
    mean, stddev = samples_df.agg(avg("good"), F.stddev("good")).first()
    assert (mean, stddev) == (pytest.approx(15_000, abs=10), pytest.approx(75, rel=0.1))


def test_split_quotas_assigns_disjoint_ranges_to_balanced_shards(spark):
    quotas = {"hot": 7000, "small": 3, "none": 0, "other": 1234}
    quotas_df = create_local_df(
        spark, list(quotas.items()), "origin string, blocks long"
    )
    draw_indices = defaultdict(list)
    shard_sizes = Counter()
    for leaf in mixing.split_quotas(
        quotas_df, sum(quotas.values()), 150, seed=1
    ).collect():
        draw_indices[leaf.origin] += range(leaf.first, leaf.first + leaf.blocks)
        shard_sizes[leaf.shard] += leaf.blocks
    assert all(
        sorted(draw_indices[source]) == list(range(n_blocks))
        for source, n_blocks in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(150)) and set(shard_sizes.values()) == {
        54,
        55,
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 4 + ["B", "a", "é", "😀", "～", "", None]
    sizes = [3000, *(rng.randint(0, 30) for _ in range(200))]
    separators = [" ", "\n", " \t"]
    edge_case_rows = [(900, "void", None), (None, "a", " x y")]
    texts = (
        "".join(f"{n}.{word}" + rng.choice(separators) for word in range(size))
        for n, size in enumerate(sizes)
    )
    return [
        (n, rng.choice(sources), text) for n, text in enumerate(texts)
    ] + edge_case_rows


def plan_small_mix(documents):
    weights = mixing.cycle_weights(documents, (5, 2, 1))
    return mixing.plan_mix(
        documents,
        weights,
        total_share=1.5,
        max_repeats=2,
        block_words=16,
        shard_blocks=100,
    )


def test_shards_contain_exactly_the_sampled_words(spark, rows):
    mix = plan_small_mix(create_local_df(spark, rows, SCHEMA))
    usage = collect_by_id(mix.usage())
    segments = mix.shards().collect()
    assert_on_target(usage, rows)
    words_by_id = {doc_id: split_on_whitespace(text) for doc_id, _, text in rows}
    word_counts = Counter()
    block_sizes = Counter()
    for segment in segments:
        assert (
            split_on_whitespace(segment.text)
            == words_by_id[segment.doc_id][segment.first_word :][: segment.n_words]
        )
        assert segment.offset == block_sizes[segment.shard, segment.position]
        block_sizes[segment.shard, segment.position] += segment.n_words
        word_counts.update(
            (segment.doc_id, segment.epoch, word)
            for word in split_on_whitespace(segment.text)
        )
    assert set(word_counts.values()) == {1} and max(block_sizes.values()) == 16
    assert Counter(doc_id for doc_id, _, _ in word_counts) == Counter(
        {doc_id: row.taken for doc_id, row in usage.items()}
    )

    reordered_df = create_local_df(spark, rows[::-1] + rows[:50], SCHEMA).repartition(7)
    name_collision_df = reordered_df.withColumns(
        {name: lit(1) for name in ("size", "origin", "document", "weight")}
    )
    assert Counter(plan_small_mix(name_collision_df).shards().collect()) == Counter(
        segments
    )


def test_excludes_unweighted_sources_and_caps_others_at_source_size(spark):
    documents = create_local_df(
        spark, [(1, "a", "x y z"), (2, "b", "x y"), (3, "c", "x")], SCHEMA
    )
    weights = create_local_df(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    usage = collect_by_id(mixing.plan_mix(documents, weights).usage())
    assert [usage[doc_id].taken for doc_id in (1, 2, 3)] == [3, 0, 0]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_small_mix(create_local_df(spark, [], SCHEMA))
    assert mix.usage().collect() == mix.shards().collect() == []


def test_query_meets_targets_without_python_udfs(spark, tables):
    result = queries.mix_sources(spark, tables)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Cartesian")
    )
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_rows(tables, "documents")
    ]
    assert_on_target(collect_by_id(result), rows)
