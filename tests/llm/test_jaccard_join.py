"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from imagetune.llm import jaccard_join, prefix_filter, queries, shingles
from imagetune.llm.components import connected_components
from imagetune.session import create_local_df
from tests.comparing import assert_matches_sql
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    find_connected_components,
    read_rows,
    shingle_set,
    find_similar_pairs,
)


def generate_near_duplicates(seed):
    """Generate clusters of near-duplicate texts.

    Each variant is a small edit of an earlier text, so the similarity graph contains both chains and cliques.
    """
    rng, texts = random.Random(seed), []
    for length, n_variants in [(1, 4), (3, 8), (9, 20), (25, 40), (60, 120), (200, 30)]:
        cluster = [[f"w{rng.randrange(40)}" for _ in range(length)]]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = [
                f"W{rng.randrange(40)}"
            ] * rng.randint(0, 2)
            cluster.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in cluster]
    return rng.sample(texts, len(texts))


def expected_rows(shingle_sets, pairs):
    component_ids = find_connected_components(shingle_sets, pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    return {
        doc_id: (len(doc_shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    }


def collect_actual_rows(df):
    return {
        doc_id: (row.n_shingles, row.component_id, row.n_links)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("words, percent", [(4, 85), (1, 50)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 8000)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 3000)
    texts = generate_near_duplicates(words)
    shingle_sets = {
        doc_id: shingle_set(text, words) for doc_id, text in enumerate(texts)
    }
    pairs = find_similar_pairs(shingle_sets, percent)
    join = jaccard_join.self_join(
        create_documents_df(spark, texts), words=words, threshold=percent / 100
    )
    expected = expected_rows(shingle_sets, pairs)
    assert collect_actual_rows(join.linked_documents()) == expected
    assert {row.doc_id: row[1:] for row in join.components().collect()} == {
        n: row[:2] for n, row in expected.items()
    }
    class_ids = {row.class_id for row in join.members.collect()}
    expected_class_pairs = [
        (*pair, *sizes) for pair, sizes in pairs.items() if class_ids.issuperset(pair)
    ]
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected_class_pairs)


def test_prefix_extension_stops_before_frequent_shingles(spark):
    rare_counts = [20, 21, 23, 100]
    rows = [
        (100, list(range(100)), [1] * count + [14] * (100 - count))
        for count in rare_counts
    ]
    sets_df = create_local_df(
        spark, rows[1:], "size long, shared array<long>, levels array<byte>"
    )
    prefixes_df = prefix_filter.with_prefixes(sets_df, Fraction(4, 5)).select(
        "matches", "probed", "indexed"
    )
    assert prefixes_df.collect() == [(1, 21, 19), (3, 23, 19), (8, 28, 19)]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB ",
        "É",
        "é",
        "1 2 3 4 5 6 7 8 x",
        "1 2 3 4 5 6 7 8",
    ]
    texts += [long_text, f"{long_text} !"]
    rows = [*enumerate(texts), (4, "A b"), (None, "a b"), (None, "a b")]
    df = create_local_df(spark, rows, "doc_id long, text string")
    df = df.withColumns(
        {name: lit("own") for name in ("component_id", "digest", "row")}
    )
    shingle_sets = {doc_id: shingle_set(text, 5) for doc_id, text in enumerate(texts)}
    pairs = find_similar_pairs(shingle_sets, 80)
    assert list(pairs) == [(4, 5), (8, 9), (10, 11)]
    assert collect_actual_rows(
        jaccard_join.self_join(df).linked_documents()
    ) == expected_rows(shingle_sets, pairs)
    deduplicated_df = jaccard_join.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 4, 6, 7, 8, 10, None, None]
    )


def test_empty_table_returns_no_rows(spark):
    join = jaccard_join.self_join(create_documents_df(spark, []))
    assert join.pairs().collect() == join.linked_documents().collect() == []


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(-20, 100)]
        + [(1000, n) for n in range(500, 700)]
        + [(2000, 2000)]
    )
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges[:-1] for node in edge}, edges
    )


def test_query_matches_brute_force(spark, tables):
    shingle_sets = {
        row["doc_id"]: set(map(hash, shingle_set(row["text"], 4)))
        for row in read_rows(tables, "documents")
    }
    assert collect_actual_rows(
        queries.join_similar_documents(spark, tables)
    ) == expected_rows(shingle_sets, find_similar_pairs(shingle_sets, 85))


def test_query_matches_reference_sql(spark, tiny_tables):
    assert_matches_sql(
        queries.join_similar_documents(spark, tiny_tables),
        queries.SIMILAR_DOCUMENTS_SQL,
        tiny_tables,
    )
