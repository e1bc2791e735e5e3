"""Tests for the adaptive dimension scan and the nearest-neighbour search built on it."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from imagetune.llm import dimension_scan, neighbours, queries, vector_index
from imagetune.session import create_local_df
from tests.llm.helpers import read_rows

SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(vectors, query_id, k):
    scores = (
        (-math.fsum(np.multiply(vectors[query_id], vector)), vec_id)
        for vec_id, vector in vectors.items()
    )
    return [(vec_id, -score) for score, vec_id in sorted(scores) if vec_id != query_id][
        :k
    ]


def collect_by_query(result_df):
    hits_by_query = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def recall(hits_by_query, vectors, k):
    for query_id, hits in hits_by_query.items():
        assert len(hits) == k and hits == sorted(
            hits, key=lambda pair: (-pair[1], pair[0])
        )
        dot_products = [
            np.dot(vectors[query_id], vectors[vec_id]) for vec_id, _ in hits
        ]
        assert [score for _, score in hits] == pytest.approx(dot_products, 1e-12)
    return np.mean(
        [
            len(dict(hits).keys() & dict(find_exact_neighbours(vectors, query_id, k)))
            / k
            for query_id, hits in hits_by_query.items()
        ]
    )


def test_partial_distance_bound_is_exceeded_at_significance_rate():
    squares = np.random.default_rng(0).normal(size=(100_000, 40)) ** 2
    fractions = squares[:, :16].sum(axis=1) / squares.sum(axis=1)
    assert np.mean(
        fractions > dimension_scan.greatest_share(16, 40, 0.01)
    ) == pytest.approx(0.01, rel=0.1)


@pytest.mark.parametrize(
    "significance, least, most", [(0.0, 1.0, 1.0), (0.002, 0.99, 1.0), (0.3, 0.3, 0.9)]
)
def test_scan_recall_depends_on_significance_level(significance, least, most):
    unit_vectors = vector_index.normalize_vectors(
        np.random.default_rng(1).normal(size=(1200, 100))
    )[0]
    query_vectors = unit_vectors[:200]
    corpus_vectors = unit_vectors[200:]
    distances = 2 - 2 * query_vectors @ corpus_vectors.T
    blocks = map(dimension_scan.column_blocks, (query_vectors, corpus_vectors))
    rows, columns, actual = dimension_scan.find_pairs_within_radius(
        *blocks, np.full(distances.shape, 1.5, np.float32), significance
    )
    assert actual == pytest.approx(distances[rows, columns], abs=1e-5)
    assert (
        least
        <= np.sum(distances[rows, columns] <= 1.5) / np.sum(distances <= 1.5)
        <= most
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SLAB_VALUES", 64 * 100)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 16)
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(30, 40))[rng.integers(30, size=1500)]
        + rng.normal(size=(1500, 40)) / 2
    )
    matrix = (matrix * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_local_df(spark, list(vectors.items()), SCHEMA)
    result = neighbours.nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10)
    hits_by_query = collect_by_query(result.rows)
    assert len(hits_by_query) == 75 and recall(hits_by_query, vectors, 10) >= 0.9
    assert result.recall >= 0.9 and result.probed < 19


@pytest.mark.parametrize("slab_rows", [3, 10_000])
def test_probing_all_lists_is_exact_with_duplicates_and_ties(
    spark, monkeypatch, slab_rows
):
    monkeypatch.setattr(vector_index, "SLAB_VALUES", 64 * slab_rows)
    monkeypatch.setattr(vector_index, "_LEAST_BAYS", 2)
    matrix = np.random.default_rng(3).choice([-1.0, 1.0, 2.0], (300, 3))
    matrix[::3] = 2.0
    vectors = dict(enumerate(matrix.tolist()))
    df = create_local_df(spark, list(vectors.items()), "id long, vector array<float>")
    index = vector_index.build_index(df, len(vectors), 3, 3000, seed=1)
    hits_by_query = collect_by_query(
        neighbours.search(
            index, df.filter("id % 20 = 0"), 5, len(index.list_sizes), 0.0
        )
    )
    assert hits_by_query == {
        query_id: find_exact_neighbours(vectors, query_id, 5)
        for query_id in range(0, 300, 20)
    }


def test_nearest_neighbours_handles_edge_cases(spark):
    valid_vectors = {
        0: [1.0, 2.0],
        1: [2.0, 0.0],
        2: [0.0, 1.0],
        3: [-1.0, -1.0],
        4: [2.0**120, 0.0],
        5: [2.0**-120, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *(valid_vectors | {1: [2.0]}).items(),
        (0, valid_vectors[0]),
        (2, [-1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    df = create_local_df(spark, rows, SCHEMA).withColumns(
        {name: lit(7) for name in ("id", "vector", "score")}
    )
    hits_by_query = collect_by_query(neighbours.nearest_neighbours(df, df, 20).rows)
    assert hits_by_query == {
        query_id: find_exact_neighbours(valid_vectors, query_id, 20)
        for query_id in valid_vectors
    }
    for vectors_df, queries_df in (
        (df.limit(0), df),
        (df, df.limit(0)),
        (df.limit(1), df.limit(1)),
    ):
        assert (
            neighbours.nearest_neighbours(vectors_df, queries_df, 20).rows.collect()
            == []
        )


def test_query_meets_recall_target_and_low_recall_falls_back_to_exact_search(
    spark, tables
):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(tables, "embeddings")
    }
    hits_by_query = collect_by_query(queries.find_neighbours(spark, tables))
    assert (
        hits_by_query.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
        and recall(hits_by_query, vectors, 20) >= 0.9
    )
    df = spark.read.parquet(f"{tables}/embeddings.parquet")
    fallback = neighbours.nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 20, aimed_recall=0.1
    )
    assert (
        fallback.recall == recall(collect_by_query(fallback.rows), vectors, 20) == 1.0
    )
