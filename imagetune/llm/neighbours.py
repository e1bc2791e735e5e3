"""Approximate nearest neighbour search by inner product.

Each query first probes its few nearest inverted lists to get a lower bound on the score of any further neighbour. It
then probes its remaining lists, using that bound to prune most vectors after only some of their dimensions. Regardless
of skew, a task holds one index segment (``slab``) and one query block, and tightens each query's bound as it scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from imagetune import session
from imagetune.functions.arrow import pieces, struct_array
from imagetune.llm import arrays, dimension_scan, texts, vector_index
from imagetune.llm.vector_index import CoarseQuantizer, ListChunk, VectorIndex
from imagetune.operators import sampling
from imagetune.sources import storage

# Sized for 64-dimensional vectors; scaled down for longer ones to keep the number of values per block constant.
QUERIES_PER_BLOCK = 16_384
_QUERY_BATCH_SIZE = 512
_VALUES_PER_BATCH = 1 << 20
_INITIAL_PROBE_FRACTION = 1 / 8
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
# Each step materializes its result, so its shuffle files can be deleted afterwards.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class NeighbourSearchResult(NamedTuple):
    """Result ``rows`` (``query_id, rank, vec_id, score``), measured ``recall`` and lists ``probed`` per query."""

    rows: DataFrame
    recall: float
    probed: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    aimed_recall: float = 0.96,
    min_recall: float = 0.92,
    significance: float = 0.002,
    sample_values: int = 1 << 21,
    checked_queries: int = 512,
    seed: int = 123,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> NeighbourSearchResult:
    """Find each query's approximate top ``k`` vectors by inner product, excluding any with the query's own id.

    Scores are exact, in double precision, and ties go to the smaller id. A query gets fewer than ``k`` rows only if
    there are no more candidates. The centroids are fitted on at most ``sample_values`` values; all rows are searched.

    Ground truth is computed by brute force for up to ``checked_queries`` queries. Half are used to tune the number of
    probed lists for ``aimed_recall``, and the other half are held out to measure recall. If recall is below
    ``min_recall``, this falls back to an exact search.

    Ids are integers. Rows are dropped if their id or vector is null, or the vector is all zeros or contains a null or
    non-finite value. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    with session.settings(spark, _SPARK_CONF):
        clean_vectors, clean_queries = (
            storage.truncate_lineage(_clean_vectors(df, vec_id, embedding))
            for df in (vectors, queries)
        )
    (n_vectors, max_vector_dim), (n_queries, max_query_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (clean_vectors, clean_queries)
    )
    if not n_vectors or not n_queries or k < 1:
        return NeighbourSearchResult(
            _top_k_per_query(session.create_local_df(spark, [], _CANDIDATES_SCHEMA), k),
            1.0,
            0,
        )
    dimensions = max(max_vector_dim, max_query_dim)
    clean_vectors, clean_queries = _coalesce_small_partitions(
        clean_vectors, n_vectors * dimensions
    ), _coalesce_small_partitions(clean_queries, n_queries * dimensions)
    with session.settings(spark, _SPARK_CONF):
        index = vector_index.build_index(
            clean_vectors, n_vectors, dimensions, sample_values, seed
        )

    query_sample = sampling.at_most(
        clean_queries, "id", checked_queries, seed + 1
    ).toArrow()
    ground_truth = _top_k_per_query(
        _brute_force_search(clean_vectors, query_sample, index, k), k
    ).toArrow()
    is_tuning = np.isin(
        ground_truth["query_id"].to_numpy(), query_sample["id"].to_numpy()[::2]
    )
    list_ranks = np.sort(ground_truth["list_rank"].to_numpy()[is_tuning])
    n_probes = (
        int(list_ranks[math.ceil(aimed_recall * len(list_ranks)) - 1]) + 1
        if len(list_ranks)
        else 1
    )
    held_out = spark.createDataFrame(
        ground_truth.filter(is_tuning if is_tuning.all() else ~is_tuning).select(
            ["query_id", "vec_id"]
        )
    )

    def search_and_evaluate(
        n_probes: int, significance: float
    ) -> NeighbourSearchResult:
        with session.settings(spark, _SPARK_CONF):
            neighbours = storage.truncate_lineage(
                search(index, clean_queries, k, n_probes, significance)
            )
        n_correct = neighbours.join(
            broadcast(held_out), ["query_id", "vec_id"], "left_semi"
        ).count()
        return NeighbourSearchResult(
            neighbours,
            n_correct / total if (total := held_out.count()) else 1.0,
            n_probes,
        )

    result = search_and_evaluate(n_probes, significance)
    return (
        result
        if result.recall >= min_recall
        else search_and_evaluate(len(index.list_sizes), 0.0)
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int, significance: float
) -> DataFrame:
    """Find the top ``k`` per query (``id, vector``) in its ``n_probes`` nearest lists, or more if those are short."""
    quantizer = index.layout
    list_sizes = index.list_sizes
    list_buckets = index.list_bays

    def route_queries(input_batch: pa.RecordBatch) -> Iterator[dict]:
        for batch in pieces([input_batch], _QUERY_BATCH_SIZE):
            lists = _rank_lists_by_similarity(
                quantizer.value, quantizer.value.matrix(batch["vector"])
            )
            ranks = np.arange(len(list_sizes))
            non_empty = list_sizes[lists] > 0
            is_near = (ranks < n_probes * _INITIAL_PROBE_FRACTION) | (
                np.cumsum(list_sizes[lists], axis=1) - list_sizes[lists] <= k
            )
            phase_masks = {
                "near": is_near & non_empty,
                "far": ~is_near & non_empty & (ranks < n_probes),
            }
            routes = {
                phase: _group_lists_by_bucket(lists, mask, list_buckets)
                for phase, mask in phase_masks.items()
            }
            yield {"query_id": batch["id"], "vector": batch["vector"], **routes}

    routes_type = "array<struct<bay: int, lists: array<int>>>"
    schema = f"query_id long, vector {dict(queries.dtypes)['vector']}, near {routes_type}, far {routes_type}"
    routed = storage.truncate_lineage(texts.map_batches(queries, route_queries, schema))
    near_candidates = _search_index(
        index, routed.withColumn("floor", lit(None)), "near", k, significance
    )
    near_top_k = storage.truncate_lineage(_top_k_per_query(near_candidates, k))
    min_scores = near_top_k.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    far_candidates = _search_index(
        index, routed.join(min_scores, "query_id", "left"), "far", k, significance
    )
    return _top_k_per_query(near_top_k.drop("rank").union(far_candidates), k)


def _clean_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    is_float32 = dict(df.dtypes)[embedding] == "array<float>"
    vector = col(embedding) if is_float32 else col(embedding).cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = df.filter(
        col(vec_id).isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col(vec_id).cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )


def _coalesce_small_partitions(vectors: DataFrame, n_values: int) -> DataFrame:
    """Coalesce partitions much smaller than an index segment to speed up repeated reads, without idling any cores."""
    return vectors.coalesce(
        max(session.cores(vectors.sparkSession), n_values // vector_index.SLAB_VALUES)
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies this limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(col("rank") <= k)


def _rank_lists_by_similarity(
    quantizer: CoarseQuantizer, queries: np.ndarray
) -> np.ndarray:
    return np.argsort(
        -np.concatenate(list(quantizer.closeness(queries))), axis=1, kind="stable"
    ).astype(np.int32)


def _group_lists_by_bucket(
    lists: np.ndarray, mask: np.ndarray, list_buckets: np.ndarray
) -> pa.Array:
    """For each query (a row of ``lists``), group the lists selected by ``mask`` by their bucket (``bay``)."""
    query_indices, list_ids = np.divmod(
        np.sort(np.nonzero(mask)[0] * len(list_buckets) + lists[mask]),
        len(list_buckets),
    )
    _, group_starts, group_ids = np.unique(
        query_indices * len(list_buckets) + list_buckets[list_ids],
        return_index=True,
        return_inverse=True,
    )
    grouped_lists = arrays.group_by_parent(
        pa.array(list_ids, pa.int32()), group_ids, len(group_starts)
    )
    return arrays.group_by_parent(
        struct_array(bay=list_buckets[list_ids[group_starts]], lists=grouped_lists),
        query_indices[group_starts],
        len(lists),
    )


class _QueryBlock:
    """A task-local block of queries with the running top ``k`` for each. Unfilled slots have a NaN score."""

    def __init__(self, queries: pa.Table, quantizer: CoarseQuantizer, k: int) -> None:
        self._ids = queries["query_id"].to_numpy()
        self._floors = queries["floor"].to_numpy()
        self._k = k
        self._vectors = quantizer.matrix(queries["vector"])
        unit_vectors, self._lengths = vector_index.normalize_vectors(self._vectors)
        self._blocks = dimension_scan.column_blocks(unit_vectors @ quantizer.rotation)
        self._scores = np.full((len(queries), k), np.nan)
        self._found = np.zeros((len(queries), k), np.int64)

    def scan(
        self, query_indices: np.ndarray, chunk: ListChunk, significance: float
    ) -> None:
        """Scan a list chunk and update the top ``k`` of the queries at ``query_indices``."""
        min_scores = (
            np.fmax(self._floors[query_indices], self._scores[query_indices, -1])
            / self._lengths[query_indices]
        )
        min_cosines = np.clip(
            np.outer(min_scores, 1 / vector_index.normalize_vectors(chunk.vectors)[1]),
            -1e9,
            2,
        )
        radii = (2 - 2 * min_cosines).astype(np.float32)
        rotated = [block[query_indices] for block in self._blocks]
        rows, columns, distances = dimension_scan.find_pairs_within_radius(
            rotated, chunk.blocks, radii, significance
        )

        query_indices, rows = np.unique(query_indices[rows], return_inverse=True)
        cosines = np.full((len(query_indices), len(chunk.ids)), -np.inf)
        cosines[rows, columns] = 1 - distances / 2
        matched_queries = self._ids[query_indices], self._vectors[query_indices]
        rows, columns, new_scores = _exact_top_k(
            *matched_queries, chunk.ids, chunk.vectors, cosines, self._k
        )

        padding = (0, 0), (0, self._k)
        scores = np.pad(self._scores[query_indices], padding, constant_values=np.nan)
        neighbour_ids = np.pad(self._found[query_indices], padding)
        new_slots = rows, self._k + arrays.rank_within_runs(rows)
        scores[new_slots], neighbour_ids[new_slots] = new_scores, chunk.ids[columns]
        top_k = np.lexsort((neighbour_ids, -scores))[:, : self._k]
        self._scores[query_indices], self._found[query_indices] = (
            np.take_along_axis(values, top_k, 1) for values in (scores, neighbour_ids)
        )

    def best(self) -> dict[str, np.ndarray]:
        has_score = ~np.isnan(self._scores)
        return {
            "query_id": self._ids[np.nonzero(has_score)[0]],
            "vec_id": self._found[has_score],
            "score": self._scores[has_score],
        }


def _search_index(
    index: VectorIndex, queries: DataFrame, routes_col: str, k: int, significance: float
) -> DataFrame:
    """Scan every (index segment, query block) pair in each bucket for its top ``k``, pruning scores below ``floor``."""
    quantizer = index.layout
    dimensions = len(index.layout.value.rotation)

    def scan_segment(query_table: pa.Table, segment: pa.Table) -> pa.Table:
        if not len(query_table) or not len(segment):
            return schema.empty_table()
        block = _QueryBlock(query_table, quantizer.value, k)
        lists = query_table["lists"].combine_chunks()
        query_indices = arrays.get_parent_indices(lists.value_lengths().to_numpy())
        list_ids = lists.flatten().to_numpy()
        # Keep k + 1 duplicates of a vector, since one of them may be the query itself.
        for chunk in vector_index.iter_list_chunks(segment, dimensions, k + 1):
            chunk_queries = query_indices[list_ids == chunk.list_number]
            for start in range(0, len(chunk_queries), _QUERY_BATCH_SIZE):
                block.scan(
                    chunk_queries[start : start + _QUERY_BATCH_SIZE],
                    chunk,
                    significance,
                )
        return pa.table(block.best(), schema)

    def explode_range(count_col: str):
        return explode(sequence(lit(0), col(count_col) - 1))

    schema = session.arrow_schema(_CANDIDATES_SCHEMA)
    min_score = coalesce("floor", lit(-math.inf)).alias("floor")
    requests = queries.select("query_id", "vector", min_score, inline(routes_col))
    block_size = max(1, QUERIES_PER_BLOCK * 64 // max(dimensions, k, 64))
    block_counts = requests.groupBy("bay").agg(
        ceil(count("*") / block_size).cast("int").alias("parts")
    )
    # Safe to broadcast: one row per bucket, and the sample size bounds the number of lists and therefore buckets.
    bucket_stats = broadcast(
        storage.truncate_lineage(block_counts.join(index.slab_counts, "bay"))
    )
    block_id = pmod(xxhash64("query_id"), "parts").cast("int")
    replicated_queries = (
        requests.join(bucket_stats, "bay")
        .withColumn("slab", explode_range("slabs"))
        .withColumn("part", block_id)
    )
    replicated_segments = index.slabs.join(bucket_stats, "bay").withColumn(
        "part", explode_range("parts")
    )
    keys = "bay", "slab", "part"
    return (
        replicated_queries.groupBy(*keys)
        .cogroup(replicated_segments.groupBy(*keys))
        .applyInArrow(scan_segment, _CANDIDATES_SCHEMA)
    )


def _exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    cosines: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune by approximate cosine, rescore exactly and return each query's top ``k`` as rows, columns and scores."""
    norms = vector_index.normalize_vectors(vectors)[1]
    cosines[query_ids[:, None] == ids] = -np.inf
    kth = max(len(ids) - k, 0)
    lower_bounds = np.partition(
        (cosines - dimension_scan.DISTANCE_TOLERANCE) * norms, kth, axis=1
    )[:, kth, None]
    rows, columns = np.nonzero(
        (cosines + dimension_scan.DISTANCE_TOLERANCE) * norms > lower_bounds
    )
    scores = np.empty(len(rows))
    batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[arrays.rank_within_runs(rows) < k]
    return rows[top_k], columns[top_k], scores[top_k]


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, index: VectorIndex, k: int
) -> DataFrame:
    """Search all vectors for a few queries. ``list_rank`` counts the lists a query would probe before the vector's."""
    quantizer = index.layout
    query_matrix = index.layout.value.matrix(queries["vector"])
    list_ranks = np.argsort(
        _rank_lists_by_similarity(quantizer.value, query_matrix), axis=1
    ).astype(np.int32)
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), query_matrix, list_ranks)
    )

    def score_batch(input_batch: pa.RecordBatch) -> Iterator[dict]:
        query_ids, query_matrix, list_ranks = broadcast_queries.value
        for batch in pieces([input_batch], 4 * _QUERY_BATCH_SIZE):
            ids = batch["id"].to_numpy()
            matrix = quantizer.value.matrix(batch["vector"])
            cosines = (
                vector_index.normalize_vectors(query_matrix)[0]
                @ vector_index.normalize_vectors(matrix)[0].T
            )
            rows, columns, scores = _exact_top_k(
                query_ids, query_matrix, ids, matrix, cosines, k
            )
            list_rank = list_ranks[rows, quantizer.value.nearest_list(matrix)[columns]]
            yield {
                "query_id": query_ids[rows],
                "vec_id": ids[columns],
                "score": scores,
                "list_rank": list_rank,
            }

    return texts.map_batches(
        vectors, score_batch, f"{_CANDIDATES_SCHEMA}, list_rank int"
    )
