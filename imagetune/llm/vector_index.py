"""Inverted file (IVF) vector index: each vector is assigned to the inverted list of its nearest centroid.

Small lists are grouped into buckets (``bay``), and each bucket is hash-partitioned into segments (``slab``) of bounded
size. A query is sent to each segment of a bucket once, regardless of how many of the bucket's lists it probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64

from imagetune import session
from imagetune.functions.arrow import list_array
from imagetune.llm import arrays, dimension_scan, texts
from imagetune.operators import sampling
from imagetune.sources import storage

SLAB_VALUES = 1 << 21
_LEAST_BAYS = 12
_ROWS_PER_LIST_CHUNK = 2048
_SAMPLE_ROWS_PER_LIST = 32
_KMEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 1 << 21
_SEGMENTS_SCHEMA = "bay int, slab int, lists array<int>, ids array<long>, vectors binary, blocks array<binary>"


class CoarseQuantizer(NamedTuple):
    """The unit-norm centroids of the inverted lists, and the random rotation applied before a scan."""

    centroids: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.rotation))

    def closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cosine similarities between the vectors and all centroids, in batches of bounded size."""
        batch_size = max(1, _SCORES_PER_BATCH // len(self.centroids))
        for start in range(0, len(vectors), batch_size):
            yield normalize_vectors(vectors[start : start + batch_size])[
                0
            ] @ self.centroids.T

    def nearest_list(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [scores.argmax(axis=1) for scores in self.closeness(vectors)]
        ).astype(np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index stored as segments.

    ``slabs`` holds the original vectors and their rotated column blocks. ``slab_counts`` holds the number of segments
    per bucket.
    """

    layout: Broadcast
    list_sizes: np.ndarray
    list_bays: np.ndarray
    slab_counts: DataFrame
    slabs: DataFrame


class ListChunk(NamedTuple):
    """A chunk of one inverted list: ids, original vectors, and rotated unit vectors in column blocks."""

    list_number: int
    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), dimensions))
    matrix[np.arange(dimensions) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of nonzero vectors, rescaling first to avoid overflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True) * max_abs
    return vectors / norms, norms[:, 0]


def build_index(
    vectors: DataFrame, num_rows: int, dimensions: int, sample_values: int, seed: int
) -> VectorIndex:
    """Index all ``num_rows`` rows of ``id, vector``, fitting centroids on at most ``sample_values`` sampled scalars."""
    spark = vectors.sparkSession
    sample_df = sampling.at_most(
        vectors, "id", max(1, sample_values // dimensions), seed
    )
    sample = as_matrix(sample_df.toArrow()["vector"], dimensions)
    num_lists = max(
        1, min(math.isqrt(num_rows) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    quantizer = spark.sparkContext.broadcast(
        _fit_quantizer(normalize_vectors(sample)[0], num_lists, seed)
    )

    def assign_lists(batch: pa.RecordBatch) -> Iterator[dict]:
        list_ids = quantizer.value.nearest_list(quantizer.value.matrix(batch["vector"]))
        yield {"id": batch["id"], "vector": batch["vector"], "list": list_ids}

    def build_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        matrix = quantizer.value.matrix(group["vector"])
        blocks = dimension_scan.column_blocks(
            normalize_vectors(matrix)[0] @ quantizer.value.rotation
        )
        raw_vectors = (
            matrix.astype(np.float32)
            if group["vector"].type.value_type == pa.float32()
            else matrix
        )
        columns = {
            "lists": list_array([group["list"].to_numpy()], np.int32),
            "ids": list_array([group["id"].to_numpy()], np.int64),
            "vectors": [raw_vectors.tobytes()],
            "blocks": [[block.tobytes() for block in blocks]],
        }
        return pa.table({"bay": group["bay"][:1], "slab": group["slab"][:1], **columns})

    schema = f"id long, vector {dict(vectors.dtypes)['vector']}, list int"
    with storage.scratch_table(
        texts.map_batches(vectors, assign_lists, schema), "lists"
    ) as assigned_df:
        list_counts = assigned_df.groupBy("list").count().toArrow()
        list_sizes = np.zeros(num_lists, np.int64)
        list_sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
        buckets, segment_counts = _plan_buckets(list_sizes, dimensions)
        list_buckets_df = broadcast(
            session.create_local_df(
                spark, list(enumerate(buckets.tolist())), "list int, bay int"
            )
        )
        segment_counts_df = broadcast(
            session.create_local_df(
                spark, list(enumerate(segment_counts.tolist())), "bay int, slabs int"
            )
        )
        bucketed_df = assigned_df.join(list_buckets_df, "list").join(
            segment_counts_df, "bay"
        )
        bucketed_df = bucketed_df.withColumn(
            "slab", pmod(xxhash64("id"), "slabs").cast("int")
        )
        segments_df = storage.truncate_lineage(
            bucketed_df.groupBy("bay", "slab").applyInArrow(
                build_segment, _SEGMENTS_SCHEMA
            )
        )
    return VectorIndex(quantizer, list_sizes, buckets, segment_counts_df, segments_df)


def iter_list_chunks(
    slab: pa.Table, dimensions: int, max_copies: int
) -> Iterator[ListChunk]:
    """Yield the chunks of each inverted list in a stored segment.

    Duplicate vectors always tie, so only the ``max_copies`` with the lowest ids are kept.
    """
    list_ids, ids = (slab[name][0].values.to_numpy() for name in ("lists", "ids"))
    buffer = slab["vectors"][0].as_buffer()
    vector_bytes = np.frombuffer(buffer, f"V{buffer.size // len(ids)}")
    vectors = np.frombuffer(buffer, f"f{vector_bytes.itemsize // dimensions}").reshape(
        len(ids), dimensions
    )
    blocks = [
        np.frombuffer(block.as_buffer(), np.float32).reshape(len(ids), -1)
        for block in slab["blocks"][0].values
    ]
    for list_id in np.unique(list_ids).tolist():
        row_indices = np.flatnonzero(list_ids == list_id)
        group_ids = np.unique(vector_bytes[row_indices], return_inverse=True)[1]
        order = np.argsort(group_ids, kind="stable")
        row_indices = row_indices[
            order[arrays.rank_within_runs(group_ids[order]) < max_copies]
        ]
        for start in range(0, len(row_indices), _ROWS_PER_LIST_CHUNK):
            chunk = row_indices[start : start + _ROWS_PER_LIST_CHUNK]
            yield ListChunk(
                list_id,
                ids[chunk],
                vectors[chunk].astype(np.float64),
                [block[chunk] for block in blocks],
            )


def _plan_buckets(
    list_sizes: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of each list and the number of segments per bucket.

    Lists share a bucket if their start offsets fall in the same range, which spans at most half a segment.
    """
    rows_per_segment = max(1, SLAB_VALUES // max(dimensions, 64))
    rows_per_bucket = max(
        1, min(rows_per_segment // 2, list_sizes.sum() // _LEAST_BAYS)
    )
    buckets = np.unique(
        arrays.lengths_to_offsets(list_sizes)[:-1] // rows_per_bucket,
        return_inverse=True,
    )[1].astype(np.int32)
    return buckets, np.ceil(np.bincount(buckets, list_sizes) / rows_per_segment).astype(
        np.int32
    )


def _fit_quantizer(unit_vectors: np.ndarray, lists: int, seed: int) -> CoarseQuantizer:
    """Fit centroids with spherical k-means. Centroids of empty clusters are left unchanged."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(unit_vectors.shape[1],) * 2)
    )
    quantizer = CoarseQuantizer(unit_vectors[:lists].copy(), q * np.sign(np.diag(r)))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = quantizer.nearest_list(unit_vectors)
        nonempty_lists, counts = np.unique(assignments, return_counts=True)
        sums = np.add.reduceat(
            unit_vectors[np.argsort(assignments, kind="stable")],
            arrays.lengths_to_offsets(counts)[:-1],
        )
        is_nonzero = sums.any(axis=1)
        quantizer.centroids[nonempty_lists[is_nonzero]] = normalize_vectors(
            sums[is_nonzero]
        )[0]
    return quantizer
