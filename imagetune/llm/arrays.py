"""NumPy helpers for ragged arrays: variable-length lists stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

_SPARK_HASH_SEED = 42
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values. Runs never cross list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_all_matches(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_keys`` of every matching pair."""
    starts = np.searchsorted(sorted_keys, queries, "left")
    match_counts = np.searchsorted(sorted_keys, queries, "right") - starts
    return get_parent_indices(match_counts), concat_ranges(starts, match_counts)


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """Return signed 64-bit hashes that match Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest, map(str.encode, strings), repeat(_SPARK_HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the unsigned rolling hash of each sequence after appending one value."""
    mixed = (hashes + values.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def group_by_parent(
    values: pa.Array, parent_indices: np.ndarray, lists: int
) -> pa.ListArray:
    """Group values into one list per parent. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(lists + 1)).astype(np.int32), values
    )


def rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be sorted."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
