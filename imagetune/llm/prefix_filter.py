"""Adaptive prefix filtering for Jaccard similarity (Wang, Li and Feng, 2012).

Under a global shingle ordering, two sets with enough overlap must share at least one shingle in their prefixes.
If both prefixes are extended by ``m - 1`` shingles, they must share ``m``. A longer prefix means more posting lists
to read but fewer candidates to verify, so each set picks the ``m`` with the lowest estimated cost. In each pair, the
larger set probes with its prefix and the smaller is indexed by a prefix long enough for any ``m``.

Shingles unique to one set sort first. They count towards the prefix length but are not stored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    call_function,
    col,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from imagetune.llm import arrays

MAX_REQUIRED_MATCHES = 8
MEMBER_FIELDS = ("node", "copies", "size", "matches", "probed", "indexed", "shared")
_COLUMN_BATCH_SIZE = 4096


def with_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's required ``matches`` and its ``probed`` and ``indexed`` prefix lengths, in stored shingles."""
    size, n_stored = col("size"), F.size("shared")

    def min_overlap(ratio: Fraction) -> Column:
        return call_function(
            "div",
            size * ratio.numerator + ratio.denominator - 1,
            lit(ratio.denominator),
        )

    def prefix_length(ratio: Fraction, matches: Column | int) -> Column:
        return greatest(
            lit(0), least(n_stored, n_stored - min_overlap(ratio) + matches)
        ).cast("int")

    def estimate_cost(matches: Column) -> Column:
        """Estimate the cost of reading all prefix postings and verifying up to one in ``matches``, at ``size`` each."""
        levels = F.slice("levels", 1, prefix_length(threshold, matches))
        n_postings = aggregate(
            levels, lit(0.0), lambda acc, level: acc + F.pow(2.0, level) - 1
        )
        return struct(
            (n_postings * (1 + size / matches)).alias("cost"), matches.alias("matches")
        )

    match_options = sequence(
        lit(1), least(lit(MAX_REQUIRED_MATCHES), min_overlap(threshold))
    )
    with_matches = sets.withColumn(
        "matches", array_min(transform(match_options, estimate_cost))["matches"]
    )
    indexed_length = prefix_length(
        2 * threshold / (1 + threshold), MAX_REQUIRED_MATCHES
    )
    return with_matches.withColumns(
        {"probed": prefix_length(threshold, col("matches")), "indexed": indexed_length}
    )


class Cell:
    """A task-local group of sets, built from an array of :data:`MEMBER_FIELDS`, with all shingles sorted by hash."""

    def __init__(self, members: pa.StructArray) -> None:
        *numeric_fields, shared = members.flatten()
        (
            self.nodes,
            self.copies,
            self.sizes,
            self.matches,
            probed_lengths,
            indexed_lengths,
        ) = (field.to_numpy() for field in numeric_fields)
        hashes = shared.flatten().to_numpy()
        lengths = np.diff(shared.offsets.to_numpy())
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.holders = arrays.get_parent_indices(lengths)[order]
        positions = order - arrays.lengths_to_offsets(lengths)[self.holders]
        self.probing, self.indexed = (
            positions < probed_lengths[self.holders],
            positions < indexed_lengths[self.holders],
        )

    def entries(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        return self.hashes[mask], self.holders[mask], len(self.nodes)


def find_similar_pairs(
    left: Cell, right: Cell, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the unique pairs that meet the threshold as left rows, right rows, intersection sizes and union sizes."""
    candidates = (
        _candidate_mask(left, right)
        if left is right
        else _candidate_mask(left, right) | _candidate_mask(right, left).T
    )
    candidate_entries = left.entries(
        candidates.any(axis=1)[left.holders]
    ), right.entries(candidates.any(axis=0)[right.holders])
    rows, columns = np.nonzero(candidates)
    intersection = _count_shared(*candidate_entries)[rows, columns]
    union = left.sizes[rows] + right.sizes[columns] - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    return (
        rows[is_similar],
        columns[is_similar],
        intersection[is_similar],
        union[is_similar],
    )


def _candidate_mask(probe_cell: Cell, index_cell: Cell) -> np.ndarray:
    sizes = probe_cell.sizes[:, None]
    should_probe = (sizes > index_cell.sizes) | (sizes == index_cell.sizes) & (
        probe_cell.nodes[:, None] > index_cell.nodes
    )
    matches = _count_shared(
        probe_cell.entries(probe_cell.probing), index_cell.entries(index_cell.indexed)
    )
    return should_probe & (matches >= probe_cell.matches[:, None])


def _count_shared(left: tuple, right: tuple) -> np.ndarray:
    """Count the hashes shared by each pair of left and right sets by multiplying their incidence matrices."""

    def build_incidence_matrix(
        hashes: np.ndarray,
        set_indices: np.ndarray,
        n_sets: int,
        column_hashes: np.ndarray,
    ) -> np.ndarray:
        matrix = np.zeros((n_sets, len(column_hashes)), np.float32)
        column_indices, entry_indices = arrays.find_all_matches(hashes, column_hashes)
        matrix[set_indices[entry_indices], column_indices] = 1
        return matrix

    common_hashes = np.intersect1d(left[0], right[0])
    counts = np.zeros((left[2], right[2]), np.int64)
    for start in range(0, len(common_hashes), _COLUMN_BATCH_SIZE):
        column_hashes = common_hashes[start : start + _COLUMN_BATCH_SIZE]
        counts += (
            build_incidence_matrix(*left, column_hashes)
            @ build_incidence_matrix(*right, column_hashes).T
        ).astype(np.int64)
    return counts
