"""Compute vector distances one block of dimensions at a time, pruning unlikely candidates early.

After a random rotation, the leading dimensions of the difference between two vectors are a random sample of it.
Their fraction of its squared norm follows a beta distribution, so a partial distance tests the hypothesis that the
full distance is within a threshold (Gao and Long, 2023). Unit vectors are scanned and norms are stored separately,
which turns a minimum inner product into a maximum distance for each pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

BLOCK_DIMENSIONS = 16
# Well above the float32 rounding error in the squared distance between two unit vectors.
DISTANCE_TOLERANCE = 1e-4
_DENSE_FRACTION = 1 / 32


def column_blocks(directions: np.ndarray) -> list[np.ndarray]:
    """Split the columns into blocks that are each contiguous in memory."""
    starts = range(0, directions.shape[1], BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(
            directions[:, start : start + BLOCK_DIMENSIONS], np.float32
        )
        for start in starts
    ]


@cache
def greatest_share(seen: int, dimensions: int, significance: float) -> float:
    """Return the ``1 - significance`` quantile of the fraction of squared distance in the first ``seen`` dimensions."""
    if seen == dimensions or not significance:
        return 1.0
    angles = np.linspace(0, np.pi / 2, 20_001)[1:-1]
    log_density = (seen - 1) * np.log(np.sin(angles)) + (
        dimensions - seen - 1
    ) * np.log(np.cos(angles))
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            angles[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
        ** 2
    )


def find_pairs_within_radius(
    queries: Sequence[np.ndarray],
    vectors: Sequence[np.ndarray],
    radii: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query indices, vector indices, squared distances)`` for pairs with squared distance within ``radii``.

    Each test wrongly prunes such a pair with probability at most ``significance``. While many candidates remain, a
    dense matrix product per block is faster than gathering them; after that, only the remaining pairs are computed.
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in vectors]).tolist()
    blocks = zip(
        queries,
        vectors,
        (
            greatest_share(n_dims, cumulative_dims[-1], significance)
            for n_dims in cumulative_dims
        ),
    )
    sq_distances = np.zeros(radii.shape, np.float32)
    is_candidate = np.ones(radii.shape, bool)
    for query_block, vector_block, max_fraction in blocks:
        sq_distances += (-2 * query_block) @ vector_block.T
        sq_distances += np.square(query_block).sum(axis=1)[:, None]
        sq_distances += np.square(vector_block).sum(axis=1)
        is_candidate &= sq_distances <= radii * max_fraction + DISTANCE_TOLERANCE
        if np.count_nonzero(is_candidate) < _DENSE_FRACTION * is_candidate.size:
            break
    rows, columns = np.nonzero(is_candidate)
    sq_distances = sq_distances[is_candidate]
    radii = radii[is_candidate]
    for query_block, vector_block, max_fraction in blocks:
        difference = query_block[rows] - vector_block[columns]
        sq_distances += np.einsum("ij,ij->i", difference, difference)
        is_candidate = sq_distances <= radii * max_fraction + DISTANCE_TOLERANCE
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        sq_distances = sq_distances[is_candidate]
        radii = radii[is_candidate]
    return rows, columns, sq_distances
