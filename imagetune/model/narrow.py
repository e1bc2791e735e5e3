"""3 x 3 convolutions for low channel counts, where the im2col copy would cost more than the multiplication.

Feature maps are indexed as NHWC and padded by 1, but stored in memory batch-last (HWCN).
A ring buffer holds three rows column by column, so the batch's patches at each position form a matrix without copying.
Each row is copied into the buffer once, overwriting the oldest, and the filter rows are rotated to match. Matmul
outputs are written directly to the result, which is also stored batch-last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import as_strided

_MAX_CHANNELS = 32

# Matmul is fastest when its operands are cache-line aligned and small enough to multiply without copying.
_OUTPUTS_PER_BLOCK = 16
_WEIGHTS_PER_BLOCK = 1200
_CACHE_LINE_BYTES = 64


def pays_off(n_in: int, n_out: int, kernel: int, stride: int, pad: int) -> bool:
    return max(n_in, n_out) <= _MAX_CHANNELS and (kernel, stride, pad) == (3, 1, 1)


def is_batch_last(maps: np.ndarray) -> bool:
    return maps.transpose(1, 2, 3, 0).flags.c_contiguous


def _to_batch_last(maps: np.ndarray) -> np.ndarray:
    """Return a contiguous HWCN array, copying only if the feature maps are not already stored batch-last."""
    return np.ascontiguousarray(maps.transpose(1, 2, 3, 0))


def _allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _split_evenly(total: int, at_most: int) -> tuple[int, int]:
    """Return (block count, block size), where the size is the largest divisor of ``total`` up to ``at_most``."""
    size = next(size for size in range(min(total, at_most), 0, -1) if total % size == 0)
    return total // size, size


def _iter_patches(
    maps: np.ndarray, n_blocks: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ring buffer's rotation and a [column, block, value, batch] view of it for each output row.

    Each patch is flattened in (column, row, channel) order and split into ``n_blocks`` equal blocks.
    """
    size, _, channels, batch_size = (rows := _to_batch_last(maps)).shape
    buffer = _allocate_aligned((size + 2, 3, channels, batch_size), maps.dtype)
    windows = as_strided(
        buffer,
        (size, 9 * channels, batch_size),
        (buffer.strides[0], *buffer.strides[2:]),
        writeable=False,
    )
    patches = windows.reshape(size, n_blocks, 9 * channels // n_blocks, batch_size)
    buffer[0] = buffer[-1] = buffer[:, 0] = 0
    buffer[1:-1, 1] = rows[0]
    for row in range(size):
        buffer[1:-1, (row + 2) % 3] = rows[row + 1] if row + 1 < size else 0
        yield row % 3, patches


def correlate(
    maps: np.ndarray, weight: np.ndarray, bias: np.ndarray | None = None
) -> np.ndarray:
    (batch_size, size), n_out = maps.shape[:2], len(weight)
    block_dims = _split_evenly(n_out, _OUTPUTS_PER_BLOCK)
    tiled_weight = np.concatenate([weight.transpose(0, 3, 2, 1)] * 2, axis=2)
    filters = [
        tiled_weight[:, :, 3 - rotation : 6 - rotation].reshape(*block_dims, -1)
        for rotation in range(3)
    ]
    row_bias = (
        None
        if bias is None
        else bias.repeat(batch_size)
        .reshape(1, *block_dims, batch_size)
        .repeat(size, axis=0)
    )
    result = _allocate_aligned((size, size, *block_dims, batch_size), maps.dtype)
    for row, (rotation, patches) in zip(result, _iter_patches(maps)):
        np.matmul(filters[rotation], patches, out=row)
        if bias is not None:
            row += row_bias
    return result.reshape(size, size, n_out, batch_size).transpose(3, 0, 1, 2)


def weight_gradient(maps: np.ndarray, delta: np.ndarray) -> np.ndarray:
    (batch_size, size, _, n_in), n_out = maps.shape, delta.shape[3]
    totals = np.zeros((3, 9 * n_out * n_in), maps.dtype)
    ones = np.ones(size, maps.dtype)
    n_blocks, _ = _split_evenly(9 * n_in, _WEIGHTS_PER_BLOCK // n_out)
    for row, (rotation, patches) in zip(
        _to_batch_last(delta)[:, :, None].mT, _iter_patches(maps, n_blocks)
    ):
        totals[rotation] += ones @ (patches @ row).reshape(size, -1)
    rotated = totals.reshape(3, 3, 3, n_in, n_out)
    return (rotated[0] + rotated[1][:, [1, 2, 0]] + rotated[2][:, [2, 0, 1]]).transpose(
        3, 2, 1, 0
    )


def channel_sums(maps: np.ndarray) -> np.ndarray:
    batch_size, size, _, channels = maps.shape
    sums = np.ones(size * size, maps.dtype) @ _to_batch_last(maps).reshape(
        size * size, channels * batch_size
    )
    return sums.reshape(channels, batch_size).sum(axis=1)
