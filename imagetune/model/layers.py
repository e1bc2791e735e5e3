"""Forward and backward layer operations that each task runs on its partition of images.

Feature maps use NHWC layout ([batch, height, width, channel]), so a convolution reduces to a matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import as_strided

from imagetune.model import narrow, seeding, winograd

# im2col tiles are sized to fit in the CPU cache while keeping matrix multiplication efficient.
_TILE_VALUES = 1 << 16
_MIN_TILE_POSITIONS = 1024

# A single large matmul first copies all its weights, which for small batches costs more than the multiplication.
_SMALL_BATCH_SIZE = 4
_MANY_WEIGHTS = 1 << 22
_BLOCK_UNITS = 8


def _patch_tiles(
    maps: np.ndarray, kernel: int, stride: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield im2col tiles as (slice of output positions, matrix of input patches) pairs."""
    batch_size, input_size, _, channels = maps.shape
    output_size = (input_size - kernel) // stride + 1
    batch_stride, row_stride, column_stride, channel_stride = maps.strides
    strides = (
        batch_stride,
        row_stride * stride,
        column_stride * stride,
        row_stride,
        channel_stride,
    )
    patches = as_strided(
        maps,
        (batch_size, output_size, output_size, kernel, kernel * channels),
        strides,
        writeable=False,
    )
    patch_size = kernel * kernel * channels
    positions = max(_MIN_TILE_POSITIONS, _TILE_VALUES // patch_size)
    images_per_tile = max(1, positions // (output_size * output_size))
    rows_per_tile = max(1, positions // output_size)
    start = 0
    for image in range(0, batch_size, images_per_tile):
        for row in range(0, output_size, rows_per_tile):
            tile = patches[
                image : image + images_per_tile, row : row + rows_per_tile
            ].reshape(-1, patch_size)
            yield slice(start, start + len(tile)), tile
            start += len(tile)


def _pad_and_dilate(
    maps: np.ndarray, output_size: int, pad: int, dilation: int = 1
) -> np.ndarray:
    """Dilate the feature maps and zero-pad them to ``output_size``, with ``pad`` leading rows and columns."""
    padded = np.zeros((len(maps), output_size, output_size, maps.shape[3]), maps.dtype)
    region = slice(pad, pad + dilation * maps.shape[1], dilation)
    padded[:, region, region] = maps
    return padded


def _correlate(maps: np.ndarray, weight: np.ndarray, stride: int) -> np.ndarray:
    n_out, _, kernel, _ = weight.shape
    output_size = (maps.shape[1] - kernel) // stride + 1
    filters = weight.transpose(0, 2, 3, 1).reshape(n_out, -1).T
    result = np.empty((len(maps) * output_size * output_size, n_out), maps.dtype)
    for positions, patches in _patch_tiles(maps, kernel, stride):
        np.matmul(patches, filters, out=result[positions])
    return result.reshape(len(maps), output_size, output_size, n_out)


def convolve(
    maps: np.ndarray, weight: np.ndarray, bias: np.ndarray, stride: int, pad: int
) -> np.ndarray:
    """Compute a zero-padded cross-correlation and add the bias. ``weight`` has shape [out, in, height, width]."""
    if narrow.pays_off(maps.shape[3], len(weight), weight.shape[2], stride, pad):
        return narrow.correlate(maps, weight, bias)
    if winograd.pays_off(maps, weight.shape[2], stride, pad):
        result = winograd.correlate(maps, weight)
    else:
        result = _correlate(
            _pad_and_dilate(maps, maps.shape[1] + 2 * pad, pad), weight, stride
        )
    result += bias
    return result


def convolution_weight_gradient(
    maps: np.ndarray, delta: np.ndarray, kernel: int, stride: int, pad: int
) -> np.ndarray:
    if winograd.pays_off(maps, kernel, stride, pad):
        return winograd.weight_gradient(maps, delta)
    if narrow.pays_off(maps.shape[3], delta.shape[3], kernel, stride, pad):
        return narrow.weight_gradient(maps, delta)
    flat_delta = delta.reshape(-1, delta.shape[3])
    weight_grad = np.zeros(
        (delta.shape[3], kernel * kernel * maps.shape[3]), maps.dtype
    )
    for positions, patches in _patch_tiles(
        _pad_and_dilate(maps, maps.shape[1] + 2 * pad, pad), kernel, stride
    ):
        weight_grad += flat_delta[positions].T @ patches
    return weight_grad.reshape(len(weight_grad), kernel, kernel, -1).transpose(
        0, 3, 1, 2
    )


def convolution_input_gradient(
    delta: np.ndarray, weight: np.ndarray, input_size: int, stride: int, pad: int
) -> np.ndarray:
    """Compute the input gradient by correlating the stride-dilated output gradient with the flipped filters."""
    if winograd.pays_off(delta, weight.shape[2], stride, pad):
        return winograd.correlate(delta, weight, backward=True)
    flipped = weight[:, :, ::-1, ::-1].transpose(1, 0, 2, 3)
    if narrow.pays_off(len(flipped), len(weight), weight.shape[2], stride, pad):
        return narrow.correlate(delta, flipped)
    full_pad = weight.shape[2] - 1
    crop = slice(pad, pad + input_size + full_pad)
    dilated = _pad_and_dilate(delta, input_size + 2 * pad + full_pad, full_pad, stride)[
        :, crop, crop
    ]
    return _correlate(dilated, flipped, 1)


def convolution_gradients(
    maps: np.ndarray, delta: np.ndarray, weight: np.ndarray, stride: int, pad: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and input gradients, sharing intermediate results in wide (Winograd) layers."""
    kernel = weight.shape[2]
    if winograd.pays_off(maps, kernel, stride, pad) and winograd.pays_off(
        delta, kernel, stride, pad
    ):
        return winograd.gradients(maps, delta, weight)
    weight_grad = convolution_weight_gradient(maps, delta, kernel, stride, pad)
    return weight_grad, convolution_input_gradient(
        delta, weight, maps.shape[1], stride, pad
    )


def _unit_blocks(count: int, weight: np.ndarray) -> list[slice]:
    block_size = (
        _BLOCK_UNITS
        if count <= _SMALL_BATCH_SIZE and weight.size >= _MANY_WEIGHTS
        else len(weight)
    )
    return [
        slice(start, start + block_size) for start in range(0, len(weight), block_size)
    ]


def linear(inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Apply a dense layer. ``weight`` has shape [out, in]."""
    return (
        np.hstack(
            [inputs @ weight[units].T for units in _unit_blocks(len(inputs), weight)]
        )
        + bias
    )


def linear_input_gradient(delta: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return sum(
        delta[:, units] @ weight[units] for units in _unit_blocks(len(delta), weight)
    )


def bias_gradient(delta: np.ndarray) -> np.ndarray:
    """Sum the output gradient per channel or unit, traversing it in memory order."""
    if delta.ndim == 4 and narrow.is_batch_last(delta):
        return narrow.channel_sums(delta)
    flat_delta = delta.reshape(-1, delta.shape[-1])
    return np.ones(len(flat_delta), flat_delta.dtype) @ flat_delta


def pool_output_size(input_size: int, kernel: int, stride: int) -> int:
    """Return the pooled size in ceil mode: windows may extend past the edge but must start inside the input."""
    return (
        min(-(-max(input_size - kernel, 0) // stride), (input_size - 1) // stride) + 1
    )


def _iter_pool_slices(
    input_size: int, kernel: int, stride: int
) -> Iterator[tuple[tuple, tuple]]:
    """Yield matching input and output slices for each offset in the pooling window, in row-major order."""
    output_size = pool_output_size(input_size, kernel, stride)
    axis_slices = [
        (
            slice(offset, offset + stride * output_size, stride),
            slice(len(range(offset, input_size, stride))),
        )
        for offset in range(min(kernel, input_size))
    ]
    for rows, out_rows in axis_slices:
        for columns, out_columns in axis_slices:
            yield np.s_[:, rows, columns], np.s_[:, out_rows, out_columns]


def max_pool(maps: np.ndarray, kernel: int, stride: int) -> np.ndarray:
    (first_slice, _), *remaining_slices = _iter_pool_slices(
        maps.shape[1], kernel, stride
    )
    result = maps[first_slice].copy("K")
    for in_slice, out_slice in remaining_slices:
        np.maximum(result[out_slice], maps[in_slice], out=result[out_slice])
    return result


def _max_tie_threshold(pooled: np.ndarray) -> np.ndarray:
    """Return the smallest value that ties with each window's maximum.

    In float64, values that differ only by rounding error are treated as ties, so the argmax does not depend on
    summation order. float32 is too coarse to distinguish rounding error from a real difference and is compared exactly.
    """
    return (
        pooled - np.abs(pooled) * np.finfo(np.float64).eps ** 0.75
        if pooled.dtype == np.float64
        else pooled
    )


def mark_maxima(maps: np.ndarray, pooled: np.ndarray, kernel: int) -> np.ndarray:
    """Return a boolean mask of each window's maxima. Assumes the stride equals the kernel size."""
    mask = np.empty_like(maps, bool)
    threshold = _max_tie_threshold(pooled)
    for in_slice, out_slice in _iter_pool_slices(maps.shape[1], kernel, kernel):
        np.greater_equal(maps[in_slice], threshold[out_slice], out=mask[in_slice])
    return mask


def max_pool_gradient(
    maps: np.ndarray, pooled: np.ndarray, delta: np.ndarray, kernel: int, stride: int
) -> np.ndarray:
    """Route each window's gradient to its first maximum in row-major order. ``maps`` may be a ``mark_maxima`` mask."""
    threshold = None if maps.dtype == bool else _max_tie_threshold(pooled)
    is_tiled = kernel == stride
    result = np.empty_like(maps, pooled.dtype) if is_tiled else np.zeros_like(maps)
    remaining_grad = delta.copy("K")
    for in_slice, out_slice in _iter_pool_slices(maps.shape[1], kernel, stride):
        is_max = (
            maps[in_slice]
            if threshold is None
            else maps[in_slice] >= threshold[out_slice]
        )
        routed_grad = np.multiply(
            remaining_grad[out_slice],
            is_max,
            out=result[in_slice] if is_tiled else None,
        )
        if not is_tiled:
            result[in_slice] += routed_grad
        remaining_grad[out_slice] -= routed_grad
    return result


def dropout_scale(
    keys: np.ndarray, salt: int, like: np.ndarray, rate: float
) -> np.ndarray:
    """Return 0 for dropped units and 1 / (1 - rate) otherwise. Seeded by row key, so retries are deterministic."""
    samples = np.stack(
        [rng.random(like.shape[1:]) for rng in seeding.create_generators(keys, salt)]
    )
    return ((samples >= rate) / (1 - rate)).astype(like.dtype)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
