"""Winograd convolution for wide 3 x 3 layers, using a quarter of the multiplications (Lavin and Gray, 2016).

Each 6 x 6 input tile and each filter is transformed into 36 values, whose elementwise products yield a
4 x 4 output tile. Across all channels, this amounts to 36 matrix multiplications. Feature maps use the
NHWC layout ([image, row, column, channel]) and are padded by 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MIN_CHANNELS = 64
_MIN_SIDE = 28

# Smaller feature maps need this many spatial positions per batch to amortize the filter transform.
_MIN_POSITIONS = 1024


def _evaluate_at_points(terms: int) -> np.ndarray:
    """Build the matrix that evaluates a 2D polynomial on a 6 x 6 grid, with each axis's last point at infinity."""
    vandermonde = np.vstack(
        [
            np.vander([0, 0.75, -0.75, 1.5, -1.5], terms, increasing=True),
            np.eye(terms)[-1],
        ]
    )
    return np.kron(vandermonde, vandermonde)


_FILTER, _OUTPUT, _INPUT = (
    m.astype(np.float32)
    for m in (
        _evaluate_at_points(3),
        _evaluate_at_points(4),
        np.linalg.inv(_evaluate_at_points(6)).T,
    )
)


def pays_off(feature_maps: np.ndarray, kernel: int, stride: int, pad: int) -> bool:
    """Return whether Winograd convolution is applicable and expected to be faster.

    It loses about one digit of accuracy, so it is never used with double precision, where accuracy is the priority.
    """
    count, side, _, channels = feature_maps.shape
    is_large_enough = channels >= _MIN_CHANNELS and (
        side >= _MIN_SIDE or side >= 4 and count * side**2 >= _MIN_POSITIONS
    )
    return (
        is_large_enough
        and (kernel, stride, pad) == (3, 1, 1)
        and feature_maps.dtype == np.float32
    )


def _extract_tiles(feature_maps: np.ndarray, margin: int) -> np.ndarray:
    """Return zero-padded tiles with axes [row in tile, column in tile, image, tile row, tile column, channel]."""
    pad_width = (margin, margin + -feature_maps.shape[1] % 4)
    padded = (
        np.pad(feature_maps, [(0, 0), pad_width, pad_width, (0, 0)])
        if any(pad_width)
        else feature_maps
    )
    return sliding_window_view(padded, (4 + 2 * margin,) * 2, axis=(1, 2))[
        :, ::4, ::4
    ].transpose(4, 5, 0, 1, 2, 3)


def _iter_tile_groups(tiles: np.ndarray) -> Iterator[tuple]:
    """Yield slices that each select roughly as many tiles as there are channels.

    This keeps narrow layers in the CPU cache and lets wide layers reuse their filters.
    """
    count, tiles_per_side, _, channels = tiles.shape[2:]
    images_per_group = max(1, channels // tiles_per_side**2)
    rows_per_group = max(1, channels // tiles_per_side)
    for image in range(0, count, images_per_group):
        for row in range(0, tiles_per_side, rows_per_group):
            yield np.s_[
                :, :, image : image + images_per_group, row : row + rows_per_group
            ]


def _to_tile_major(tiles: np.ndarray) -> np.ndarray:
    return tiles.transpose(2, 3, 4, 0, 1, 5)


def _transform(matrix: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    """Apply a transform matrix to each tile, returning axes [point, tile, channel].

    One small matrix multiplication per tile is faster than a single tall-and-skinny one over all tiles.
    """
    return (
        matrix @ _to_tile_major(tiles).reshape(-1, matrix.shape[1], tiles.shape[-1])
    ).swapaxes(0, 1)


def _transform_filters(weight: np.ndarray, backward: bool) -> np.ndarray:
    """Transform filters to the Winograd domain, returning axes [point, input channel, output channel]."""
    matrix = np.ascontiguousarray(_FILTER[:, ::-1]) if backward else _FILTER
    filters = (matrix @ weight.reshape(-1, 9).T).reshape(36, *weight.shape[:2])
    return filters if backward else filters.mT


def _allocate_maps(
    count: int, side: int, channels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate feature maps and return them with a writable tiled view of their padded buffer."""
    tiles_per_side = -(-side // 4)
    padded = np.empty(
        (count, 4 * tiles_per_side, 4 * tiles_per_side, channels), np.float32
    )
    return padded[:, :side, :side], padded.reshape(
        count, tiles_per_side, 4, tiles_per_side, 4, channels
    ).transpose(2, 4, 0, 1, 3, 5)


def _write_output_tiles(tiles: np.ndarray, products: np.ndarray) -> None:
    target = _to_tile_major(tiles)
    target[:] = (_OUTPUT.T @ products.swapaxes(0, 1)).reshape(target.shape)


def correlate(
    feature_maps: np.ndarray, weight: np.ndarray, backward: bool = False
) -> np.ndarray:
    """Compute the convolution without bias or, if ``backward``, the input gradient from the output gradient."""
    filters = _transform_filters(weight, backward)
    tiles = _extract_tiles(feature_maps, 1)
    output, output_tiles = _allocate_maps(
        len(feature_maps), feature_maps.shape[1], filters.shape[2]
    )
    for group in _iter_tile_groups(tiles):
        _write_output_tiles(
            output_tiles[group], _transform(_INPUT, tiles[group]) @ filters
        )
    return output


def weight_gradient(feature_maps: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    input_tiles = _extract_tiles(feature_maps, 1)
    grad_output_tiles = _extract_tiles(grad_output, 0)
    grad_filters = np.zeros(
        (36, grad_output.shape[3], feature_maps.shape[3]), feature_maps.dtype
    )
    for group in _iter_tile_groups(input_tiles):
        grad_filters += _transform(_OUTPUT, grad_output_tiles[group]).mT @ _transform(
            _INPUT, input_tiles[group]
        )
    return (grad_filters.reshape(36, -1).T @ _FILTER).reshape(
        grad_output.shape[3], feature_maps.shape[3], 3, 3
    )


def gradients(
    feature_maps: np.ndarray, grad_output: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weight and input gradients, transforming the output gradient only once.

    Swapping the roles of the input and the output gradient spatially flips the weight gradient,
    so the final transform flips it back.
    """
    filters = _transform_filters(weight, backward=True)
    grad_output_tiles = _extract_tiles(grad_output, 1)
    input_tiles = _extract_tiles(feature_maps, 0)
    grad_input, grad_input_tiles = _allocate_maps(
        len(feature_maps), feature_maps.shape[1], feature_maps.shape[3]
    )
    grad_filters = np.zeros(filters.shape, feature_maps.dtype)
    for group in _iter_tile_groups(grad_output_tiles):
        transformed_grad = _transform(_INPUT, grad_output_tiles[group])
        _write_output_tiles(grad_input_tiles[group], transformed_grad @ filters)
        grad_filters += transformed_grad.mT @ _transform(_OUTPUT, input_tiles[group])
    return (
        grad_filters.reshape(36, -1).T @ np.ascontiguousarray(_FILTER[:, ::-1])
    ).reshape(weight.shape), grad_input
