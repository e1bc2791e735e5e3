"""Column functions for tensors, stored as a [3, height, width] shape and flat values in CHW order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from imagetune.functions import arrow, pixels

TENSOR_TYPE = "struct<shape:array<int>, vals:array<float>>"
_MEAN_FIELDS = ("mean_b", "mean_g", "mean_r", "mean_top", "mean_left")


def _split_tensor_views(values: np.ndarray, shapes: np.ndarray) -> list[np.ndarray]:
    """Split a flat array of concatenated tensors into one reshaped view per tensor."""
    end_offsets = np.cumsum(shapes.prod(axis=1))
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(values, end_offsets[:-1]), shapes)
    ]


def _unpack_tensors(
    tensors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a validity mask, and the shapes and flat values of the non-null tensors."""
    shapes, values = (field.flatten().to_numpy() for field in tensors.flatten())
    return (
        tensors.is_valid().to_numpy(zero_copy_only=False),
        shapes.reshape(-1, 3),
        values,
    )


def _pack_tensors(
    valid_mask: np.ndarray, shapes: np.ndarray, values: np.ndarray
) -> pa.Array:
    offsets = np.cumsum([0, *shapes.prod(axis=1)], dtype=np.int32)
    tensors = arrow.struct_array(
        shape=arrow.list_array(shapes, np.int32),
        vals=pa.ListArray.from_arrays(offsets, values),
    )
    return arrow.scatter_with_nulls(tensors, valid_mask)


def image_to_tensor(image: Column, scale: float = 1.0) -> Column:
    """Convert the image to a BGR tensor at its original size, multiplying each uint8 value by ``scale``."""

    def to_tensor(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in batches:
            valid_mask, bgr_images = pixels.to_bgr_arrays(images)
            shapes = np.array(
                [(3, *bgr.shape[:2]) for bgr in bgr_images], np.int32
            ).reshape(-1, 3)
            values = np.empty(sum(bgr.size for bgr in bgr_images), np.float32)
            for tensor, bgr in zip(_split_tensor_views(values, shapes), bgr_images):
                tensor[:] = bgr.transpose(2, 0, 1)
            if scale != 1:
                values *= scale
            yield _pack_tensors(valid_mask, shapes, values)

    return arrow.map_column(to_tensor, TENSOR_TYPE, image)


def normalize_tensor(
    tensor: Column, mean: Sequence[float], std: Sequence[float]
) -> Column:
    """Normalise each channel as (x - mean) / std, with ``mean`` and ``std`` given in BGR order."""
    if len(mean) != 3 or len(std) != 3 or not all(std):
        raise ValueError(
            "Normalising needs three means and three deviations other than 0"
        )
    channel_means, channel_stds = (
        np.asarray(stats, np.float32).reshape(3, 1, 1) for stats in (mean, std)
    )

    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tensors in batches:
            valid_mask, shapes, raw_values = _unpack_tensors(tensors)
            values = np.empty_like(raw_values)
            for source, target in zip(
                _split_tensor_views(raw_values, shapes),
                _split_tensor_views(values, shapes),
            ):
                np.subtract(source, channel_means, out=target)
                target /= channel_stds
            yield _pack_tensors(valid_mask, shapes, values)

    return arrow.map_column(normalize, TENSOR_TYPE, tensor)


def summarize_tensor(tensor: Column) -> Column:
    """Return a struct with the tensor's ``shape`` and the means of each channel, the top half and the left half."""

    def compute_means(values: np.ndarray) -> list[float]:
        _, height, width = values.shape
        half_height = (height + 1) // 2
        half_width = (width + 1) // 2
        left_sums = values[:, :, :half_width].sum(axis=2, dtype=np.float64)
        row_sums = left_sums + values[:, :, half_width:].sum(axis=2, dtype=np.float64)
        return [
            *row_sums.mean(axis=1) / width,
            row_sums[:, :half_height].mean() / width,
            left_sums.mean() / half_width,
        ]

    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tensors in batches:
            valid_mask, shapes, values = _unpack_tensors(tensors)
            means = np.array(
                [compute_means(view) for view in _split_tensor_views(values, shapes)]
            ).reshape(-1, len(_MEAN_FIELDS))
            result = arrow.struct_array(
                shape=arrow.list_array(shapes, np.int32),
                **dict(zip(_MEAN_FIELDS, means.T)),
            )
            yield arrow.scatter_with_nulls(result, valid_mask)

    return arrow.map_column(
        summarize,
        ", ".join(["shape array<int>", *(f"{name} double" for name in _MEAN_FIELDS)]),
        tensor,
    )
