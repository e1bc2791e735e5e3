"""Column functions for images in Spark's image schema. Invalid images produce null."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, struct, try_multiply, when

from imagetune.functions import arrow

IMAGE_TYPE = (
    "struct<origin:string, height:int, width:int, nchannels:int, mode:int, data:binary>"
)

# Channel order, and the per-channel means and standard deviations used to normalise VGG16 inputs.
CHANNELS = ("B", "G", "R")
CHANNEL_MEANS = (104.0, 117.0, 123.0)
CHANNEL_STDS = (1.0, 1.0, 1.0)

# OpenCV type code that Spark's image schema uses for each channel count.
MODE_BY_CHANNEL_COUNT = {1: 0, 3: 16, 4: 24}

# Images are emitted in chunks of about this many values, regardless of how much they are upscaled.
VALUES_PER_CHUNK = 1 << 20
_BAND_PIXELS = 48

# If no input or output side exceeds this length, skipping non-overlapping pixel pairs costs more than it saves.
_SMALL_SIDE = 96


def is_valid_image(image: Column) -> Column:
    """Check for positive dimensions, a supported channel count and height * width * nchannels bytes of data."""
    area = image["height"].cast("long") * image["width"]
    has_valid_shape = (
        (image["height"] > 0)
        & (image["width"] > 0)
        & image["nchannels"].isin(*MODE_BY_CHANNEL_COUNT)
    )
    return coalesce(
        has_valid_shape
        & (length(image["data"]) == try_multiply(area, image["nchannels"])),
        lit(False),
    )


def image_struct(origin: Column, decoded: Column) -> Column:
    """Convert ``struct<height, width, nchannels, data>`` to Spark's image schema."""
    mode = coalesce(
        *(
            when(decoded["nchannels"] == count, code)
            for count, code in MODE_BY_CHANNEL_COUNT.items()
        )
    )
    fields = (
        origin,
        decoded["height"],
        decoded["width"],
        decoded["nchannels"],
        mode,
        decoded["data"],
    )
    return when(decoded.isNotNull(), struct(*fields).cast(IMAGE_TYPE))


def to_bgr(image: np.ndarray) -> np.ndarray:
    """Convert to uint8 BGR, replicating greyscale across channels and alpha-compositing over black."""
    if image.shape[2] == 1:
        return np.repeat(image, 3, axis=2)
    if image.shape[2] == 4:
        return (
            (image[:, :, :3].astype(np.uint16) * image[:, :, 3:] + 127) // 255
        ).astype(np.uint8)
    return image


def to_bgr_arrays(
    images: pa.StructArray, apply_alpha: bool = True
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a validity mask and the valid images as [height, width, 3] uint8 arrays."""
    fields = {
        field.name.lower(): values
        for field, values in zip(images.type, images.flatten())
    }
    dims = [
        fields[name].fill_null(0).to_pylist()
        for name in ("height", "width", "nchannels")
    ]
    valid_mask = np.zeros(len(images), bool)
    bgr_images = []
    for row, (height, width, channels, data) in enumerate(
        zip(*dims, fields["data"].to_numpy(zero_copy_only=False))
    ):
        if (
            data
            and height > 0
            and channels in MODE_BY_CHANNEL_COUNT
            and len(data) == height * width * channels
        ):
            valid_mask[row] = True
            image = np.frombuffer(data, np.uint8).reshape(height, width, channels)
            bgr_images.append(to_bgr(image if apply_alpha else image[:, :, :3]))
    return valid_mask, bgr_images


@functools.lru_cache(maxsize=1024)
def _compute_resize_bands(
    old: int, new: int, dtype: np.dtype
) -> list[tuple[slice, slice, np.ndarray]]:
    """Return the output slice, input slice and [new, old] overlap weights for each band of output pixels.

    Overlaps are integer lengths on an axis of old * new units. Banding skips pixel pairs that do not overlap.
    """
    bands = []
    step = max(1, _BAND_PIXELS * new // old)
    for start in range(0, new, step):
        stop = min(start + step, new)
        old_slice = slice(start * old // new, -(-stop * old // new))
        new_starts = np.arange(start, stop)[:, None] * old
        old_starts = np.arange(old_slice.start, old_slice.stop) * new
        overlaps = np.minimum(new_starts + old, old_starts + new) - np.maximum(
            new_starts, old_starts
        )
        bands.append(
            (slice(start, stop), old_slice, np.maximum(overlaps, 0).astype(dtype))
        )
    return bands


@functools.lru_cache(maxsize=2 * _SMALL_SIDE)
def _compute_overlap_matrix(old: int, new: int, channels: int) -> np.ndarray:
    """Return the dense [old, new] matrix of overlap weights for one axis, expanded for interleaved channels."""
    weights = np.zeros((old, new), np.float32)
    for new_slice, old_slice, overlaps in _compute_resize_bands(
        old, new, weights.dtype
    ):
        weights[old_slice, new_slice] = overlaps.T
    return np.kron(weights, np.eye(channels, dtype=np.float32))


def _resize_small_into(target: np.ndarray, image: np.ndarray) -> None:
    """Resize with two matrix products on the interleaved data. The sums are small enough to be exact in float32."""
    size, (height, width, _) = len(target), image.shape
    sums = (
        _compute_overlap_matrix(height, size, 1).T
        @ image.reshape(height, -1).astype(np.float32)
        @ _compute_overlap_matrix(width, size, 3)
    )
    sums += height * width / 2
    sums /= height * width
    target[:] = sums.reshape(target.shape)


def _stretch_into(target: np.ndarray, image: np.ndarray) -> None:
    """Resize with a horizontal pass and then a vertical pass, using float32 only where it is still exact."""
    size, (height, width, _) = len(target), image.shape
    scanlines = np.ascontiguousarray(
        image.transpose(0, 2, 1), np.float32 if width < 2**16 else np.float64
    )
    row_sums = np.empty((3 * height, size), scanlines.dtype)
    for new, old, overlaps in _compute_resize_bands(width, size, scanlines.dtype):
        np.matmul(
            scanlines.reshape(-1, width)[:, old], overlaps.T, out=row_sums[:, new]
        )

    row_sums = row_sums.reshape(height, -1).astype(
        np.float32 if height * width < 2**14 else np.float64, copy=False
    )
    sums = np.empty((size, 3 * size), row_sums.dtype)
    for new, old, overlaps in _compute_resize_bands(height, size, row_sums.dtype):
        np.matmul(overlaps, row_sums[old], out=sums[new])
    sums += height * width / 2
    sums /= height * width
    for channel in range(3):
        target[:, :, channel] = sums.reshape(size, 3, size)[:, channel]


def stretch(images: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Resize images to an [N, size, size, 3] uint8 array using area interpolation with exact half-up rounding."""
    result = np.empty((len(images), size, size, 3), np.uint8)
    for target, image in zip(result, images):
        if image.shape == target.shape:
            target[:] = image
        elif max(size, *image.shape) <= _SMALL_SIDE:
            _resize_small_into(target, image)
        else:
            _stretch_into(target, image)
    return result


def resized(image: Column, size: int) -> Column:
    """Convert the image to BGR and resize it to ``size`` by ``size`` without cropping."""
    if size < 1:
        raise ValueError(f"The image size must be positive, not {size}")

    def resize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in arrow.pieces(
            batches, max(1, VALUES_PER_CHUNK // (3 * size * size))
        ):
            valid_mask, bgr_images = to_bgr_arrays(images)
            constants = {
                "height": size,
                "width": size,
                "nchannels": 3,
                "mode": MODE_BY_CHANNEL_COUNT[3],
            }
            result = arrow.struct_array(
                origin=images.field("origin").filter(valid_mask),
                **{
                    name: np.full(len(bgr_images), value, np.int32)
                    for name, value in constants.items()
                },
                data=arrow.binary_array(stretch(bgr_images, size)),
            )
            yield arrow.scatter_with_nulls(result, valid_mask)

    return arrow.map_column(resize, IMAGE_TYPE, image)


def _channel_sums(images: Iterable[np.ndarray]) -> pa.ListArray:
    return arrow.list_array(
        [image.sum(axis=0, dtype=np.int64).sum(axis=0) for image in images], np.int64
    )


def channel_moments(image: Column, apply_alpha: bool = True) -> Column:
    """Return ``struct<pixels, sums, squares>``: the pixel count and the per-channel sums and sums of squares."""

    def compute_moments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in batches:
            valid_mask, bgr_images = to_bgr_arrays(images, apply_alpha)
            result = arrow.struct_array(
                pixels=pa.array([bgr.size // 3 for bgr in bgr_images], pa.int64()),
                sums=_channel_sums(bgr_images),
                squares=_channel_sums(
                    np.square(bgr, dtype=np.uint16) for bgr in bgr_images
                ),
            )
            yield arrow.scatter_with_nulls(result, valid_mask)

    return arrow.map_column(
        compute_moments, "pixels long, sums array<long>, squares array<long>", image
    )


def fingerprint(image: Column) -> Column:
    """Return ``struct<md5, sums>``: the MD5 digest of the BGR pixel data and the per-channel sums."""

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in batches:
            valid_mask, bgr_images = to_bgr_arrays(images)
            digests = pa.array(
                [hashlib.md5(bgr).hexdigest() for bgr in bgr_images], pa.string()
            )
            yield arrow.scatter_with_nulls(
                arrow.struct_array(md5=digests, sums=_channel_sums(bgr_images)),
                valid_mask,
            )

    return arrow.map_column(compute_fingerprints, "md5 string, sums array<long>", image)
