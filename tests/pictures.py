"""Helpers for building test images and small networks."""

from __future__ import annotations

import struct
import zlib
from pathlib import Path

import numpy as np

from imagetune import session
from imagetune.functions.pixels import IMAGE_TYPE
from imagetune.model.network import Network, build_vgg
from imagetune.model.weights import InMemoryWeights, Model

NUM_CLASSES = 7


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, channels) uint8 array as PNG. Supports greyscale, greyscale + alpha, BGR and BGRA."""
    _, width, channels = pixels.shape
    png_pixels = pixels[:, :, [2, 1, 0, 3][:channels]] if channels > 2 else pixels
    return encode_png_rows(
        [row.tobytes() for row in png_pixels],
        width,
        8,
        {1: 0, 2: 4, 3: 2, 4: 6}[channels],
    )


def encode_png_rows(
    rows: list[bytes],
    width: int,
    bit_depth: int,
    colour_type: int,
    palette: bytes = b"",
) -> bytes:
    chunks = {
        b"IHDR": struct.pack(">IIBB3x", width, len(rows), bit_depth, colour_type),
        b"PLTE": palette,
        b"IDAT": zlib.compress(b"".join(b"\0" + row for row in rows)),
    }
    body = b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in [
            *(chunk for chunk in chunks.items() if chunk[1]),
            (b"IEND", b""),
        ]
    )
    return b"\x89PNG\r\n\x1a\n" + body


def encode_bmp(pixels: np.ndarray) -> bytes:
    height, width, _ = pixels.shape
    rows = b"".join(row.tobytes() + bytes(-3 * width % 4) for row in pixels[::-1])
    return (
        b"BM"
        + struct.pack("<I4xIIiiHH24x", 54 + len(rows), 54, 40, width, height, 1, 24)
        + rows
    )


def transcode(spark, pixels: np.ndarray, format_name: str) -> bytes:
    """Encode an image in any format that the JVM's ImageIO can write."""
    io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    encoded = io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(io.ByteArrayInputStream(encode_png(pixels))), format_name, encoded
    )
    return bytes(encoded.toByteArray())


def random_image(
    height: int, width: int, channels: int = 3, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_class_image(label: int, image_id: int) -> np.ndarray:
    """Generate a noisy image whose base colour encodes its class label."""
    colour = np.array([label & 1, label >> 1 & 1, label >> 2], np.uint8) * 150
    return colour + random_image(4 + image_id % 5, 4 + image_id % 7, seed=image_id) // 3


def image(pixels: np.ndarray) -> tuple:
    height, width, channels = pixels.shape
    return (
        "test",
        height,
        width,
        channels,
        {1: 0, 3: 16, 4: 24}[channels],
        pixels.tobytes(),
    )


def make_examples(count: int, first: int = 0) -> list[tuple[int, int, np.ndarray]]:
    """Generate (id, label, pixels) tuples, cycling through the class labels."""
    return [
        (n, n % NUM_CLASSES + 1, make_class_image(n % NUM_CLASSES + 1, n))
        for n in range(first, first + count)
    ]


def create_images_df(spark, rows):
    records = [(image_id, label, image(pixels)) for image_id, label, pixels in rows]
    return session.create_local_df(
        spark, records, f"id long, label int, image {IMAGE_TYPE}"
    )


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def build_class_files(rows) -> dict[str, bytes]:
    return {
        f"{label:03d}.thing/{label:03d}_{image_id:04d}.jpg": encode_png(pixels)
        for image_id, label, pixels in rows
    }


def small_network(drop_rate: float = 0.0, hidden_units: int = 24) -> Network:
    """Build a network that covers every layer type and pooling over odd input sizes (5 to 3, then 3 to 2)."""
    layers = build_vgg(
        "small", NUM_CLASSES, 5, ((4,), (6,)), hidden_units, drop_rate
    ).layers
    return Network("small", 5, layers, deviation=(64.0,) * 3)


def random_model(network: Network, seed: int = 0) -> Model:
    rng = np.random.default_rng(seed)
    arrays = {
        name: rng.normal(
            0, 0.1 if len(shape) == 1 else np.sqrt(2 / np.prod(shape[1:])), shape
        )
        for name, shape in network.parameters.items()
    }
    return Model(network, InMemoryWeights(arrays, "double"))
