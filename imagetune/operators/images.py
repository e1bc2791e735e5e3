"""Preprocess images into network input tensors.

None of these steps shuffles, and Spark fuses any chain of them into a single pass through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, sqrt

from imagetune.functions import pixels, tensors
from imagetune.functions.pixels import CHANNEL_STDS, CHANNEL_MEANS, CHANNELS
from imagetune.model.network import DEFAULT_CLASS_NUM, DEFAULT_IMAGE_SIZE


def is_usable(class_num: int = DEFAULT_CLASS_NUM) -> Column:
    """Check whether a row has a valid ``image`` and a ``label`` between 1 and ``class_num``."""
    return col("label").between(1, class_num) & pixels.is_valid_image(col("image"))


def resize_images(images: DataFrame, size: int = DEFAULT_IMAGE_SIZE) -> DataFrame:
    """Convert ``image`` to colour and resize it to ``size`` by ``size``, ignoring aspect ratio."""
    return images.withColumn("image", pixels.resized(col("image"), size))


def images_to_tensors(images: DataFrame, scale: float = 1.0) -> DataFrame:
    """Replace ``image`` with a three-channel float ``tensor`` of the same height and width."""
    return images.withColumn(
        "tensor", tensors.image_to_tensor(col("image"), scale)
    ).drop("image")


def normalize_channels(
    df: DataFrame,
    mean: Sequence[float] = CHANNEL_MEANS,
    std: Sequence[float] = CHANNEL_STDS,
) -> DataFrame:
    """Normalise each channel of ``tensor`` with a fixed mean and standard deviation."""
    return df.withColumn("tensor", tensors.normalize_tensor(col("tensor"), mean, std))


def network_inputs(
    images: DataFrame,
    size: int = DEFAULT_IMAGE_SIZE,
    mean: Sequence[float] = CHANNEL_MEANS,
    std: Sequence[float] = CHANNEL_STDS,
) -> DataFrame:
    """Replace ``image`` with its resized and normalised ``tensor``."""
    return normalize_channels(images_to_tensors(resize_images(images, size)), mean, std)


def channel_statistics(
    images: DataFrame, by: Sequence[str] = (), mean: Sequence[float] = CHANNEL_MEANS
) -> DataFrame:
    """Compute each channel's pixel mean, population standard deviation and ``residual`` after subtracting ``mean``.

    Sums use exact decimals: a long would overflow, and rounding errors would give a single-colour
    dataset a non-zero standard deviation.
    """
    moments = images.select(
        *by, pixels.channel_moments(col("image")).alias("moments")
    ).select(*by, "moments.*")
    per_channel = moments.select(
        *by, "pixels", posexplode(arrays_zip("sums", "squares")).alias("index", "of")
    )
    totals = per_channel.groupBy(*by, "index").agg(
        F.sum("pixels").alias("pixels"),
        F.sum(col("of.sums").cast("decimal(20)")).alias("sum"),
        F.sum(col("of.squares").cast("decimal(20)")).alias("squares"),
    )
    pixel_count = col("pixels")
    pixel_sum = col("sum")
    channel_mean = pixel_sum.cast("double") / pixel_count
    return totals.select(
        *by,
        lit(list(CHANNELS))[col("index")].alias("channel"),
        "pixels",
        channel_mean.alias("mean"),
        (
            sqrt(pixel_count * col("squares") - pixel_sum * pixel_sum) / pixel_count
        ).alias("deviation"),
        (channel_mean - lit(list(mean))[col("index")]).alias("residual"),
    )
