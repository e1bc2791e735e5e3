"""Named queries over the pixel data in ``decoded_images``. Each ``*_SQL`` constant is the DuckDB equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from imagetune.functions import pixels
from imagetune.jobs.datasets import write_resized_images
from imagetune.operators import images
from imagetune.plans import inputs
from imagetune.sources.splits import read_splits
from imagetune.sources.storage import new_scratch_path

VALID_IMAGES_SQL = """
SELECT DISTINCT image_id, split, label, image.height AS height, image.width AS width, image.nchannels AS depth,
       image.data AS data
FROM decoded_images
WHERE image.height > 0 AND image.width > 0 AND image.nchannels IN (1, 3, 4)
  AND octet_length(image.data) = image.height::HUGEINT * image.width * image.nchannels
"""

_COLOUR_VALUES_SQL = f"""
WITH bytes AS (
    SELECT * EXCLUDE (data), unnest(range(octet_length(data))) AS i,
           ('0x' || unnest(regexp_extract_all(hex(data), '..')))::INTEGER AS level
    FROM ({VALID_IMAGES_SQL})
), pixel AS (
    SELECT image_id, split, label, height, width, i // depth AS place, list(level ORDER BY i) AS levels
    FROM bytes GROUP BY ALL
)
SELECT image_id, split, label, height, width, place // width AS y, place % width AS x, c,
       (2 * coalesce(levels[c], levels[1]) * coalesce(levels[4], 255) + 255) // 510 AS level
FROM (SELECT *, unnest([1, 2, 3]) AS c FROM pixel)
"""


def _resized_values_sql(size: int) -> str:
    return f"""
    WITH spread_down AS (
        SELECT *, unnest(range(y * {size} // height, ((y + 1) * {size} - 1) // height + 1)) AS new_y
        FROM ({_COLOUR_VALUES_SQL})
    ), spread AS (
        SELECT *, unnest(range(x * {size} // width, ((x + 1) * {size} - 1) // width + 1)) AS new_x FROM spread_down
    )
    SELECT image_id, split, label, c, new_y, new_x,
           (2 * sum(level * (least((y + 1) * {size}, (new_y + 1) * height) - greatest(y * {size}, new_y * height))
                          * (least((x + 1) * {size}, (new_x + 1) * width) - greatest(x * {size}, new_x * width)))
            + any_value(height * width)) // (2 * any_value(height * width)) AS level
    FROM spread GROUP BY ALL
    """


def resize_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize valid images to VGG16's 224x224 colour input, and return their checksums and channel sums."""
    resized_df = images.resize_images(inputs.sound_images(spark, sf_dir))
    fingerprints_df = resized_df.withColumn(
        "fingerprint", pixels.fingerprint(col("image"))
    )
    channel_sums = (
        col("fingerprint.sums")[index].alias(f"sum_{channel}")
        for index, channel in enumerate("bgr")
    )
    return fingerprints_df.select(
        "image_id", col("fingerprint.md5").alias("pixels_md5"), *channel_sums
    )


def images_to_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid image to a three-channel float tensor without resizing."""
    return images.images_to_tensors(inputs.sound_images(spark, sf_dir)).select(
        "image_id", "tensor.*"
    )


IMAGE_TENSORS_SQL = f"""
SELECT image_id, [3, height, width] AS shape, list(level::FLOAT ORDER BY c, y, x) AS vals
FROM ({_COLOUR_VALUES_SQL}) GROUP BY image_id, height, width
"""


def normalize_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid image to a mean-centred 10x10 input tensor for the small network."""
    return images.network_inputs(inputs.sound_images(spark, sf_dir), size=10).select(
        "image_id", "label", "tensor.vals"
    )


NORMALIZED_TENSORS_SQL = f"""
SELECT image_id, label, list((level - [104, 117, 123][c])::FLOAT ORDER BY c, new_y, new_x) AS vals
FROM ({_resized_values_sql(10)}) GROUP BY image_id, label
"""


def channel_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute channel means and standard deviations per split to check the normalisation constants."""
    return images.channel_statistics(inputs.sound_images(spark, sf_dir), by=["split"])


CHANNEL_STATISTICS_SQL = f"""
SELECT split, ['B', 'G', 'R'][c] AS channel, count(*) AS pixels, avg(level) AS mean, stddev_pop(level) AS deviation,
       avg(level) - [104, 117, 123][c] AS residual
FROM ({_COLOUR_VALUES_SQL}) GROUP BY split, c
"""


def write_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize usable images to 36x36, write them by split, and summarise the output by split and label."""
    output_path = new_scratch_path(spark, "records")
    write_resized_images(
        inputs.read_usable_images(spark, sf_dir).select(
            "image_id", "label", "image", "split"
        ),
        36,
        output_path,
    )
    stored_df = read_splits(
        spark, output_path, f"image_id long, label int, image {pixels.IMAGE_TYPE}"
    )
    sums_df = stored_df.withColumn("sums", pixels.channel_moments(col("image"))["sums"])
    return sums_df.groupBy("split", "label").agg(
        count("*").alias("images"),
        F.min("image_id").alias("first_id"),
        F.max("image_id").alias("last_id"),
        F.sum(col("sums")[0] + col("sums")[1] + col("sums")[2]).alias("pixel_sum"),
    )


STORED_RECORDS_SQL = f"""
SELECT split, label, count(DISTINCT image_id) AS images, min(image_id) AS first_id, max(image_id) AS last_id,
       sum(level)::BIGINT AS pixel_sum
FROM ({_resized_values_sql(36)}) WHERE label BETWEEN 1 AND 257 GROUP BY split, label
"""
