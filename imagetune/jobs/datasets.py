"""Jobs that prepare image datasets for training.

A ``source`` is a directory tree, or a Parquet table or DataFrame of files. A misnamed or undecodable
file fails the job; with ``on_error="quarantine"`` it is instead quarantined with its ``verdict`` and content.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from imagetune.functions import paths, pixels
from imagetune.functions.pixels import CHANNEL_STDS, CHANNEL_MEANS
from imagetune.functions.randomness import DEFAULT_SEED
from imagetune.model.network import DEFAULT_CLASS_NUM, DEFAULT_IMAGE_SIZE, Network
from imagetune.operators.files import filter_class_files, inspect_files
from imagetune.operators.images import network_inputs, resize_images
from imagetune.operators.sampling import (
    DEFAULT_TEST_SIZE,
    DEFAULT_VALID_SIZE,
    Percentage,
    split_dataset,
)
from imagetune.sources import quarantine, splits
from imagetune.sources.files import FileSource, read_files

STORED_FILE_SCHEMA = "path string, content binary"


def prepare_splits(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    valid: int | Percentage = DEFAULT_VALID_SIZE,
    test: int | Percentage = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the files in class folders into train, valid and test sets, and return the written table.

    Full paths are preserved, so files with the same name in different folders do not collide. The source is unchanged.
    """
    class_files_df = filter_class_files(read_files(spark, source)).select(
        "path", "content"
    )
    splits.write_splits(
        split_dataset(class_files_df, "path", valid, test, seed), output_path
    )
    return splits.read_splits(spark, output_path, STORED_FILE_SCHEMA)


def validate_folders(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    num_classes: int = DEFAULT_CLASS_NUM,
) -> DataFrame:
    """Assign each file a ``verdict``, quarantine those unusable for training, and return the written table."""
    inspected_df = inspect_files(
        read_files(spark, source), num_classes, on_error="quarantine"
    )
    return quarantine.write_with_status(
        inspected_df.select(
            "path",
            paths.extract_split(col("path")).alias("split"),
            "verdict",
            "content",
        ),
        output_path,
    )


def load_dataset(
    spark: SparkSession,
    source: FileSource,
    size: int = DEFAULT_IMAGE_SIZE,
    num_classes: int = DEFAULT_CLASS_NUM,
    mean: Sequence[float] = CHANNEL_MEANS,
    deviation: Sequence[float] = CHANNEL_STDS,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Load labelled files as ``path``, ``label`` and a resized, normalised ``tensor``.

    Invalid files fail the job unless ``quarantine_folder`` is set. In that case a single pass writes them there along
    with the valid images, at their original size or ``size``, whichever is smaller, so no file is decoded twice.
    Tensors are many times larger, so they are computed lazily.
    """
    inspected_df = inspect_files(
        read_files(spark, source),
        num_classes,
        "quarantine" if quarantine_folder else "fail",
    )
    if quarantine_folder:
        image = col("image")
        is_oversized = length("image.data") > 3 * size * size
        capped_image = coalesce(
            pixels.resized(when(is_oversized, image), size), image
        ).alias("image")
        staged_df = inspected_df.select(
            "path", "label", capped_image, "verdict", "content"
        )
        valid_df = quarantine.filter_accepted(
            quarantine.write_with_status(
                staged_df, quarantine_folder, row_bytes=3 * size * size
            )
        )
    else:
        valid_df = inspected_df.filter(col("verdict") == quarantine.OK)
    return network_inputs(
        valid_df.select("path", "label", "image"), size, mean, deviation
    )


def ingest_folders(
    spark: SparkSession,
    sources: Mapping[str, FileSource],
    network: Network,
    output_path: str,
    on_error: str = "fail",
) -> dict[str, DataFrame]:
    """Label, decode, resize and write several named sources in one pass, and return the images by source name.

    Each DataFrame has ``id`` (the file path), ``label`` and ``image`` columns.
    """
    source_dfs = (
        read_files(spark, source).select("path", "content", lit(name).alias("split"))
        for name, source in sources.items()
    )
    inspected_df = inspect_files(
        reduce(DataFrame.unionByName, source_dfs), network.class_num, on_error
    )
    staged_df = quarantine.write_with_status(
        resize_images(inspected_df, network.image_size),
        output_path,
        ["split"],
        network.input_values,
    )
    images_df = quarantine.filter_accepted(staged_df).withColumnRenamed("path", "id")
    return {
        name: images_df.filter(col("split") == name).drop("split") for name in sources
    }


def write_resized_images(images_df: DataFrame, size: int, output_path: str) -> None:
    """Resize images and write them by ``split``, so later jobs can read a split without preprocessing it again."""
    splits.write_splits(
        resize_images(images_df, size), output_path, row_bytes=3 * size * size
    )


def stage_splits(
    images_df: DataFrame, size: int, split_names: Sequence[str], output_path: str
) -> list[DataFrame]:
    """Write resized images to ``output_path`` and read back the requested splits."""
    write_resized_images(images_df, size, output_path)
    schema = resize_images(images_df, size).drop("split").schema.toDDL()
    return [
        splits.read_split(images_df.sparkSession, output_path, schema, name)
        for name in split_names
    ]
