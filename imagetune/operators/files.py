"""Decode and label image files. Input DataFrames have ``path`` and ``content`` columns, with one row per path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    regexp_extract,
    try_divide,
    when,
)

from imagetune.functions import decoding, paths, pixels
from imagetune.functions.errors import raise_error, should_fail
from imagetune.model.network import DEFAULT_CLASS_NUM, DEFAULT_IMAGE_SIZE
from imagetune.sources.quarantine import OK
from imagetune.sources.storage import truncate_lineage

# Verdicts for files that a directory listing would omit; these never fail a job.
IGNORED_VERDICTS = ("hidden", "unread", "empty")


def filter_class_files(
    files: DataFrame, pattern: str = paths.CLASS_FOLDER_PATTERN
) -> DataFrame:
    """Keep the files under a class folder and add ``class_no``, ``class_name`` and ``in_folder``.

    ``in_folder`` is false when only the file name matches the class folder pattern.
    """
    class_no, class_name, separator = (
        regexp_extract("path", pattern, group) for group in (1, 2, 3)
    )
    matched_df = files.filter(paths.in_class_folder(col("path"), pattern))
    return matched_df.withColumns(
        {
            "class_no": class_no.try_cast("int"),
            "class_name": class_name,
            "in_folder": separator == "/",
        }
    )


def label_from_path(
    files: DataFrame, pattern: str = paths.LABELLED_FILE_PATTERN, on_error: str = "fail"
) -> DataFrame:
    """Add a ``label`` column parsed from each file name.

    A name without a label fails the job, or yields null with ``on_error="null"``.
    """
    label = paths.extract_label(col("path"), pattern)
    if should_fail(on_error, "null"):
        label = coalesce(label, raise_error("No label in the name of", col("path")))
    return files.withColumn("label", label)


def inspect_files(
    files: DataFrame, class_num: int | None = DEFAULT_CLASS_NUM, on_error: str = "fail"
) -> DataFrame:
    """Validate each file and add its ``label``, decoded ``image`` and ``verdict``.

    The verdict is the first match among ``hidden``, ``unread``, ``empty``, ``misnamed``, ``bad_label``
    and ``undecodable``, or ``ok`` if none apply. Label validation is skipped if ``class_num`` is None. An invalid
    file fails the job unless its verdict is in ``IGNORED_VERDICTS`` or ``on_error="quarantine"`` keeps it for
    quarantining downstream. A valid image that is too large for a row always fails the job.
    """
    path = col("path")
    content = col("content")
    label = col("label")
    rejection_reason = (
        when(paths.is_hidden(path), "hidden")
        .when(content.isNull(), "unread")
        .when(length(content) == 0, "empty")
    )
    if class_num is not None:
        rejection_reason = rejection_reason.when(label.isNull(), "misnamed").when(
            ~label.between(1, class_num), "bad_label"
        )
    labelled_df = label_from_path(files, on_error="null").withColumn(
        "verdict", rejection_reason
    )

    verdict = col("verdict")
    decoded = col("_decoded")
    # Wrap the decoder in explode() so Catalyst does not inline it into every filter that depends on its result.
    decode_expr = explode(
        array(decoding.decode(files.sparkSession, when(verdict.isNull(), content)))
    )
    too_large_error = raise_error(
        "Too large for a row, at",
        decoded["width"],
        "by",
        decoded["height"],
        "pixels:",
        path,
    )
    decode_verdict = (
        when(decoded.isNull(), "undecodable")
        .when(decoded["data"].isNull(), too_large_error)
        .otherwise(OK)
    )
    final_verdict = coalesce(verdict, decode_verdict)
    if should_fail(on_error, "quarantine"):
        final_verdict = when(
            final_verdict.isin(OK, *IGNORED_VERDICTS), final_verdict
        ).otherwise(raise_error("Cannot use", final_verdict, "file", path))
    decoded_df = labelled_df.select("*", decode_expr.alias("_decoded"))
    return decoded_df.withColumns(
        {"verdict": final_verdict, "image": pixels.image_struct(path, decoded)}
    ).drop("_decoded")


def scan_images(files: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decode visible files into an ``image`` column of interleaved BGR bytes, without validating labels.

    A file that is not a complete JPEG, PNG or BMP image fails the job, or is dropped with ``on_error="drop"``.
    """
    inspected_df = inspect_files(
        files, None, "fail" if should_fail(on_error, "drop") else "quarantine"
    )
    return inspected_df.filter(col("verdict") == OK).select(*files.columns, "image")


def class_balance(files: DataFrame, class_num: int = DEFAULT_CLASS_NUM) -> DataFrame:
    """Report each class's file count per split and its share of the training set.

    ``untrained`` flags classes that have validation or test files but no training files.
    """
    labelled_df = files.select(
        paths.extract_label(col("path")).alias("label"),
        paths.extract_split(col("path")).alias("split"),
    )
    counts_df = labelled_df.groupBy("label").agg(
        *(
            count_if(col("split") == split).alias(f"{split}_files")
            for split in paths.SPLITS
        )
    )
    classes_df = files.sparkSession.range(1, class_num + 1, numPartitions=1).select(
        col("id").cast("int").alias("label")
    )
    balance_df = truncate_lineage(classes_df.join(counts_df, "label", "left").fillna(0))
    total_train_count = balance_df.agg(F.sum("train_files")).scalar()
    train_count = col("train_files")
    holdout_count = col("valid_files") + col("test_files")
    return balance_df.withColumns(
        {
            "train_share": try_divide(train_count, total_train_count),
            "untrained": (train_count == 0) & (holdout_count > 0),
        }
    )


def shape_profile(
    files: DataFrame, by: str | Column, target_size: int = DEFAULT_IMAGE_SIZE
) -> DataFrame:
    """Summarize image counts, bytes and dimensions by group, format and channel count.

    ``enlarged`` counts the images that would be upscaled when resized to ``target_size``.
    """
    height = col("image.height")
    width = col("image.width")
    images_df = scan_images(files, on_error="drop").withColumn(
        "format", decoding.detect_image_format(col("content"))
    )
    return images_df.groupBy(
        by, "format", col("image.nchannels").alias("nchannels")
    ).agg(
        count("*").alias("images"),
        F.sum(length("content")).alias("bytes"),
        F.min(least(height, width)).alias("min_side"),
        F.max(greatest(height, width)).alias("max_side"),
        avg(width / height).alias("mean_aspect"),
        count_if(least(height, width) < target_size).alias("enlarged"),
    )
