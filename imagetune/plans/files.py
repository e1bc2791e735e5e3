"""Named queries over the ``image_files`` table. Each ``*_SQL`` constant is the DuckDB equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from imagetune.functions import paths, pixels, tensors
from imagetune.jobs import datasets
from imagetune.operators import files
from imagetune.operators.sampling import (
    DEFAULT_TEST_SIZE,
    DEFAULT_VALID_SIZE,
    Percentage,
)
from imagetune.plans import inputs
from imagetune.sources.storage import new_scratch_path
from imagetune.sources.tables import read_table

# Use the default split sizes, falling back to a percentage of the rows for small datasets.
VALID_SIZE = Percentage(16, at_most=DEFAULT_VALID_SIZE)
TEST_SIZE = Percentage(20, at_most=DEFAULT_TEST_SIZE)

_LABEL_SQL = (
    r"TRY_CAST(regexp_extract(path, '^.+/([0-9]{3})_[0-9]{4}\.jpg$', 1) AS INTEGER)"
)
_IN_CLASS_FOLDER_SQL = r"regexp_matches(path, '(?s)/[0-9]{3}\..')"


def filter_class_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List files still under a class folder, with the class parsed from the folder name."""
    files_df = (
        read_table(spark, sf_dir, "image_files").select("path", "length").distinct()
    )
    return files.filter_class_files(files_df).select(
        "path", "class_no", "class_name", "in_folder", "length"
    )


CLASS_FILES_SQL = rf"""
WITH matching AS (
    SELECT DISTINCT path, length, regexp_extract(path, '(?s)/([0-9]{{3}}\..+)', 1) AS rest
    FROM image_files WHERE {_IN_CLASS_FOLDER_SQL}
)
SELECT path, rest[1:3]::INTEGER AS class_no, split_part(rest[5:], '/', 1) AS class_name,
       contains(rest, '/') AS in_folder, length
FROM matching
"""


def label_from_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the class label from each file name, returning null if there is none."""
    return files.label_from_path(
        read_table(spark, sf_dir, "image_files").select("path").distinct(),
        on_error="null",
    )


PATH_LABELS_SQL = f"SELECT DISTINCT path, {_LABEL_SQL} AS label FROM image_files"


def class_balance_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count files per class in each unstratified split, and flag classes found only in the holdout sets."""
    return files.class_balance(
        read_table(spark, sf_dir, "image_files").select("path").distinct()
    )


CLASS_BALANCE_SQL = f"""
WITH placed AS (
    SELECT DISTINCT path, {_LABEL_SQL} AS label, split_part(path, '/', 3) AS split
    FROM image_files WHERE len(string_split(path, '/')) > 3
), counted AS (
    SELECT n::INTEGER AS label, count(*) FILTER (split = 'train') AS train_files,
           count(*) FILTER (split = 'valid') AS valid_files, count(*) FILTER (split = 'test') AS test_files
    FROM range(1, 258) classes(n) LEFT JOIN placed ON placed.label = n GROUP BY n
)
SELECT *, train_files / nullif(sum(train_files) OVER (), 0) AS train_share,
       train_files = 0 AND valid_files + test_files > 0 AS untrained
FROM counted
"""


def prepare_dataset_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the files from class folders into splits of exact size, and list the output with checksums."""
    splits_df = datasets.prepare_splits(
        spark,
        inputs.read_class_files(spark, sf_dir),
        new_scratch_path(spark, "splits"),
        VALID_SIZE,
        TEST_SIZE,
    )
    return splits_df.select("path", "split", md5("content").alias("content_md5"))


FILE_SPLITS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:split:' || path)) AS place,
           least(5000, 16 * count(*) OVER () // 100) AS n_valid, least(6000, 20 * count(*) OVER () // 100) AS n_test
    FROM (SELECT DISTINCT path, md5(content) AS content_md5 FROM image_files WHERE {_IN_CLASS_FOLDER_SQL})
)
SELECT path,
       CASE WHEN place <= n_valid THEN 'valid' WHEN place <= n_valid + n_test THEN 'test' ELSE 'train' END AS split,
       content_md5
FROM ranked
"""


def scan_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's dimensions, channel layout and channel means, dropping files that cannot be decoded."""
    images_df = files.scan_images(inputs.files(spark, sf_dir), on_error="drop")
    moments_df = images_df.withColumn(
        "moments", pixels.channel_moments(col("image"), apply_alpha=False)
    )
    channel_means = (
        (col("moments.sums")[index] / col("moments.pixels")).alias(f"mean_{channel}")
        for index, channel in enumerate("bgr")
    )
    return moments_df.select(
        "path",
        "image.height",
        "image.width",
        "image.nchannels",
        "image.mode",
        *channel_means,
    )


def validate_image_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every file before training, and quarantine those whose ``verdict`` is not ``ok``."""
    return datasets.validate_folders(
        spark, inputs.files(spark, sf_dir), new_scratch_path(spark, "verdicts")
    ).select("path", "split", "verdict")


def image_shape_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile image formats, channels and dimensions per collection to assess the effect of resizing."""
    return files.shape_profile(inputs.files(spark, sf_dir), by="collection")


def load_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all three splits as labelled, normalised 224x224 tensors, and return each tensor's shape and means."""
    files_df = inputs.files(spark, sf_dir, *paths.SPLITS)
    dataset_df = datasets.load_dataset(
        spark, files_df, quarantine_folder=new_scratch_path(spark, "quarantine")
    )
    summary_df = dataset_df.withColumn(
        "summary", tensors.summarize_tensor(col("tensor"))
    )
    return summary_df.select(
        "path", paths.extract_split(col("path")).alias("split"), "label", "summary.*"
    )
