"""Named queries that split, sample and batch ``decoded_images``. Each ``*_SQL`` is the equivalent DuckDB query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from imagetune.functions.paths import SPLITS
from imagetune.operators import sampling
from imagetune.operators.images import is_usable
from imagetune.plans import inputs
from imagetune.plans.files import TEST_SIZE, VALID_SIZE
from imagetune.plans.images import VALID_IMAGES_SQL


def _labelled_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        inputs.read_decoded_images(spark, sf_dir).select("image_id", "label").distinct()
    )


def _usable_ids(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    return (
        inputs.read_decoded_images(spark, sf_dir, *splits)
        .filter(is_usable())
        .select("image_id", "split", "label")
        .distinct()
    )


def _split_ids_sql(n_valid: str, n_test: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (ORDER BY md5('123:split:' || image_id)) AS place, count(*) OVER () AS n
        FROM (SELECT DISTINCT image_id, label FROM decoded_images)
    )
    SELECT image_id, label,
           CASE WHEN place <= {n_valid} THEN 'valid' WHEN place <= {n_valid} + {n_test} THEN 'test' ELSE 'train' END
               AS new_split
    FROM ranked
    """


def split_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly re-split the images with fixed-size validation and test sets, using percentages for small datasets."""
    split_df = sampling.split_dataset(
        _labelled_ids(spark, sf_dir), "image_id", VALID_SIZE, TEST_SIZE
    )
    return split_df.withColumnRenamed("split", "new_split")


SPLIT_BY_SIZE_SQL = _split_ids_sql(
    "least(5000, 16 * n // 100)", "least(6000, 20 * n // 100)"
)


def split_by_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly re-split the images into exactly 16% validation, 20% test and the remainder for training."""
    split_df = sampling.split_dataset(
        _labelled_ids(spark, sf_dir),
        "image_id",
        sampling.Percentage(16),
        sampling.Percentage(20),
    )
    return split_df.withColumnRenamed("split", "new_split")


SPLIT_BY_PERCENTAGE_SQL = _split_ids_sql("16 * n // 100", "20 * n // 100")


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw nested samples of 10, 50 and 100 percent of the images in a single pass."""
    candidates_df = _labelled_ids(spark, sf_dir).select(
        explode(lit([10, 50, 100])).alias("percent"), "image_id", "label"
    )
    return sampling.sample_rows(candidates_df, "image_id", col("percent") / 100)


SAMPLES_SQL = """
SELECT DISTINCT * FROM (SELECT unnest([10, 50, 100]) AS "percent", image_id, label FROM decoded_images)
WHERE ('0x' || md5('123:sample:' || image_id)[1:13])::BIGINT / pow(16, 13) < "percent" / 100
"""


def shuffle_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shuffled position of each training image in each of two epochs."""
    epoch_images_df = _usable_ids(spark, sf_dir, "train").select(
        explode(lit([1, 2])).alias("epoch"), "image_id", "label"
    )
    return sampling.shuffle_rows(
        epoch_images_df, "image_id", epoch=col("epoch"), groups=["epoch"]
    )


EPOCH_POSITIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY epoch ORDER BY md5('123:epoch' || epoch || ':' || image_id)) - 1 AS position
FROM (SELECT unnest([1, 2]) AS epoch, image_id, label FROM ({VALID_IMAGES_SQL})
      WHERE split = 'train' AND label BETWEEN 1 AND 257)
"""


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle each split into batches of 16, and return each usable image's batch and position."""
    batched_df = sampling.assign_batches(
        _usable_ids(spark, sf_dir, *SPLITS), "image_id", groups=["split"]
    )
    return batched_df.select("image_id", "split", "batches", "batch_id", "pos")


BATCH_PLACES_SQL = f"""
SELECT image_id, split, (count(*) OVER (PARTITION BY split) + 15) // 16 AS batches,
       (row_number() OVER shuffled - 1) // 16 AS batch_id, ((row_number() OVER shuffled - 1) % 16)::INTEGER AS pos
FROM ({VALID_IMAGES_SQL}) WHERE split IN ('train', 'valid', 'test') AND label BETWEEN 1 AND 257
WINDOW shuffled AS (PARTITION BY split ORDER BY md5('123:epoch1:' || image_id))
"""
