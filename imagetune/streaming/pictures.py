"""Streaming jobs for image ingestion and classification.

Each job writes results and quarantined input to one table through Spark's file sink, whose commit log
guarantees exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from imagetune.functions import paths, pixels
from imagetune.functions.pixels import IMAGE_TYPE
from imagetune.model.network import DEFAULT_CLASS_NUM, DEFAULT_IMAGE_SIZE
from imagetune.model.weights import Model
from imagetune.operators.files import inspect_files
from imagetune.operators.images import resize_images
from imagetune.operators.inference import classify
from imagetune.sources import quarantine, storage
from imagetune.streaming import running

_RECORD_SCHEMA = (
    f"path string, label int, source_height int, source_width int, image {IMAGE_TYPE}, verdict string, content binary, "
    "status string, split string"
)
_PREDICTION_SCHEMA = f"image_id long, prediction int, confidence double, verdict string, content {IMAGE_TYPE}, status string"


def ingest_files(
    files_df: DataFrame,
    target: str,
    size: int = DEFAULT_IMAGE_SIZE,
    class_num: int = DEFAULT_CLASS_NUM,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate incoming files by path, then label, decode, resize and write them by split for training."""
    inspected_df = inspect_files(
        running.deduplicate_stream(files_df.select("path", "content"), ["path"]),
        class_num,
        "quarantine",
    )
    enriched_df = inspected_df.withColumns(
        {
            "split": paths.extract_split(col("path")),
            "source_height": col("image.height"),
            "source_width": col("image.width"),
        }
    )
    writer = quarantine.with_status(
        resize_images(enriched_df, size)
    ).writeStream.partitionBy("status", "split")
    sink = writer.format("parquet").options(
        path=f"{target}/records",
        maxRecordsPerFile=storage.rows_per_file(3 * size * size),
    )
    return running.start(files_df.sparkSession, sink, target, trigger_interval)


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of :func:`ingest_files`.

    Use ``quarantine.filter_accepted`` or ``quarantine.filter_quarantined`` to select rows by status.
    """
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{target}/records")


def classify_images(
    images_df: DataFrame, model: Model, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write one prediction per incoming ``image_id``. Invalid images are quarantined in the ``content`` column.

    Images are classified before deduplication, so only the small result rows are shuffled.
    """
    verdict = (
        when(pixels.is_valid_image(col("image")), quarantine.OK)
        .otherwise("unsound")
        .alias("verdict")
    )
    status_df = quarantine.with_status(
        images_df.select("image_id", "image", verdict, col("image").alias("content"))
    )
    predictions_df = classify(status_df, model).select(
        "image_id", "prediction", "confidence", "verdict", "content", "status"
    )
    deduplicated_df = running.deduplicate_stream(predictions_df, ["image_id"])
    sink = (
        deduplicated_df.writeStream.partitionBy("status")
        .format("parquet")
        .option("path", f"{target}/predictions")
    )
    return running.start(images_df.sparkSession, sink, target, trigger_interval)


def read_predictions(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of :func:`classify_images`, including both accepted and quarantined rows."""
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{target}/predictions")
