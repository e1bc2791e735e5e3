"""End-to-end job that splits an archive of class folders, trains a model, and evaluates the saved model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from imagetune import session
from imagetune.functions.paths import SPLITS
from imagetune.jobs import datasets
from imagetune.jobs.training import InitConfig, train_and_save
from imagetune.operators import evaluation, metrics
from imagetune.operators.sampling import (
    DEFAULT_TEST_SIZE,
    DEFAULT_VALID_SIZE,
    Percentage,
)
from imagetune.sources import snapshots, splits
from imagetune.sources.files import FileSource
from imagetune.training.batches import Schedule
from imagetune.training.recording import OutputConfig


def split_train_and_test(
    spark: SparkSession,
    source: FileSource,
    outputs: OutputConfig,
    run_name: str = "run",
    init_config: InitConfig = InitConfig(),
    schedule: Schedule = Schedule(),
    valid_size: int | Percentage = DEFAULT_VALID_SIZE,
    test_size: int | Percentage = DEFAULT_TEST_SIZE,
    on_error: str = "fail",
) -> DataFrame:
    """Split the dataset, train a model, and return one summary row per split.

    Each row has the number of ``files``, the number of usable ``images``, and the final model's accuracy on them.
    Each stage reads the previous stage's persisted output, so the metrics reflect the saved model.
    """
    run = init_config.run(spark, run_name, schedule.seed)
    run_dir = outputs.run_folder(run_name)
    files_df = datasets.prepare_splits(
        spark, source, f"{run_dir}/splits", valid_size, test_size, schedule.seed
    )
    sources = {
        name: splits.read_split(
            spark, f"{run_dir}/splits", datasets.STORED_FILE_SCHEMA, name
        )
        for name in SPLITS
    }
    split_dfs = datasets.ingest_folders(
        spark, sources, run.model.network, f"{run_dir}/pictures", on_error
    )

    result = train_and_save(
        split_dfs["train"], run, schedule, outputs, split_dfs["valid"]
    )

    images_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("split", lit(name)) for name, df in split_dfs.items()),
    )
    evaluated_df = evaluation.evaluate_images(
        images_df, snapshots.load_model(spark, result.model_path)
    )
    accuracy_df = metrics.summarize_metrics(evaluated_df, ["split"]).withColumnRenamed(
        "total", "images"
    )
    split_names_df = session.create_local_df(
        spark, [(name,) for name in SPLITS], "split string"
    )
    file_counts_df = files_df.groupBy("split").agg(count("*").alias("files"))
    report_df = split_names_df.join(file_counts_df, "split", "left").join(
        accuracy_df, "split", "left"
    )
    return report_df.fillna(0, ["files", "images"]).select(
        "split", "files", "images", "top1_accuracy", "top5_accuracy"
    )
