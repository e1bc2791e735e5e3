"""Named queries that create weights and apply saved models. Each ``*_SQL`` is the equivalent DuckDB query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, transform, when

from imagetune.functions import paths
from imagetune.functions.numbers import array_sum
from imagetune.jobs import models, scoring
from imagetune.model.network import networks_from_table
from imagetune.model.weights import Model
from imagetune.operators import evaluation, gradients, inference, weights
from imagetune.operators.images import is_usable
from imagetune.plans import inputs
from imagetune.sources import snapshots
from imagetune.sources.storage import new_scratch_path
from imagetune.sources.tables import deduplicate_scan, read_table


def _load_slim_model(
    spark: SparkSession, sf_dir: str, name: str, precision: str = "double"
) -> Model:
    return inputs.load_saved_model(spark, sf_dir, "vgg16_slim", name, precision)


def init_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialise and save weights for the full VGG16, and return summary statistics for each saved parameter."""
    networks = read_table(spark, sf_dir, "network_layers")
    return weights.describe_weights(
        models.write_fresh_weights(
            spark, new_scratch_path(spark, "weights"), "vgg16", networks=networks
        )
    )


def transfer_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot's weights, replaced by pretrained values wherever the layer names match."""
    target, source = (
        inputs.saved_weights(spark, sf_dir, name)
        for name in ("slim_epoch1", "slim_pretrained")
    )
    return weights.transfer_weights(target, source).weights.select(
        "layer", "param", "chunk", "shape", "origin", "vals"
    )


TRANSFERRED_WEIGHTS_SQL = """
SELECT layer, param, chunk, own.shape, CASE WHEN other.vals IS NULL THEN 'kept' ELSE 'pretrained' END AS origin,
       coalesce(other.vals, own.vals) AS vals
FROM (SELECT * FROM saved_weights WHERE model = 'slim_epoch1' AND kind = 'model') own
LEFT JOIN (SELECT * FROM saved_weights WHERE model = 'slim_pretrained' AND kind = 'model') other
    USING (layer, param, chunk)
"""


def import_pretrained_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import exported arrays into the full VGG16, and compute checksums for each saved pretrained chunk."""
    files_df = read_table(spark, sf_dir, "weight_files").filter(
        col("path").rlike(r"^vgg16_pretrained/[^/]*\z")
    )
    source = deduplicate_scan(files_df, "path")
    networks = read_table(spark, sf_dir, "network_layers")
    saved_df = models.import_weights(
        spark, source, new_scratch_path(spark, "import"), "vgg16", networks=networks
    ).weights
    is_pretrained = col("origin") == "pretrained"
    position_weighted = transform(
        "vals", lambda value, index: value.cast("double") * (index + 1)
    )
    return saved_df.select(
        "layer",
        "param",
        "chunk",
        "shape",
        when(is_pretrained, "pretrained").otherwise("fresh").alias("origin"),
        size("vals").alias("n_values"),
        when(is_pretrained, array_sum(col("vals"))).alias("value_sum"),
        when(is_pretrained, array_sum(position_weighted)).alias("value_moment"),
    )


def extract_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pretrained convolutional features of each well-formed image to a table, and read them back."""
    backbone = inputs.network(spark, sf_dir, "vgg16_slim").up_to("flatten")
    model = Model.from_table(
        backbone, inputs.saved_weights(spark, sf_dir, "slim_pretrained"), "double"
    )
    return models.write_features(
        inputs.sound_images(spark, sf_dir).select("image_id", "image"),
        model,
        new_scratch_path(spark, "features"),
    )


def classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted class and the top-5 classes for each well-formed image."""
    predictions_df = inference.classify(
        inputs.sound_images(spark, sf_dir),
        _load_slim_model(spark, sf_dir, "slim_epoch2"),
    )
    return predictions_df.select("image_id", "prediction", "top_classes", "top_probs")


def batch_gradient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean loss over the training set and the gradient magnitude for each parameter."""
    gradient = gradients.batch_gradient(
        inputs.read_usable_images(spark, sf_dir, "train"),
        _load_slim_model(spark, sf_dir, "slim_epoch1"),
    )
    return gradients.describe_gradient(gradient)


def dead_unit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report activation statistics for each channel and unit on the validation images, and flag dead units."""
    return inference.unit_activity(
        inputs.sound_images(spark, sf_dir, "valid"),
        _load_slim_model(spark, sf_dir, "slim_epoch2"),
    )


def evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a saved model's top-1 and top-5 accuracy on the decoded test images."""
    return evaluation.evaluate(
        inputs.read_usable_images(spark, sf_dir, "test"),
        _load_slim_model(spark, sf_dir, "slim_epoch2"),
    )


def select_best_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each trained snapshot on the validation images, and flag the best one per network."""
    snapshot_rows = (
        read_table(spark, sf_dir, "saved_models").filter(col("epoch") > 0).collect()
    )
    networks = networks_from_table(
        read_table(spark, sf_dir, "network_layers"),
        (row.network for row in snapshot_rows),
    )
    candidates = {
        row.model: Model.from_table(
            networks[row.network],
            inputs.saved_weights(spark, sf_dir, row.model),
            "double",
        )
        for row in sorted(snapshot_rows, key=lambda row: (row.epoch, row.model))
    }
    ranked_df = evaluation.select_best(
        inputs.read_usable_images(spark, sf_dir, "valid"), candidates
    )
    return ranked_df.select(
        "model", "network", "total", "top1_correct", "top5_correct", "mean_loss", "best"
    )


def compare_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per class, the test predictions that improved or regressed from the epoch 1 to the epoch 2 snapshot."""
    baseline, candidate = (
        _load_slim_model(spark, sf_dir, name) for name in ("slim_epoch1", "slim_epoch2")
    )
    return evaluation.compare_models(
        inputs.read_usable_images(spark, sf_dir, "test"), baseline, candidate
    )


def sampled_accuracy_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate a saved model's accuracy on each split from a random sample of 1,000 images."""
    images_df = inputs.read_decoded_images(spark, sf_dir, *paths.SPLITS).filter(
        is_usable()
    )
    return evaluation.estimate_accuracy(
        images_df, _load_slim_model(spark, sf_dir, "slim_epoch2"), "image_id", "split"
    )


def evaluate_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a snapshot's top-1 and top-5 accuracy on the image files in the test folders."""
    snapshot = snapshots.save_model(
        spark,
        _load_slim_model(spark, sf_dir, "slim_epoch2", "float"),
        new_scratch_path(spark, "model"),
    )
    return scoring.evaluate_folder(
        spark, inputs.files(spark, sf_dir, "test"), snapshot, on_error="quarantine"
    )


def accuracy_by_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a saved model on the validation and test folders of each collection."""
    holdout_df = inputs.files(spark, sf_dir, "valid", "test").withColumn(
        "split", paths.extract_split(col("path"))
    )
    totals_df = scoring.evaluate_by_group(
        spark,
        holdout_df,
        _load_slim_model(spark, sf_dir, "slim_epoch2", "float"),
        ["collection", "split"],
    )
    return totals_df.select(
        "collection", "split", "total", "rejected", "top1_correct", "top5_correct"
    )


def predict_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a saved model's prediction for every image file, labelled or not."""
    model = _load_slim_model(spark, sf_dir, "slim_epoch2", "float")
    predictions_df = scoring.predict_folder(
        spark,
        inputs.files(spark, sf_dir),
        model,
        "slim_epoch2",
        new_scratch_path(spark, "predictions"),
    )
    return predictions_df.select("path", "label", "prediction", "confidence")
