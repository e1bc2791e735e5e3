"""Named queries that train on ``decoded_images`` in double precision and build reports from the training log."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from imagetune.jobs import experiments
from imagetune.jobs.training import (
    InitConfig,
    TrainingResult,
    create_model,
    train_and_save,
)
from imagetune.model.sgd import Optimiser, SgdConfig
from imagetune.model.weights import Model
from imagetune.operators import history, weights
from imagetune.plans import inputs
from imagetune.plans.inputs import FINE_TUNING
from imagetune.sources import snapshots
from imagetune.sources.storage import new_scratch_path
from imagetune.training import loop
from imagetune.training.batches import BatchesPerEpoch, Schedule
from imagetune.training.recording import EVERY_EPOCH, OutputConfig
from imagetune.training.steps import Run

_FULL_BATCH = BatchesPerEpoch(1)
_FOUR_BATCHES = BatchesPerEpoch(4)

# With a zero-initialised classifier, 16 updates per epoch are enough to distinguish the configurations.
_TRIAL_SCHEDULE = Schedule(BatchesPerEpoch(16), max_epoch=2, even_ends=True)


def _outputs(
    spark: SparkSession,
    checkpoint_every: int | str | None = None,
    track_norms: bool = False,
) -> OutputConfig:
    return OutputConfig(
        new_scratch_path(spark, "training"),
        checkpoint_every,
        histogram_every=None,
        track_norms=track_norms,
    )


def _build_zero_softmax(spark: SparkSession, sf_dir: str) -> Model:
    network = inputs.network(spark, sf_dir, "softmax")
    return Model.from_table(
        network, weights.init_weights(spark, network, gain=0), "double"
    )


def _build_small_pretrained(spark: SparkSession, sf_dir: str) -> Model:
    pretrained_df = inputs.saved_weights(spark, sf_dir, "small_pretrained")
    return create_model(
        spark,
        inputs.network(spark, sf_dir, "cnn_small"),
        pretrained_df,
        precision="double",
    )


def train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a zero-initialised linear classifier on shuffled mini-batches, and return its bias and weights by class."""
    model = _build_zero_softmax(spark, sf_dir)
    [train_set] = inputs.prepare_training_splits(spark, sf_dir, model.network, "train")
    run = Run("softmax", model, Optimiser(SgdConfig(learning_rate=0.0001)))
    trained_model = train_and_save(
        train_set, run, Schedule(_FOUR_BATCHES, max_epoch=2), _outputs(spark)
    ).run.model
    return weights.classifier_rows(
        trained_model.weights.table(spark), trained_model.network.classifier
    )


def train_stepped_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train until the learning rate has stepped down, with learning rate decay, dampening and weight decay."""
    model = _build_zero_softmax(spark, sf_dir)
    [train_set] = inputs.prepare_training_splits(spark, sf_dir, model.network, "train")
    sgd = SgdConfig(
        learning_rate=0.001,
        learning_rate_decay=0.01,
        weight_decay=0.0001,
        momentum=0.9,
        dampening=0.5,
    )
    schedule = Schedule(_FULL_BATCH, max_epoch=22)
    outputs = _outputs(spark, track_norms=True)
    epochs_df = train_and_save(
        train_set, Run("stepped", model, Optimiser(sgd)), schedule, outputs
    ).epochs()
    return epochs_df.select(
        "epoch",
        col("learning_rate").alias("rate"),
        col("train_loss").alias("loss"),
        "weight_norm",
    )


def train_with_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a convolutional network, measuring validation loss and accuracy after every epoch."""
    model = inputs.load_saved_model(spark, sf_dir, "cnn_small", "small_epoch1")
    train_set, valid_set = inputs.prepare_training_splits(
        spark, sf_dir, model.network, "train", "valid"
    )
    run = Run("validated", model, Optimiser(SgdConfig(learning_rate=0.0001)))
    epochs_df = train_and_save(
        train_set, run, Schedule(_FULL_BATCH, max_epoch=3), _outputs(spark), valid_set
    ).epochs()
    return epochs_df.select(
        "epoch",
        "train_loss",
        "valid_images",
        "valid_loss",
        "top1_correct",
        "top5_correct",
    )


def fine_tune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune all layers of a pretrained network with a new classifier, and report the change in each parameter."""
    network = inputs.network(spark, sf_dir, "cnn_small")
    initial_df = weights.init_weights(spark, network, zero_classifier=True)
    transfer = weights.transfer_weights(
        initial_df, inputs.saved_weights(spark, sf_dir, "small_pretrained")
    )
    model = Model.from_table(network, transfer.weights, "double")
    [train_set] = inputs.prepare_training_splits(spark, sf_dir, network, "train")
    result = train_and_save(
        train_set,
        Run("tuned", model, Optimiser(FINE_TUNING)),
        Schedule(_FOUR_BATCHES, max_epoch=2),
        _outputs(spark),
    )
    changes_df = weights.compare_weights(
        result.run.model.weights.table(spark), model.weights.table(spark)
    )
    is_transferred = col("layer").isin(*transfer.transferred).alias("transferred")
    return changes_df.select(
        "layer", "param", is_transferred, col("norm").alias("final_norm"), "change_norm"
    )


def resume_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume training from the exact saved weights, velocity, options and counters through epoch 5."""
    model = inputs.load_saved_model(spark, sf_dir, "cnn_small", "small_epoch2")
    run = Run(
        "resumed",
        model,
        inputs.load_saved_optimiser(spark, sf_dir, "small_epoch2", model),
    )
    [train_set] = inputs.prepare_training_splits(spark, sf_dir, model.network, "train")
    outputs = _outputs(spark, EVERY_EPOCH, track_norms=True)
    epochs_df = train_and_save(
        train_set, run, Schedule(_FULL_BATCH, max_epoch=5), outputs
    ).epochs()
    return epochs_df.select(
        "epoch",
        "iteration",
        col("train_loss").alias("loss"),
        "change_norm",
        "velocity_norm",
    )


def restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a run mid-epoch, restart it using only its last checkpoint, and return the loss for each iteration."""
    model = inputs.load_saved_model(spark, sf_dir, "cnn_small", "small_epoch1")
    [train_set] = inputs.prepare_training_splits(spark, sf_dir, model.network, "train")
    run_name = "restarted"
    schedule = Schedule(_FOUR_BATCHES, max_epoch=3)
    outputs = _outputs(spark, checkpoint_every=3)
    init_config = InitConfig(
        model_snapshot=snapshots.save_model(
            spark, model, new_scratch_path(spark, "model")
        ),
        sgd=FINE_TUNING,
    )

    loop.train(
        train_set,
        init_config.run(spark, run_name),
        replace(schedule, max_iteration=5),
        outputs,
    )

    resumed_run = init_config.or_last_checkpoint(spark, outputs, run_name).run(
        spark, run_name
    )
    return (
        train_and_save(train_set, resumed_run, schedule, outputs)
        .iterations()
        .select("iteration", "epoch", "batch_images", "loss")
    )


def keep_launches_apart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, retrain the result and resume from the first checkpoint under one run name, reporting per launch."""
    model = inputs.load_saved_model(spark, sf_dir, "cnn_small", "small_epoch1")
    train_set, valid_set = inputs.prepare_training_splits(
        spark, sf_dir, model.network, "train", "valid"
    )
    run_name = "relaunched"
    outputs = _outputs(spark, EVERY_EPOCH)
    image_count = train_set.count()
    batch_size = _FOUR_BATCHES.size_for(image_count)

    def launch_training(
        schedule: Schedule, model_snapshot: str, optimiser_snapshot: str | None = None
    ) -> TrainingResult:
        init_config = InitConfig(
            model_snapshot=model_snapshot,
            optimiser_snapshot=optimiser_snapshot,
            sgd=FINE_TUNING,
        )
        return train_and_save(
            train_set, init_config.run(spark, run_name), schedule, outputs, valid_set
        )

    results = [
        launch_training(
            Schedule(batch_size, max_epoch=3),
            snapshots.save_model(spark, model, new_scratch_path(spark, "model")),
        )
    ]
    results.append(
        launch_training(
            Schedule(2 * batch_size, max_epoch=2), outputs.final_model(run_name)
        )
    )
    if image_count:
        first_checkpoint = outputs.snapshot(
            spark, run_name, launch=1, iteration=-(-image_count // batch_size)
        )
        results.append(
            launch_training(
                Schedule(batch_size, max_epoch=2), first_checkpoint, first_checkpoint
            )
        )
    reports = (
        history.epoch_report(outputs.history(spark, result.launch, inherited=False))
        for result in results
    )
    return reduce(DataFrame.union, reports).select(
        "launch",
        "epoch",
        col("batch_size").cast("int"),
        "iteration",
        "train_images",
        "train_loss",
        "valid_loss",
    )


def learning_rate_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train one linear classifier per learning rate and momentum, and select the best by validation loss."""
    model = _build_zero_softmax(spark, sf_dir)
    train_set, valid_set = inputs.prepare_training_splits(
        spark, sf_dir, model.network, "train", "valid"
    )
    sgd_configs = [
        SgdConfig(learning_rate=rate, momentum=momentum)
        for rate in (0.00001, 0.0001, 0.001)
        for momentum in (0.0, 0.9)
    ]
    results_df = experiments.sweep_by_loss(
        train_set,
        valid_set,
        model,
        sgd_configs,
        Schedule(_FULL_BATCH, max_epoch=5),
        _outputs(spark),
    )
    return results_df.select(
        "learning_rate", "momentum", "train_loss", "valid_loss", "best"
    )


def search_fine_tune_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune with three learning rates, select by validation accuracy, and test only the best model."""
    model = _build_small_pretrained(spark, sf_dir)
    splits = inputs.prepare_training_splits(
        spark, sf_dir, model.network, "train", "valid", "test"
    )
    sgd_configs = [
        replace(FINE_TUNING, learning_rate=rate) for rate in (0.00001, 0.0001, 0.001)
    ]
    results_df = experiments.search_by_accuracy(
        *splits, model, sgd_configs, _TRIAL_SCHEDULE, _outputs(spark)
    )
    return results_df.select(
        "learning_rate", "train_images", "valid_top1", "chosen", "test_top1"
    )


def pretrained_versus_fresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the same network with and without pretrained weights, and evaluate both on every test image."""
    pretrained_model = _build_small_pretrained(spark, sf_dir)
    initial_models = {
        "pretrained": pretrained_model,
        "fresh": create_model(spark, pretrained_model.network, precision="double"),
    }
    train_set, test_set = inputs.prepare_training_splits(
        spark, sf_dir, pretrained_model.network, "train", "test"
    )
    results_df = experiments.compare_initializations(
        train_set,
        test_set,
        initial_models,
        FINE_TUNING,
        _TRIAL_SCHEDULE,
        _outputs(spark),
    )
    return results_df.select(
        col("model").alias("variant"),
        col("id").alias("image_id"),
        "label",
        "prediction",
        "label_rank",
        "loss",
    )


def accuracy_by_training_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune on 10, 30 and 100 percent of the training set, to see whether more labelled images would help."""
    model = _build_small_pretrained(spark, sf_dir)
    train_set, test_set = inputs.prepare_training_splits(
        spark, sf_dir, model.network, "train", "test"
    )
    sgd = replace(FINE_TUNING, learning_rate=0.001)
    return experiments.learning_curve(
        train_set, test_set, model, [10, 30, 100], sgd, _TRIAL_SCHEDULE, _outputs(spark)
    )


def train_head_on_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train only the last layer of the pretrained deep network, and classify the test images."""
    images_df = inputs.read_usable_images(spark, sf_dir, "train", "test").select(
        "image_id", "label", "image", "split"
    )
    network = inputs.network(spark, sf_dir, "vgg16_slim")
    pretrained_df = inputs.saved_weights(spark, sf_dir, "slim_pretrained")
    return experiments.train_head_on_features(
        images_df, network, pretrained_df, new_scratch_path(spark, "head")
    )
