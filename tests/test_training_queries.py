"""Tests for the named training queries, using brute force for exact results and held-out accuracy otherwise."""

import math

import numpy as np
import pytest
from imagetune.model.sgd import SgdConfig
from imagetune.plans import files, inputs, training
from imagetune.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_rows

FINE_TUNING_SGD = SgdConfig(
    learning_rate=0.0001, weight_decay=0.0001, momentum=0.8, nesterov=True
)


@pytest.fixture(scope="module")
def rows(tables):
    return brute_force.read_images(tables, "train")


@pytest.fixture(scope="module")
def quarter(rows):
    return 16 * math.ceil(len(rows) / 64)


@pytest.fixture(scope="module")
def softmax(spark, tables):
    network = inputs.network(spark, tables, "softmax")
    return network, {
        name: np.zeros(shape) for name, shape in network.parameters.items()
    }


@pytest.fixture(scope="module")
def small(spark, tables):
    return inputs.network(spark, tables, "cnn_small")


def test_training_from_zero_weights(spark, tables, rows, quarter, softmax):
    final_weights = brute_force.train(
        *softmax, rows, SgdConfig(0.0001), quarter, [1, 2]
    )[-1].weights
    expected = zip(
        range(1, 258),
        final_weights["fc8_classes", "bias"],
        final_weights["fc8_classes", "weight"].tolist(),
    )
    assert_rows(training.train(spark, tables), list(expected))


def test_training_with_stepped_learning_rate(spark, awkward, softmax):
    rows = brute_force.read_images(awkward, "train")
    updates = brute_force.train(
        *softmax,
        rows,
        SgdConfig(0.001, 0.01, 0.0001, 0.9, 0.5),
        len(rows),
        range(1, 23)
    )
    assert updates[0].loss == pytest.approx(math.log(257))
    assert_rows(
        training.train_stepped_rate(spark, awkward),
        [
            (u.epoch, u.rate, u.loss, brute_force.compute_norm(u.weights))
            for u in updates
        ],
    )


def test_validation_after_every_epoch(spark, tables, rows, small):
    initial_weights = brute_force.read_weights(tables, "small_epoch1")
    expected = []
    for update in brute_force.train(
        small, initial_weights, rows, SgdConfig(0.0001), len(rows), [1, 2, 3]
    ):
        _, ranks, losses = brute_force.evaluate(
            small, update.weights, brute_force.read_images(tables, "valid")
        )
        expected.append(
            (
                update.epoch,
                update.loss,
                len(ranks),
                losses.mean(),
                int((ranks == 1).sum()),
                int((ranks <= 5).sum()),
            )
        )
    assert_rows(training.train_with_validation(spark, tables), expected)


def test_fine_tuning_updates_every_layer(spark, tables, rows, quarter, small):
    pretrained_weights = brute_force.read_weights(tables, "small_pretrained")
    initial_weights = {
        name: pretrained_weights.get(name, np.zeros(shape))
        for name, shape in small.parameters.items()
    }
    final_weights = brute_force.train(
        small, initial_weights, rows, FINE_TUNING_SGD, quarter, [1, 2]
    )[-1].weights
    expected = [
        (
            *name,
            name in pretrained_weights,
            np.linalg.norm(final_weights[name]),
            np.linalg.norm(final_weights[name] - initial_weights[name]),
        )
        for name in initial_weights
    ]
    assert all(row[-1] > 0 for row in expected)
    assert_rows(training.fine_tune(spark, tables), expected)


def test_resumed_training_uses_saved_velocity(spark, tables, rows, small):
    initial_weights, velocity = (
        brute_force.read_weights(tables, "small_epoch2", kind)
        for kind in ("model", "velocity")
    )
    [metadata] = (
        row
        for row in brute_force.read_rows(tables, "saved_models")
        if row["model"] == "small_epoch2"
    )
    sgd = SgdConfig(**{option: metadata[option] for option in vars(SgdConfig())})
    updates = brute_force.train(
        small,
        initial_weights,
        rows,
        sgd,
        len(rows),
        [3, 4, 5],
        velocity,
        metadata["iteration"],
    )
    expected = [
        (
            u.epoch,
            u.iteration,
            u.loss,
            brute_force.compute_norm(u.weights, initial_weights),
            brute_force.compute_norm(u.velocity),
        )
        for u in updates
    ]
    assert_rows(training.resume_training(spark, tables), expected)


def test_resumed_run_logs_same_metrics_as_uninterrupted_run(
    spark, tables, rows, quarter, small
):
    updates = brute_force.train(
        small,
        brute_force.read_weights(tables, "small_epoch1"),
        rows,
        FINE_TUNING_SGD,
        quarter,
        [1, 2, 3],
    )
    assert_rows(
        training.restart_after_stop(spark, tables),
        [(u.iteration, u.epoch, u.images, u.loss) for u in updates],
    )


def test_each_launch_reports_only_its_own_metrics(spark, tables, rows, quarter, small):
    initial_weights = brute_force.read_weights(tables, "small_epoch1")
    first_updates = brute_force.train(
        small, initial_weights, rows, FINE_TUNING_SGD, quarter, [1, 2, 3]
    )
    second_updates = brute_force.train(
        small, first_updates[-1].weights, rows, FINE_TUNING_SGD, 2 * quarter, [1, 2]
    )
    validation_rows = brute_force.read_images(tables, "valid")
    expected = []
    launches = [
        (first_updates, quarter, (1, 2, 3)),
        (second_updates, 2 * quarter, (1, 2)),
        (first_updates, quarter, (2,)),
    ]
    for launch, (updates, batch_size, epochs) in enumerate(launches, 1):
        for epoch_updates in (
            [update for update in updates if update.epoch == epoch] for epoch in epochs
        ):
            train_loss = sum(
                update.loss * update.images for update in epoch_updates
            ) / len(rows)
            valid_loss = brute_force.evaluate(
                small, epoch_updates[-1].weights, validation_rows
            )[2].mean()
            expected.append(
                (
                    launch,
                    epoch_updates[-1].epoch,
                    batch_size,
                    epoch_updates[-1].iteration,
                    len(rows),
                    train_loss,
                    valid_loss,
                )
            )
    assert_rows(training.keep_launches_apart(spark, tables), expected)


def test_each_sweep_config_matches_standalone_training(spark, tables, rows, softmax):
    validation_rows = brute_force.read_images(tables, "valid")
    results = []
    for learning_rate in (0.00001, 0.0001, 0.001):
        for momentum in (0.0, 0.9):
            final_weights = brute_force.train(
                *softmax,
                rows,
                SgdConfig(learning_rate, momentum=momentum),
                len(rows),
                range(1, 6)
            )[-1].weights
            results.append(
                (
                    learning_rate,
                    momentum,
                    *(
                        brute_force.evaluate(softmax[0], final_weights, split_rows)[
                            2
                        ].mean()
                        for split_rows in (rows, validation_rows)
                    ),
                )
            )
    best_result = min(results, key=lambda result: result[3])
    assert_rows(
        training.learning_rate_sweep(spark, tables),
        [(*result, result is best_result) for result in results],
    )


def test_hyperparameter_search_evaluates_only_best_trial_on_test_set(
    spark, tables, rows
):
    trials = training.search_fine_tune_options(spark, tables).collect()
    [best_trial] = (trial for trial in trials if trial.chosen)
    assert (
        best_trial.valid_top1 == max(trial.valid_top1 for trial in trials)
        and best_trial.test_top1 >= 0.3
    )
    assert all(
        trial.train_images == len(rows) and (trial.test_top1 is None) != trial.chosen
        for trial in trials
    )


def test_pretrained_weights_outperform_random_initialisation(spark, tables):
    predictions = training.pretrained_versus_fresh(spark, tables).collect()
    assert len(predictions) == 2 * len(brute_force.read_images(tables, "test"))
    assert all(
        0 <= row.loss < math.inf
        and (row.label_rank == 1) == (row.prediction == row.label)
        for row in predictions
    )
    pretrained_top5_hits, random_init_top5_hits = (
        sum(row.label_rank <= 5 for row in predictions if row.variant == variant)
        for variant in ("pretrained", "fresh")
    )
    assert pretrained_top5_hits > 2 * random_init_top5_hits


def test_accuracy_improves_with_more_training_images(spark, tables, rows):
    learning_curve = sorted(
        training.accuracy_by_training_share(spark, tables).collect()
    )
    assert [point.train_images for point in learning_curve] == [
        math.ceil(len(rows) * percent / 100) for percent in (10, 30, 100)
    ]
    assert (
        learning_curve[0].top1_accuracy < learning_curve[2].top1_accuracy
        and learning_curve[2].top1_accuracy >= 0.3
    )


def test_new_head_classifies_held_out_images(spark, tables):
    predictions = training.train_head_on_features(spark, tables).collect()
    assert sorted(row.image_id for row in predictions) == sorted(
        row[0] for row in brute_force.read_images(tables, "test")
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    assert np.mean([row.prediction == row.label for row in predictions]) >= 0.45


@pytest.fixture(scope="module")
def usable_files(spark, tables):
    return {
        row.path: row.split
        for row in files.validate_image_folders(spark, tables).collect()
        if row.verdict == "ok"
    }
