"""Tests that checkpoints and reports are isolated between launches that share a run name."""

import pytest

from imagetune.jobs.training import InitConfig, train_and_save
from imagetune.model.sgd import Optimiser, SgdConfig
from imagetune.sources import snapshots
from imagetune.training.batches import Schedule
from imagetune.training.loop import train
from imagetune.training.recording import EVERY_EPOCH, OutputConfig
from imagetune.training.steps import Run
from tests import pictures
from tests.comparing import assert_arrays, assert_rows

SGD = SgdConfig(learning_rate=0.01)
REPORTED_FIELDS = "launch", "epoch", "iteration", "train_images", "batch_size"


def test_retrained_and_rolled_back_launches_report_only_their_lineage(spark, tmp_path):
    images_df = pictures.create_images_df(spark, pictures.make_examples(23))
    output_config = OutputConfig(str(tmp_path), EVERY_EPOCH, None)

    def launch_training(init_config, batch_size, max_epoch):
        return train_and_save(
            images_df,
            init_config.run(spark, "run"),
            Schedule(batch_size, max_epoch),
            output_config,
        )

    model = pictures.random_model(pictures.small_network())
    first = train_and_save(
        images_df,
        Run("run", model, Optimiser(SGD)),
        Schedule(8, max_epoch=2),
        output_config,
    )
    retrained = launch_training(
        InitConfig(model_snapshot=first.model_path, sgd=SGD), 16, 1
    )
    assert_rows(retrained.epochs().select(*REPORTED_FIELDS), [(2, 1, 2, 23, 16)])

    epoch1_snapshot = output_config.snapshot(spark, "run", launch=1, iteration=3)
    resumed = launch_training(
        InitConfig(model_snapshot=epoch1_snapshot, optimiser_snapshot=epoch1_snapshot),
        8,
        2,
    )
    assert (
        resumed.launch.number,
        resumed.launch.optimiser_snapshot,
        resumed.launch.first_iteration,
    ) == (3, epoch1_snapshot, 3)
    assert_rows(
        resumed.epochs().select(*REPORTED_FIELDS), [(1, 1, 3, 23, 8), (3, 2, 6, 23, 8)]
    )
    assert_rows(
        first.epochs().select(*REPORTED_FIELDS), [(1, 1, 3, 23, 8), (1, 2, 6, 23, 8)]
    )
    assert resumed.scalars.filter("tag = 'Loss'").count() == 6 + 2 + 3

    epoch2_snapshots = [
        output_config.snapshot(spark, "run", launch_number, 6)
        for launch_number in (1, 3)
    ]
    assert len(set(epoch2_snapshots)) == 2
    assert_arrays(
        *(snapshots.load_model(spark, path).weights.arrays for path in epoch2_snapshots)
    )
    with pytest.raises(FileNotFoundError, match="iteration 6"):
        output_config.snapshot(spark, "run", 2, 6)


def test_restart_ignores_checkpoints_from_unrelated_launches(spark, tmp_path):
    images_df = pictures.create_images_df(spark, pictures.make_examples(8))
    output_config = OutputConfig(str(tmp_path), EVERY_EPOCH, None)
    first = train_and_save(
        images_df,
        Run("run", pictures.random_model(pictures.small_network())),
        Schedule(8, 1),
        output_config,
    )
    retrain_config = InitConfig(model_snapshot=first.model_path)
    resume_config = retrain_config.or_last_checkpoint(spark, output_config, "run")
    for init_config, max_iteration in ((resume_config, 2), (retrain_config, 1)):
        train(
            images_df,
            init_config.run(spark, "run"),
            Schedule(4, max_iteration=max_iteration),
            output_config,
        )
        assert (
            retrain_config.or_last_checkpoint(spark, output_config, "run")
            == init_config
        )
