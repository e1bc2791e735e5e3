"""Tests that training small networks matches the brute-force reference across partitioning, restarts and retries."""

import math
import re
from contextlib import closing
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, spark_partition_id, when

from imagetune import session
from imagetune.jobs import experiments
from imagetune.jobs.training import InitConfig, train_and_save
from imagetune.ml import ImageClassifier
from imagetune.model import weights
from imagetune.model.network import build_vgg
from imagetune.model.sgd import Optimiser, TrainingProgress, SgdConfig
from imagetune.operators import checkpoints, gradients, history
from imagetune.sources import snapshots, storage
from imagetune.sources.checkpoint_archive import CheckpointArchive
from imagetune.training import batches, steps
from imagetune.training.batches import BatchesPerEpoch, Schedule
from imagetune.training.loop import train, train_runs
from imagetune.training.recording import OutputConfig
from imagetune.training.steps import Run
from tests import brute_force, pictures
from tests.comparing import assert_arrays, assert_rows

SGD = SgdConfig(
    learning_rate=0.02,
    learning_rate_decay=0.1,
    weight_decay=0.01,
    momentum=0.8,
    dampening=0.2,
)
ROWS = pictures.make_examples(23)


@pytest.fixture
def images(spark):
    return pictures.create_images_df(spark, ROWS)


@pytest.fixture
def outputs(tmp_path):
    return OutputConfig(
        str(tmp_path / "out"), checkpoint_every=None, histogram_every=None
    )


def expected_updates(model, batch_size, epochs, sgd=SGD):
    return brute_force.train(
        model.network, model.weights.arrays, ROWS, sgd, batch_size, epochs
    )


def list_scratch_folders(spark, prefix):
    return {
        name
        for name in storage.list_names(spark, f"{storage.shared_root(spark)}/imagetune")
        if name.startswith(prefix)
    }


@pytest.mark.parametrize(
    "limits",
    [
        [],
        [(batches, "TASK_CACHE_BYTES", 6000), (batches, "MAX_SCANS_PER_EPOCH", 0)],
        [(batches, "TASK_CACHE_BYTES", 100), (batches, "MAX_SCANS_PER_EPOCH", 0)],
        [(batches, "TASK_CACHE_BYTES", 100)],
        [(batches, "MIN_TASK_MULTIPLY_ADDS", 1), (steps, "COLLECT_LIMIT_BYTES", 0)],
    ],
    ids=[
        "one cached segment",
        "several segments",
        "batches beyond the cache",
        "scans",
        "parts added on executors",
    ],
)
def test_training_matches_brute_force_for_each_execution_strategy(
    spark, images, outputs, monkeypatch, limits
):
    for limit in limits:
        monkeypatch.setattr(*limit)
    model = pictures.random_model(pictures.small_network())
    result = train_and_save(
        images, Run("run", model, Optimiser(SGD)), Schedule(10, max_epoch=2), outputs
    )

    updates = expected_updates(model, 10, [1, 2])
    assert_arrays(
        snapshots.load_model(spark, result.model_path).weights.arrays,
        updates[-1].weights,
    )
    iterations_df = result.iterations().select(
        "epoch", "iteration", "batch_images", "learning_rate", "loss"
    )
    assert_rows(
        iterations_df,
        [(u.epoch, u.iteration, u.images, u.rate, u.loss) for u in updates],
    )
    assert not list_scratch_folders(spark, "epoch")


def test_batch_size_follows_formula_and_only_last_two_batches_are_balanced():
    assert [
        BatchesPerEpoch(32).size_for(num_images)
        for num_images in (0, 512, 513, 600, 650, 6000)
    ] == [16, 16, 32, 32, 32, 192]
    assert Schedule(10).edges(21) == [0, 10, 20, 21]
    balanced_edges = [
        Schedule(10, even_ends=True).edges(21, images_done)
        for images_done in (0, 10, 16)
    ]
    assert balanced_edges == [[0, 10, 16, 21], [10, 16, 21], [16, 21]]


@pytest.mark.parametrize("exact_cuts", [batches.MAX_EXACT_CUTS, 0])
def test_image_data_is_shuffled_once_per_epoch(
    spark, images, monkeypatch, capsys, exact_cuts
):
    monkeypatch.setattr(batches, "MIN_TASK_MULTIPLY_ADDS", 1)
    monkeypatch.setattr(batches, "MAX_EXACT_CUTS", exact_cuts)
    loader = batches.BatchLoader(
        images, pictures.small_network(), Schedule(10, max_epoch=1, even_ends=True)
    )
    batch_sizes = []
    with closing(loader.batches(TrainingProgress())) as batch_iter:
        for batch in batch_iter:
            batch_sizes.append(batch.rows.count())
            batch.rows.explain()
            executed_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
            assert len(re.findall(r"\bExchange ", executed_plan)) == 1
    assert batch_sizes == [10, 7, 6]


def test_scanned_batch_is_repartitioned_evenly_when_input_splits_would_leave_cores_idle(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "TASK_CACHE_BYTES", 100)
    monkeypatch.setattr(session, "cores", lambda spark: 2)
    single_image_df = pictures.create_images_df(spark, ROWS[:1]).drop("id")
    images_df = spark.range(2000, numPartitions=3).crossJoin(broadcast(single_image_df))
    network = build_vgg("deep", pictures.NUM_CLASSES, 8, ((32, 32),), 16)
    with closing(
        batches.BatchLoader(images_df, network, Schedule(1000, max_epoch=1)).batches(
            TrainingProgress()
        )
    ) as batch_iter:
        partition_sizes = [
            [
                row["count"]
                for row in b.rows.groupBy(spark_partition_id()).count().collect()
            ]
            for b in batch_iter
        ]
    assert [(len(sizes), sum(sizes)) for sizes in partition_sizes] == [(2, 1000)] * 2
    assert max(map(max, partition_sizes)) < 560


def test_large_staged_batches_skip_cache_and_return_same_rows(images, monkeypatch):
    def collect_epoch():
        loader = batches.BatchLoader(
            images, pictures.small_network(), Schedule(10, max_epoch=1)
        )
        with closing(loader.batches(TrainingProgress())) as batch_iter:
            return zip(
                *[
                    (
                        b.segment.is_cached,
                        sorted(b.rows.select("dropout_key", "label").collect()),
                    )
                    for b in batch_iter
                ]
            )

    monkeypatch.setattr(batches, "TASK_CACHE_BYTES", 6000)
    monkeypatch.setattr(batches, "MAX_SCANS_PER_EPOCH", 0)
    cached_flags, expected = collect_epoch()
    assert cached_flags == (True, True, False)
    monkeypatch.setattr(batches, "MIN_BATCH_FILE_BYTES", 1000)
    assert tuple(collect_epoch()) == ((False, False, False), expected)


def test_training_matches_brute_force_when_weights_exceed_broadcast_limit(
    spark, images, outputs, monkeypatch
):
    monkeypatch.setattr(weights, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(gradients, "SHARD_CHUNKS", 2)
    monkeypatch.setattr(batches, "MIN_TASK_MULTIPLY_ADDS", 1)
    in_memory_model = pictures.random_model(pictures.small_network(hidden_units=110))
    init_config = InitConfig(
        model_snapshot=snapshots.save_model(
            spark, in_memory_model, f"{outputs.folder}/start"
        ),
        sgd=SGD,
    )
    outputs = replace(outputs, checkpoint_every=2, histogram_every=3, track_norms=True)
    existing_folders = list_scratch_folders(spark, "step")

    stopped_run = train(
        images, init_config.run(spark, "run"), Schedule(10, max_iteration=2), outputs
    )
    assert isinstance(stopped_run.model.weights, weights.StoredWeights)
    assert len(list_scratch_folders(spark, "step") - existing_folders) == 1
    monkeypatch.setattr(steps, "PARTS_PER_SHARD", 1)
    resumed_run = init_config.or_last_checkpoint(spark, outputs, "run").run(
        spark, "run"
    )
    result = train_and_save(
        images, resumed_run, Schedule(10, max_epoch=1), outputs, valid=images
    )

    *_, previous_update, last_update = expected_updates(in_memory_model, 10, [1])
    assert_arrays(result.run.model.weights.value, last_update.weights)
    assert_arrays(result.run.optimiser.velocity.value, last_update.velocity)
    norms = brute_force.compute_norm(last_update.weights), brute_force.compute_norm(
        last_update.weights, previous_update.weights
    )
    valid_loss = brute_force.evaluate(
        in_memory_model.network, last_update.weights, ROWS
    )[2].mean()
    assert_rows(
        result.epochs().select(
            "train_images", "weight_norm", "change_norm", "valid_loss"
        ),
        [(23, *norms, valid_loss)],
    )
    assert_rows(
        outputs.log(spark).histograms().groupBy("iteration").sum("n_values"),
        [(3, in_memory_model.network.n_values)],
    )


def test_resumed_run_with_dropout_matches_uninterrupted_run(
    spark, images, outputs, monkeypatch
):
    model = pictures.random_model(pictures.small_network(drop_rate=0.5))
    init_config = InitConfig(
        model_snapshot=snapshots.save_model(spark, model, f"{outputs.folder}/start"),
        sgd=SGD,
    )
    schedule = Schedule(8, max_epoch=2, seed=9)
    outputs = replace(outputs, checkpoint_every=2)
    baseline_result = train_and_save(
        images, init_config.run(spark, "unbroken"), schedule, outputs
    )

    monkeypatch.setattr(batches, "MIN_TASK_MULTIPLY_ADDS", 1)
    train(
        images,
        init_config.run(spark, "a/b"),
        replace(schedule, max_iteration=5),
        outputs,
    )
    [last_metadata_path] = Path(outputs.checkpoints("a/b")).glob(
        "*iteration-4/model.json"
    )
    last_metadata_path.unlink()
    resumed_run = replace(
        init_config.or_last_checkpoint(spark, outputs, "a/b"),
        sgd=SgdConfig(learning_rate=5),
    ).run(spark, "a/b")
    assert (
        resumed_run.optimiser.progress.iteration,
        resumed_run.optimiser.progress.images_done,
    ) == (2, 16)
    resumed_result = train_and_save(
        images, resumed_run, replace(schedule, seed=1), outputs
    )

    assert_arrays(
        resumed_result.run.model.weights.arrays,
        baseline_result.run.model.weights.arrays,
    )
    assert resumed_result.scalars.filter(col("tag") == "Loss").count() == 5 + 4
    assert_rows(
        resumed_result.losses().select("position", "value"),
        baseline_result.losses().select("iteration", "value").collect(),
    )


def test_training_checkpoints_can_be_audited_compared_and_archived(
    spark, images, outputs
):
    float64_model = pictures.random_model(pictures.small_network())
    model = weights.Model.from_table(
        float64_model.network, float64_model.weights.table(spark), "float"
    )
    outputs = replace(outputs, checkpoint_every="epoch")
    train(
        images,
        Run("my run", model, Optimiser(SGD)),
        Schedule(23, max_epoch=3),
        outputs,
        valid=images,
    )
    first_path, second_path, third_path = sorted(
        Path(outputs.checkpoints("my run")).iterdir()
    )
    (third_path / "model.json").unlink()
    checkpoint_dfs = outputs.checkpoint_tables(spark)

    expected_statuses = [
        ("my run", "resumable"),
        ("my run", "resumable"),
        (None, "unfinished"),
    ]
    assert_rows(
        checkpoints.audit_checkpoints(*checkpoint_dfs).select("run_id", "status"),
        expected_statuses,
    )
    expected_drift = brute_force.compute_norm(
        *(
            snapshots.load_model(spark, str(path), "double").weights.arrays
            for path in (first_path, second_path)
        )
    )
    assert math.hypot(
        *(row.distance for row in checkpoints.weight_drift(*checkpoint_dfs).collect())
    ) == pytest.approx(expected_drift)
    assert checkpoints.best_checkpoint(
        *checkpoint_dfs, outputs.log(spark).scalars()
    ).first().iteration in (1, 2)
    archive = CheckpointArchive(spark, f"{outputs.folder}/archive", "string", "double")
    archive.save(*checkpoint_dfs)
    sizes_df = archive.chunks().groupBy("run_id", "iteration").agg(F.sum(size("vals")))
    assert_rows(
        sizes_df,
        [("my run", iteration, model.network.n_values) for iteration in (1, 2)],
    )


def test_failed_tasks_are_retried_without_changing_the_result(
    spark, images, outputs, monkeypatch
):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    original_gradient_parts = gradients.gradient_parts
    monkeypatch.setattr(
        gradients,
        "gradient_parts",
        lambda *args: original_gradient_parts(*args).mapInArrow(
            fail_first_attempt, gradients.PART_SCHEMA
        ),
    )
    model = pictures.random_model(pictures.small_network())
    finished_run = train(
        images, Run("run", model, Optimiser(SGD)), Schedule(12, max_epoch=1), outputs
    )
    assert_arrays(
        finished_run.model.weights.arrays, expected_updates(model, 12, [1])[-1].weights
    )


def test_training_recovers_from_lost_executor_cache_and_shuffle_output(
    spark, images, outputs, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_step = steps.step_held
    spark_env, evicted_rdd_ids = jsc.sc().env(), []

    def clear_executor_state_and_step(runs, batch):
        for rdd_id in jsc.getPersistentRDDs():
            evicted_rdd_ids.append(rdd_id)
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_step(runs, batch)

    monkeypatch.setattr(steps, "step_held", clear_executor_state_and_step)
    model = pictures.random_model(pictures.small_network())
    finished_run = train(
        images, Run("run", model, Optimiser(SGD)), Schedule(10, max_epoch=2), outputs
    )
    assert_arrays(
        finished_run.model.weights.arrays,
        expected_updates(model, 10, [1, 2])[-1].weights,
    )
    assert evicted_rdd_ids and not jsc.getPersistentRDDs()


def test_runs_trained_together_do_not_affect_each_other(spark, images, outputs):
    model = pictures.random_model(pictures.small_network())
    runs = [
        Run("calm", model, Optimiser(SGD)),
        Run("wild", model, Optimiser(SgdConfig(learning_rate=1e200))),
    ]
    stable_run, _ = train_runs(
        images, runs, Schedule(12, max_epoch=1), outputs, valid=images
    )
    assert_arrays(
        stable_run.model.weights.arrays, expected_updates(model, 12, [1])[-1].weights
    )
    diverged_report = history.epoch_report(
        outputs.log(spark).scalars(run_id="wild")
    ).first()
    assert math.isnan(diverged_report.valid_loss) and (
        diverged_report.valid_images,
        diverged_report.top5_accuracy,
    ) == (23, 0)


def test_large_models_trained_together_match_brute_force(
    spark, images, outputs, monkeypatch
):
    in_memory_model = pictures.random_model(pictures.small_network())
    monkeypatch.setattr(weights, "BROADCAST_LIMIT_BYTES", 0)
    model = weights.Model.from_table(
        in_memory_model.network, in_memory_model.weights.table(spark), "double"
    )
    sgd_configs = [SGD, SgdConfig(0.1)]
    runs = [Run(str(i), model, Optimiser(sgd)) for i, sgd in enumerate(sgd_configs)]
    for run, sgd in zip(
        train_runs(images, runs, Schedule(23, max_epoch=1), outputs), sgd_configs
    ):
        assert_arrays(
            run.model.weights.value,
            expected_updates(in_memory_model, 23, [1], sgd)[-1].weights,
        )


def test_updating_stored_weights_shuffles_only_gradients(
    spark, images, outputs, monkeypatch
):
    in_memory_model = pictures.random_model(pictures.small_network(hidden_units=110))
    write_spy = Mock(wraps=steps.write_values)
    monkeypatch.setattr(weights, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(gradients, "SHARD_CHUNKS", 1)
    monkeypatch.setattr(steps, "write_values", write_spy)
    model = weights.Model.from_table(
        in_memory_model.network,
        in_memory_model.weights.table(spark).repartition(3),
        "double",
    )
    run = train(
        images, Run("run", model, Optimiser(SGD)), Schedule(12, max_epoch=1), outputs
    )
    assert [call.args[0].inputFiles() for call in write_spy.call_args_list] == [[], []]
    expected = expected_updates(in_memory_model, 12, [1])[-1]
    assert_arrays(run.model.weights.value, expected.weights)
    assert_arrays(run.optimiser.velocity.value, expected.velocity)


def test_hyperparameter_search_does_not_select_diverged_model(spark, images, outputs):
    model = pictures.random_model(pictures.small_network())
    sgd_configs = [SgdConfig(learning_rate=1e200), SGD]
    report_df = experiments.search_by_accuracy(
        images, images, images, model, sgd_configs, Schedule(23, max_epoch=3), outputs
    )
    saved_model = snapshots.load_model(spark, outputs.final_model("trial-2"))
    top1 = (
        brute_force.evaluate(model.network, saved_model.weights.arrays, ROWS)[1] == 1
    ).mean()
    assert_rows(
        report_df.select("run_id", "valid_top1", "chosen", "test_top1"),
        [("trial-1", 0.0, False, None), ("trial-2", top1, True, top1)],
    )


def test_saved_classifier_head_reproduces_predictions(spark, tmp_path):
    model = pictures.random_model(pictures.small_network(drop_rate=0.5))
    test_rows = pictures.make_examples(30, first=200)
    labelled_df = pictures.create_images_df(
        spark, pictures.make_examples(200) + test_rows
    )
    images_df = labelled_df.withColumn(
        "split", when(col("id") < 200, "train").otherwise("test")
    )
    predictions = experiments.train_head_on_features(
        images_df, model.network, model.weights.table(spark), str(tmp_path)
    ).collect()
    log_probs = brute_force.output(
        model.network,
        snapshots.load_model(spark, f"{tmp_path}/model").weights.arrays,
        test_rows,
    )
    assert_rows(
        predictions,
        [
            (*row[:2], int(scores.argmax()) + 1, math.exp(scores.max()))
            for row, scores in zip(test_rows, log_probs)
        ],
    )
    assert sum(row.prediction == row.label for row in predictions) >= 27


def test_training_on_empty_input_is_a_noop(spark, images, outputs):
    run = Run("run", pictures.random_model(pictures.small_network()))
    result = train_and_save(images.limit(0), run, Schedule(), outputs, valid=images)
    assert result.run is run and result.epochs().isEmpty()


def test_training_fails_on_out_of_range_label(spark, images, outputs):
    run = Run("run", pictures.random_model(pictures.small_network()))
    with pytest.raises(Exception, match="labels from 1 to 7"):
        train(
            images.withColumn("label", col("label") - 1),
            run,
            Schedule(12, max_epoch=1),
            outputs,
        )
    assert spark.conf.get("spark.sql.inMemoryColumnarStorage.batchSize", None) is None


def test_estimator_generalises_to_held_out_images(spark, tmp_path):
    snapshot_path = snapshots.save_model(
        spark, pictures.random_model(pictures.small_network()), str(tmp_path)
    )
    estimator = ImageClassifier(
        InitConfig(model_snapshot=snapshot_path),
        batchSize=20,
        maxEpoch=1,
        inputCol="photo",
    )
    train_df, test_df = (
        pictures.create_images_df(spark, rows).withColumnRenamed("image", "photo")
        for rows in (pictures.make_examples(600), pictures.make_examples(70, first=600))
    )
    fitted_model = estimator.fit(train_df, {estimator.learningRate: 0.03})
    assert (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
            fitted_model.transform(test_df)
        )
        > 0.9
    )
