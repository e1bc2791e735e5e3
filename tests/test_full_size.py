"""Tests for full-size VGG16 (135 million parameters): weight initialization, import, and one SGD step against brute force."""

import gzip
import io
from dataclasses import replace

import numpy as np
import pytest

from imagetune.jobs.training import InitConfig, train_and_save
from imagetune.model.network import build_vgg
from imagetune.model.sgd import Optimiser, SgdConfig
from imagetune.model.weights import CHUNK_VALUES, Model, StoredWeights
from imagetune.operators.weights import init_weights
from imagetune.plans import models
from imagetune.training.batches import Schedule
from imagetune.training.recording import EVERY_EPOCH, OutputConfig
from imagetune.training.steps import Run
from tests import brute_force, pictures


def test_sgd_step_matches_brute_force_for_all_layers_and_checkpoint_reloads(
    spark, tmp_path
):
    network = replace(build_vgg(drop_rate=0.0), deviation=(64.0,) * 3)
    sgd = SgdConfig(0.01)
    rows = [
        (label, label, pictures.random_image(224, 224, seed=label))
        for label in (1, 257)
    ]
    model = Model.from_table(network, init_weights(spark, network, gain=2.0))
    outputs = OutputConfig(str(tmp_path), EVERY_EPOCH, histogram_every=None)
    run = Run("full", model, Optimiser(sgd))
    result = train_and_save(
        pictures.create_images_df(spark, rows), run, Schedule(2, max_epoch=1), outputs
    )
    reloaded = (
        InitConfig().or_last_checkpoint(spark, outputs, "full").run(spark, "full")
    )
    assert (
        isinstance(reloaded.model.weights, StoredWeights)
        and reloaded.optimiser.progress.iteration == 1
    )

    before = model.weights.value
    after = reloaded.model.weights.value
    velocity = reloaded.optimiser.velocity.value
    loss, gradient = brute_force.compute_loss_and_gradient(
        network, {name: values.astype(float) for name, values in before.items()}, rows
    )
    assert (
        result.epochs().first().train_loss == pytest.approx(loss, rel=1e-5)
        and len(gradient) == 2 * 16
    )
    for name, expected in gradient.items():
        assert np.linalg.norm(velocity[name] - expected) < 0.02 * np.linalg.norm(
            expected
        ), name
        assert (after[name] != before[name]).any() and np.array_equal(
            after[name], before[name] - 0.01 * velocity[name]
        )


def test_initial_weights_are_complete_and_zero_centred(spark, tiny_tables):
    param_stats = models.init_weights(spark, tiny_tables).collect()
    assert {
        (row.layer, row.param): tuple(row.shape) for row in param_stats
    } == build_vgg().parameters
    assert sum(row.n_values for row in param_stats) == 135_313_473
    weight_stats = [row for row in param_stats if row.param == "weight"]
    assert (
        all(-1 <= row.min_value < row.max_value <= 1 for row in weight_stats)
        and len({row.mean for row in weight_stats}) == 16
    )
    assert all(
        abs(row.mean) <= 6 * row.deviation / row.n_values**0.5 for row in weight_stats
    )


def test_imported_chunks_match_exported_weights(spark, tiny_tables):
    imported = (
        models.import_pretrained_weights(spark, tiny_tables)
        .toPandas()
        .sort_values("chunk")
    )
    exported = {
        row["path"].removesuffix(".gz"): row
        for row in brute_force.read_rows(tiny_tables, "weight_files")
    }
    assert imported.n_values.sum() == build_vgg().n_values
    for (layer, param), chunks in imported.groupby(["layer", "param"]):
        if layer == "fc8_classes":
            assert set(chunks.origin) == {"fresh"} and chunks.value_sum.isna().all()
            continue
        file = exported[f"vgg16_pretrained/{layer}.{param}.npy"]
        content = (
            gzip.decompress(file["content"])
            if file["path"].endswith(".gz")
            else file["content"]
        )
        flat = np.load(io.BytesIO(content)).ravel()
        expected_chunks = np.split(flat, range(CHUNK_VALUES, flat.size, CHUNK_VALUES))
        expected = [
            (chunk.sum(dtype=float), chunk @ np.arange(1.0, chunk.size + 1))
            for chunk in expected_chunks
        ]
        np.testing.assert_allclose(
            chunks[["value_sum", "value_moment"]], expected, rtol=1e-9, atol=1e-9
        )
