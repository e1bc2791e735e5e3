"""Tests for initialising, transferring, loading and saving weights."""

import gzip
import io

import numpy as np
import pytest
from pyspark.sql.functions import col

from imagetune import session
from imagetune.jobs.models import import_weights, write_fresh_weights
from imagetune.model import weights as model_weights
from imagetune.model.network import build_vgg
from imagetune.model.sgd import Optimiser, TrainingProgress, SgdConfig
from imagetune.model.weights import Model
from imagetune.operators import weights
from imagetune.plans import inputs
from imagetune.sources import snapshots
from imagetune.sources.arrays import read_npy_weights
from imagetune.sources.tables import read_table
from tests import brute_force, pictures
from tests.comparing import assert_arrays, assert_rows

WIDE_NETWORK = build_vgg("wide", 5, 4, ((4, 4, 4),), 600)


def test_built_in_vgg16_matches_table_definition(spark, tables):
    table_network = inputs.network(spark, tables, "vgg16")
    assert [(layer.name, layer.kind) for layer in table_network.layers] == [
        (layer.name, layer.kind) for layer in build_vgg().layers
    ]
    assert (table_network.parameters, table_network.output_shapes()) == (
        build_vgg().parameters,
        build_vgg().output_shapes(),
    )


def test_initial_weights_depend_on_seed_and_layer_but_not_core_count(
    spark, monkeypatch
):
    def init_arrays(seed):
        return Model.from_table(
            WIDE_NETWORK, weights.init_weights(spark, WIDE_NETWORK, seed)
        ).weights.arrays

    baseline = init_arrays(123)
    monkeypatch.setattr(session, "cores", lambda spark: 1)
    assert_arrays(init_arrays(123), baseline, tolerance=0)
    assert (init_arrays(124)["fc7", "weight"] != baseline["fc7", "weight"]).any()
    assert (baseline["conv1_2", "weight"] != baseline["conv1_3", "weight"]).any()
    assert baseline["fc7", "weight"].std() == pytest.approx(
        1 / np.sqrt(3 * 600), rel=0.01
    )
    assert len(np.unique(baseline["fc7", "weight"])) > 0.95 * 600 * 600


def test_summary_statistics_match_written_weights(spark, tables, tmp_path):
    networks_df = read_table(spark, tables, "network_layers")
    weights_df = write_fresh_weights(
        spark, str(tmp_path), "cnn_small", class_num=10, networks=networks_df
    )
    arrays = brute_force.assemble_chunks(weights_df.collect())
    assert arrays["fc8_classes", "weight"].shape == (10, 64)
    expected = [
        (*name, list(v.shape), v.size, v.min(), v.max(), v.mean(), v.std())
        for name, v in arrays.items()
    ]
    assert_rows(weights.describe_weights(weights_df), expected)
    with pytest.raises(ValueError, match="Unknown model name 'vgg61'"):
        write_fresh_weights(spark, str(tmp_path), "vgg61", networks=networks_df)


def test_transfer_reports_unmatched_layers_and_rejects_shape_mismatches(spark, tables):
    target_df, source_df = (
        inputs.saved_weights(spark, tables, name)
        for name in ("small_epoch1", "small_pretrained")
    )
    transfer = weights.transfer_weights(target_df, source_df)
    assert (transfer.transferred, transfer.kept, transfer.unused) == (
        ("conv1_1", "conv2_1", "fc6"),
        ("fc8_classes",),
        ("fc8",),
    )
    assert_rows(
        weights.transfer_weights(transfer.weights, source_df).weights,
        transfer.weights.collect(),
    )
    with pytest.raises(ValueError, match="fc8_classes"):
        weights.transfer_weights(target_df, source_df, match_all=True)
    with pytest.raises(ValueError, match="Layer conv2_1 has shapes"):
        weights.transfer_weights(
            target_df, inputs.saved_weights(spark, tables, "slim_pretrained")
        )


@pytest.fixture(params=["held", "stored"])
def either_way(request, monkeypatch):
    if request.param == "stored":
        monkeypatch.setattr(model_weights, "BROADCAST_LIMIT_BYTES", 0)


def test_rejects_weights_that_do_not_match_network(spark, either_way):
    weights_df = weights.init_weights(spark, WIDE_NETWORK)
    for invalid_df in (
        weights_df.filter(col("chunk") != 3),
        weights_df.union(weights_df),
        weights_df.filter(col("layer") != "fc6"),
    ):
        with pytest.raises(ValueError, match="missing, incomplete or repeated"):
            Model.from_table(WIDE_NETWORK, invalid_df)
    with pytest.raises(ValueError, match=r"fc8_classes \w+ has shape"):
        Model.from_table(WIDE_NETWORK.with_classes(6), weights_df)


def test_rejects_duplicate_weights_before_collecting(spark, monkeypatch):
    weights_df = weights.init_weights(spark, WIDE_NETWORK)
    monkeypatch.setattr(type(weights_df), "toArrow", None)
    with pytest.raises(ValueError, match="repeated"):
        Model.from_table(WIDE_NETWORK, weights_df.union(weights_df))


def test_range_read_of_stored_weights_avoids_full_scan(spark, monkeypatch):
    in_memory_weights = pictures.random_model(WIDE_NETWORK).weights
    param_key = ("fc7", "weight")
    chunk_size = model_weights.CHUNK_VALUES
    monkeypatch.setattr(model_weights, "BROADCAST_LIMIT_BYTES", 0)
    stored_weights = Model.from_table(
        WIDE_NETWORK,
        in_memory_weights.table(spark).repartitionByRange(8, "layer", "chunk"),
        "double",
    ).weights
    flat_values = in_memory_weights.arrays[param_key].ravel()
    for indices in (
        range(chunk_size),
        range(30 * chunk_size, 45 * chunk_size),
        range(80 * chunk_size, flat_values.size),
    ):
        assert np.array_equal(
            stored_weights.read({param_key: indices})[param_key], flat_values[indices]
        )
        assert (
            sum(map(len, stored_weights._read_in_task({param_key: indices})))
            < flat_values.size / chunk_size / 2
        )
    with pytest.raises(OSError, match="does not see all the weights"):
        stored_weights.read({param_key: range(90 * chunk_size, 92 * chunk_size)})


def test_loads_chunks_of_any_size(spark, either_way):
    arrays = pictures.random_model(WIDE_NETWORK).weights.arrays
    rows = [
        (*name, values.shape, chunk_index, chunk_values.tolist())
        for name, values in arrays.items()
        for chunk_index, chunk_values in enumerate(
            np.split(values.ravel(), [3, *range(1000, values.size, 9001)])
        )
    ]
    weights_df = session.create_local_df(
        spark, rows, model_weights.weights_schema("double")
    )
    assert_arrays(
        Model.from_table(WIDE_NETWORK, weights_df, "double").weights.value,
        arrays,
        tolerance=0,
    )


def test_checkpoint_round_trip(spark, tmp_path, either_way):
    model = pictures.random_model(WIDE_NETWORK, 1)
    velocity = pictures.random_model(WIDE_NETWORK, 2).weights
    optimiser = Optimiser(
        SgdConfig(0.3, nesterov=True), TrainingProgress(2, 17, 32, 5), velocity
    )
    path = snapshots.save_checkpoint(spark, model, optimiser, str(tmp_path))

    loaded_model = snapshots.load_model(spark, path)
    loaded_optimiser = snapshots.load_optimiser(spark, path, loaded_model)
    assert (loaded_model.network, loaded_optimiser.sgd, loaded_optimiser.progress) == (
        WIDE_NETWORK,
        optimiser.sgd,
        optimiser.progress,
    )
    for actual, expected in (
        (loaded_model.weights, model.weights),
        (loaded_optimiser.velocity, velocity),
    ):
        assert_arrays(
            brute_force.assemble_chunks(actual.table(spark).collect()),
            expected.arrays,
            tolerance=0,
        )
        assert_arrays(actual.share(spark).value, expected.arrays, tolerance=0)
    with pytest.raises(ValueError, match="has shape"):
        snapshots.load_optimiser(
            spark, path, pictures.random_model(WIDE_NETWORK.with_classes(6))
        )


def test_partially_written_snapshot_is_ignored(spark, tmp_path):
    folder = str(tmp_path)
    model = pictures.random_model(pictures.small_network())
    assert snapshots.latest_snapshot(spark, folder) is None
    first_path = snapshots.save_model(spark, model, folder)
    # Simulate a partial file left by a run interrupted while saving.
    pictures.write_tree(
        tmp_path, {"v000002-iteration-9/model/part-0.parquet": b"cut off"}
    )
    assert snapshots.latest_snapshot(spark, folder) == first_path
    assert snapshots.load_model(spark, folder, precision="float").dtype == np.float32
    with pytest.raises(FileNotFoundError, match="no optimiser"):
        snapshots.load_optimiser(spark, folder, model)
    assert snapshots.save_model(spark, model, folder).endswith("v000003")


def test_numpy_files_are_imported(spark, tmp_path):
    arrays = {
        name: values.astype(np.float32)
        for name, values in pictures.random_model(WIDE_NETWORK).weights.arrays.items()
    }
    for (layer, param), values in arrays.items():
        np.save(tmp_path / f"{layer}.{param}.npy", np.asfortranarray(values))
    assert_arrays(
        Model.from_table(
            WIDE_NETWORK, read_npy_weights(spark, str(tmp_path))
        ).weights.arrays,
        arrays,
        tolerance=0,
    )


def encode_npy(values):
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def test_import_saves_model_and_reports_unmatched_layers(spark, tables, tmp_path):
    networks_df = read_table(spark, tables, "network_layers")
    weight_files_df = read_table(spark, tables, "weight_files")
    source_df = weight_files_df.filter(col("path").startswith("tiny_pretrained/"))
    for _ in range(2):
        transfer = import_weights(
            spark,
            source_df,
            str(tmp_path),
            "cnn_tiny",
            class_num=9,
            networks=networks_df,
        )
    model = snapshots.load_model(spark, f"{tmp_path}/model")
    assert (transfer.kept, transfer.unused, model.network.class_num) == (
        ("fc8_classes",),
        ("fc8",),
        9,
    )
    assert_arrays(
        model.weights.arrays,
        brute_force.assemble_chunks(transfer.weights.collect()),
        tolerance=0,
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/imported/v000002")
        .filter("layer = 'fc8'")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="without a match"):
        import_weights(
            spark,
            source_df,
            str(tmp_path),
            "cnn_tiny",
            match_all=True,
            networks=networks_df,
        )


def test_reads_gzipped_files_and_reports_corrupt_file_paths(spark):
    def read_weights(content_by_path):
        files_df = session.create_local_df(
            spark, content_by_path.items(), "path string, content binary"
        )
        return read_npy_weights(spark, files_df).collect()

    npy_bytes = encode_npy(np.array([1.5, -2], ">f2"))
    [row] = read_weights(
        {
            "a/fc.bias.npy.gz": gzip.compress(npy_bytes),
            "a/old copy.bias.npy": b"",
            "a/fc.bias.npy.bak": b"",
        }
    )
    assert row == ("fc", "bias", [2], 0, [1.5, -2.0])
    # Truncate the contents to simulate corrupt files.
    for path, content in {
        "a/fc.bias.npy": npy_bytes[:-1],
        "a/fc.bias.npy.gz": gzip.compress(npy_bytes)[:-3],
    }.items():
        with pytest.raises(Exception, match=f"Damaged array file {path}"):
            read_weights({path: content})
    with pytest.raises(ValueError, match="same parameter"):
        read_weights({"a/fc.bias.npy": npy_bytes, "b/fc.bias.npy": npy_bytes})
