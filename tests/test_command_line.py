"""End-to-end test that runs the CLI jobs in sequence on a real directory tree."""

import logging
from dataclasses import astuple

import numpy as np
import pytest

from imagetune import cli, session
from imagetune.sources.metric_log import MetricLog
from imagetune.sources.tables import SCHEMAS
from tests import pictures


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command and parses the printed table into rows of cells."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        lines = [
            line.strip("|").split("|")
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line] for line in lines[1:]]

    yield run_command
    logging.getLogger("imagetune").setLevel(logging.NOTSET)


def test_split_train_restart_evaluate_and_predict(spark, run, tmp_path):
    network = pictures.small_network()
    layer_rows = [
        ("small", layer_no, layer.name, layer.kind, 5, *astuple(layer)[2:])
        for layer_no, layer in enumerate(network.layers, 1)
    ]
    session.create_local_df(spark, layer_rows, SCHEMAS["network_layers"]).write.parquet(
        str(tmp_path / "networks")
    )
    (tmp_path / "pretrained").mkdir()
    for (layer, param), values in pictures.random_model(
        network.up_to("fc7")
    ).weights.arrays.items():
        np.save(tmp_path / "pretrained" / f"{layer}.{param}.npy", values)
    archive_dir = pictures.write_tree(
        tmp_path / "archive",
        pictures.build_class_files(pictures.make_examples(60)) | {"001.thing/x": b"x"},
    )
    splits_dir = tmp_path / "splits"
    output_dir = tmp_path / "output"

    assert run("validate", archive_dir, tmp_path / "verdicts") == [
        ["misnamed", "1"],
        ["ok", "60"],
    ]
    assert run("split", archive_dir, splits_dir, "--valid", 10, "--test", 11) == [
        ["test", "11"],
        ["train", "40"],
        ["valid", "10"],
    ]

    train_args = [
        "train",
        splits_dir / "train",
        splits_dir / "valid",
        output_dir,
        "--restart",
        "--on-error",
        "quarantine",
    ]
    train_args += [
        "--model-name",
        "small",
        "--networks",
        tmp_path / "networks",
        "--pretrained",
        tmp_path / "pretrained",
    ]
    train_args += [
        "--learning-rate",
        0.00001,
        "--nesterov",
        "--checkpoint-every",
        "epoch",
        "--histogram-every",
        4,
    ]
    initial_metrics = run(*train_args, "--max-epoch", 1)
    resumed_metrics = run(*train_args, "--max-epoch", 2)
    assert resumed_metrics[:1] == initial_metrics and [
        row[:2] for row in resumed_metrics
    ] == [["1", "3"], ["2", "6"]]
    assert {
        row.iteration
        for row in MetricLog(spark, f"{output_dir}/log").histograms().collect()
    } == {4}

    model_dir = output_dir / "run-run" / "model"
    assert [
        row[3]
        for row in run(
            "evaluate", splits_dir / "valid", model_dir, "--on-error", "quarantine"
        )
    ] == resumed_metrics[1][4:]
    assert (
        sum(
            int(count)
            for _, count in run(
                "predict", archive_dir, model_dir, tmp_path / "predictions"
            )
        )
        == 60
    )
