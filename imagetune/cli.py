"""Command-line interface. Run with ``python -m imagetune <job> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from imagetune import session
from imagetune.functions.randomness import DEFAULT_SEED
from imagetune.jobs import datasets, models, scoring
from imagetune.jobs.training import InitConfig, train_from_folders
from imagetune.model.network import DEFAULT_CLASS_NUM, DEFAULT_NETWORK
from imagetune.model.sgd import SgdConfig
from imagetune.model.weights import weights_schema
from imagetune.operators.sampling import DEFAULT_TEST_SIZE, DEFAULT_VALID_SIZE
from imagetune.sources import snapshots, storage
from imagetune.sources.arrays import read_npy_weights
from imagetune.sources.files import FORMATS, Location
from imagetune.sources.tables import SCHEMAS
from imagetune.training.batches import Schedule
from imagetune.training.recording import EVERY_EPOCH, OutputConfig


def _run_split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    splits_df = datasets.prepare_splits(
        spark, args.source, args.target, args.valid, args.test, args.seed
    )
    return splits_df.groupBy("split").count()


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        datasets.validate_folders(spark, args.source, args.target, args.class_num)
        .groupBy("verdict")
        .count()
    )


def _read_pretrained_weights(spark: SparkSession, path: str) -> DataFrame:
    if storage.glob_exists(spark, f"{path}/*.npy*"):
        return read_npy_weights(spark, path)
    return spark.read.schema(weights_schema("float")).parquet(path)


def _read_network_definitions(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return args.networks and spark.read.schema(SCHEMAS["network_layers"]).parquet(
        args.networks
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = (
        args.model_name,
        args.class_num,
        args.match_all,
        _read_network_definitions(spark, args),
    )
    transfer = models.import_weights(spark, args.source, args.target, *options)
    layers_by_outcome = {
        "pretrained": transfer.transferred,
        "fresh": transfer.kept,
        "unused": transfer.unused,
    }
    rows = [
        (layer, outcome)
        for outcome, layers in layers_by_outcome.items()
        for layer in layers
    ]
    return session.create_local_df(spark, rows, "layer string, outcome string")


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    output_config = OutputConfig(
        args.output,
        args.checkpoint_every,
        args.histogram_every,
        log_folder=args.log_folder,
    )
    init_config = InitConfig(
        model_name=args.model_name,
        class_num=args.class_num,
        image_size=args.image_size,
        networks=_read_network_definitions(spark, args),
        pretrained=args.pretrained and _read_pretrained_weights(spark, args.pretrained),
        model_snapshot=args.model_snapshot,
        optimiser_snapshot=args.optimiser_snapshot,
        sgd=SgdConfig(*(getattr(args, field.name) for field in fields(SgdConfig))),
    )
    if args.restart:
        init_config = init_config.or_last_checkpoint(
            spark, output_config, args.run_name
        )
    schedule = Schedule(args.batch_size, args.max_epoch, args.seed)
    result = train_from_folders(
        spark,
        args.train,
        args.valid,
        output_config,
        args.run_name,
        init_config,
        schedule,
        args.on_error,
    )
    print(f"Saved the model as {result.model_path}")
    return result.epochs().select(
        "epoch",
        "iteration",
        "train_loss",
        "valid_loss",
        "top1_accuracy",
        "top5_accuracy",
    )


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = args.image_size, args.batch_size, args.target, args.on_error
    return scoring.evaluate_folder(spark, args.source, args.model, *options)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = snapshots.load_model(spark, args.model)
    return (
        scoring.predict_folder(spark, args.source, model, args.name, args.target)
        .groupBy("prediction")
        .count()
    )


def _parse_interval(text: str) -> int | str | None:
    if text == "never":
        return None
    return text if text == EVERY_EPOCH else int(text)


def _add_network_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--model-name", default=DEFAULT_NETWORK)
    parser.add_argument(
        "--networks",
        help="a Parquet table of network definitions to look the name up in",
    )
    parser.add_argument("--class-num", type=int)


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    _add_network_options(parser)
    parser.add_argument("--run-name", default="run")
    parser.add_argument(
        "--restart",
        action="store_true",
        help="go on from the last launch's checkpoint, if it has one",
    )
    parser.add_argument("--image-size", type=int)
    parser.add_argument(
        "--pretrained", help="a Parquet table of weights, or a folder of .npy files"
    )
    parser.add_argument("--model-snapshot")
    parser.add_argument("--optimiser-snapshot")
    parser.add_argument("--batch-size", type=int, default=Schedule.batch_size)
    parser.add_argument("--max-epoch", type=int, default=Schedule.max_epoch)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for field in fields(SgdConfig):
        kwargs = (
            {"action": "store_true"}
            if field.default is False
            else {"type": float, "default": field.default}
        )
        parser.add_argument(f"--{field.name.replace('_', '-')}", **kwargs)
    interval_help = f"a number of iterations, '{EVERY_EPOCH}' or 'never'"
    parser.add_argument(
        "--checkpoint-every",
        type=_parse_interval,
        default=OutputConfig.checkpoint_every,
        help=interval_help,
    )
    parser.add_argument(
        "--histogram-every",
        type=_parse_interval,
        default=OutputConfig.histogram_every,
        help=interval_help,
    )
    parser.add_argument("--log-folder")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="imagetune")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="auto",
            help="a Parquet table of files or a folder tree",
        )
        return subparser

    split_parser = add_job(
        "split",
        _run_split,
        "split class folders into train, valid and test sets",
        "source",
        "target",
    )
    split_parser.add_argument("--valid", type=int, default=DEFAULT_VALID_SIZE)
    split_parser.add_argument("--test", type=int, default=DEFAULT_TEST_SIZE)
    split_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    validate_parser = add_job(
        "validate", _validate, "find and quarantine unusable files", "source", "target"
    )
    validate_parser.add_argument("--class-num", type=int, default=DEFAULT_CLASS_NUM)

    import_parser = add_job(
        "import",
        _run_import,
        "make a model from exported weight arrays",
        "source",
        "target",
    )
    _add_network_options(import_parser)
    import_parser.add_argument(
        "--match-all",
        action="store_true",
        help="fail unless both sides have the same layers",
    )

    train_parser = add_job(
        "train",
        _run_train,
        "train, fine-tune or resume a model",
        "train",
        "valid",
        "output",
    )
    _add_training_options(train_parser)

    evaluate_parser = add_job(
        "evaluate",
        _run_evaluate,
        "report a saved model's top-1 and top-5 accuracy",
        "source",
        "model",
    )
    evaluate_parser.add_argument("--image-size", type=int)
    evaluate_parser.add_argument("--batch-size", type=int)
    evaluate_parser.add_argument("--target", help="where to keep each file's result")

    predict_parser = add_job(
        "predict",
        _run_predict,
        "store a saved model's predictions",
        "source",
        "model",
        "target",
    )
    predict_parser.add_argument(
        "--name", default="model", help="the name that the predictions are stored under"
    )

    for subparser in (train_parser, evaluate_parser):
        subparser.add_argument(
            "--on-error", choices=["fail", "quarantine"], default="fail"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    for name in vars(args).keys() & {"source", "train", "valid"}:
        if isinstance(path := getattr(args, name), str):
            setattr(args, name, Location(path, args.format))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    report_df = args.run(SparkSession.builder.appName("imagetune").getOrCreate(), args)
    with session.cached(report_df):
        report_df.orderBy(report_df.columns[0]).show(report_df.count(), truncate=False)
