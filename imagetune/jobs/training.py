"""Train and save a model from labelled image folders, with validation, checkpointing and metric logging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from imagetune.functions.randomness import DEFAULT_SEED
from imagetune.jobs.datasets import ingest_folders
from imagetune.model.network import DEFAULT_NETWORK, Network, find_network
from imagetune.model.sgd import Optimiser, SgdConfig
from imagetune.model.weights import Model
from imagetune.operators import history
from imagetune.operators.weights import init_weights, transfer_weights
from imagetune.sources import snapshots
from imagetune.sources.files import FileSource
from imagetune.sources.metric_log import LOSS, TRAIN
from imagetune.training import launches
from imagetune.training.batches import Schedule
from imagetune.training.loop import train
from imagetune.training.recording import OutputConfig
from imagetune.training.steps import Run


def create_model(
    spark: SparkSession,
    network: Network,
    pretrained_df: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    precision: str = "float",
) -> Model:
    """Create a model with random or pretrained weights.

    If ``pretrained_df`` is given, the classifier is zero-initialized and weights are transferred by layer name.
    """
    weights_df = init_weights(
        spark, network, seed, zero_classifier=pretrained_df is not None
    )
    if pretrained_df is not None:
        weights_df = transfer_weights(weights_df, pretrained_df).weights
    return Model.from_table(network, weights_df, precision)


@dataclass(frozen=True)
class InitConfig:
    """Configuration for initializing a run's model and optimiser.

    The model is loaded from ``model_snapshot`` if set. Otherwise ``model_name`` selects a built-in network or one
    from the ``networks`` table, initialized with ``pretrained`` weights if given and random weights if not.
    An ``optimiser_snapshot`` restores its own hyperparameters and counters, in which case ``sgd`` is ignored.
    """

    model_name: str = DEFAULT_NETWORK
    class_num: int | None = None
    image_size: int | None = None
    networks: DataFrame | None = None
    pretrained: DataFrame | None = None
    model_snapshot: str | None = None
    optimiser_snapshot: str | None = None
    sgd: SgdConfig = SgdConfig()
    precision: str | None = None

    def run(self, spark: SparkSession, name: str, seed: int = DEFAULT_SEED) -> Run:
        paths = [
            path and snapshots.resolve_snapshot(spark, path)
            for path in (self.model_snapshot, self.optimiser_snapshot)
        ]
        origin = launches.RunOrigin(
            *paths, paths[1] and launches.find_checkpoint_launch(spark, paths[1])
        )
        if origin.model_snapshot:
            model = snapshots.load_model(
                spark, origin.model_snapshot, self.precision, self.image_size
            )
        else:
            network = find_network(
                self.model_name, self.class_num, self.networks, self.image_size
            )
            model = create_model(
                spark, network, self.pretrained, seed, self.precision or "float"
            )
        if origin.optimiser_snapshot:
            return Run(
                name,
                model,
                snapshots.load_optimiser(spark, origin.optimiser_snapshot, model),
                origin,
            )
        return Run(name, model, Optimiser(self.sgd), origin)

    def or_last_checkpoint(
        self, spark: SparkSession, outputs: OutputConfig, run_name: str
    ) -> InitConfig:
        """Return a config that resumes the run's latest launch, so an interrupted job can be restarted.

        Uses that launch's last completed checkpoint, falling back to the snapshots it resumed from and then to
        this config. Earlier launches are ignored.
        """
        launch = outputs.launch(spark, run_name)
        if checkpoint := launch and snapshots.latest_snapshot(
            spark, launch.checkpoints
        ):
            return InitConfig(model_snapshot=checkpoint, optimiser_snapshot=checkpoint)
        if launch and launch.model_snapshot and launch.optimiser_snapshot:
            return InitConfig(
                model_snapshot=launch.model_snapshot,
                optimiser_snapshot=launch.optimiser_snapshot,
            )
        return self


@dataclass(frozen=True)
class TrainingResult:
    """A completed ``run``, the path of its saved model, and the ``launch`` that trained it.

    Reports cover this launch and the history up to the checkpoint it resumed from. Other launches are excluded.
    """

    run: Run
    model_path: str
    launch: launches.Launch
    outputs: OutputConfig
    history: DataFrame

    @property
    def scalars(self) -> DataFrame:
        """All scalar metrics logged under the run's name, across all launches."""
        return self.outputs.log(self.history.sparkSession).scalars(run_id=self.run.name)

    def epochs(self) -> DataFrame:
        return history.epoch_report(self.history)

    def iterations(self) -> DataFrame:
        return history.iteration_report(self.history)

    def losses(self, phase: str = TRAIN) -> DataFrame:
        return history.read_metric(self.history, phase, LOSS).orderBy("iteration")


def train_and_save(
    train_df: DataFrame,
    run: Run,
    schedule: Schedule,
    outputs: OutputConfig,
    valid: DataFrame | None = None,
) -> TrainingResult:
    """Train on a DataFrame with ``id``, ``label`` and ``image`` columns, and save the final model."""
    spark = train_df.sparkSession
    trained_run = train(train_df, run, schedule, outputs, valid)
    model_path = snapshots.save_model(
        spark, trained_run.model, outputs.final_model(run.name)
    )
    launch = outputs.launch(spark, run.name)
    return TrainingResult(
        trained_run, model_path, launch, outputs, outputs.history(spark, launch)
    )


def train_from_folders(
    spark: SparkSession,
    train_source: FileSource,
    valid_source: FileSource,
    outputs: OutputConfig,
    run_name: str = "run",
    init_config: InitConfig = InitConfig(),
    schedule: Schedule = Schedule(),
    on_error: str = "fail",
) -> TrainingResult:
    """Train from scratch, fine-tune or resume, depending on ``init_config``.

    Images are decoded and resized once, then written to ``pictures`` in the run's folder. A misnamed or
    undecodable file fails the job, or is quarantined there if ``on_error="quarantine"``.
    """
    run = init_config.run(spark, run_name, schedule.seed)
    sources = {"train": train_source, "valid": valid_source}
    split_dfs = ingest_folders(
        spark,
        sources,
        run.model.network,
        f"{outputs.run_folder(run_name)}/pictures",
        on_error,
    )
    return train_and_save(
        split_dfs["train"], run, schedule, outputs, split_dfs["valid"]
    )
