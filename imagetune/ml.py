"""A ``pyspark.ml`` image classification estimator, for use with pipelines, parameter grids and evaluators."""

from __future__ import annotations

from dataclasses import replace

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit

from imagetune.functions import scores
from imagetune.jobs.datasets import stage_splits
from imagetune.jobs.training import InitConfig
from imagetune.model.sgd import SgdConfig
from imagetune.model.weights import Model
from imagetune.operators.inference import model_outputs
from imagetune.sources import storage
from imagetune.training.batches import Schedule
from imagetune.training.loop import train
from imagetune.training.recording import OutputConfig


def _make_param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class ImageClassifierModel(ml.Model, HasInputCol, HasPredictionCol):
    """Appends a prediction column of type double, like other classifiers. ``model`` can be saved as a snapshot."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model
        self._setDefault(inputCol="image")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = model_outputs(
            dataset.sparkSession, [self.model], image_column=self.getInputCol()
        )
        scored_df = dataset.withColumn("_scores", explode_outer(outputs))
        return scored_df.withColumn(
            self.getPredictionCol(), scores.prediction("_scores").cast("double")
        ).drop("_scores")


class ImageClassifier(
    ml.Estimator, HasInputCol, HasLabelCol, HasPredictionCol, HasSeed
):
    """Trains the model configured by ``start`` on an image column and a column of 1-based labels."""

    idCol = _make_param(
        "idCol",
        "a column without repeats, which fixes the order of each epoch",
        TypeConverters.toString,
    )
    batchSize = _make_param(
        "batchSize", "images per update, across the cluster", TypeConverters.toInt
    )
    maxEpoch = _make_param("maxEpoch", "passes over the data", TypeConverters.toInt)
    learningRate = _make_param("learningRate", "the rate of the first update")
    learningRateDecay = _make_param(
        "learningRateDecay", "how fast the rate falls with each update"
    )
    weightDecay = _make_param("weightDecay", "the strength of L2 regularisation")
    momentum = _make_param("momentum", "the share of the velocity that carries over")
    dampening = _make_param(
        "dampening", "the share of each gradient that is kept out of the velocity"
    )
    nesterov = _make_param(
        "nesterov", "whether to use Nesterov momentum", TypeConverters.toBoolean
    )

    def __init__(self, start: InitConfig = InitConfig(), **params) -> None:
        super().__init__()
        self.start = start
        self._setDefault(
            inputCol="image",
            idCol="id",
            batchSize=Schedule.batch_size,
            maxEpoch=Schedule.max_epoch,
            seed=Schedule.seed,
            learningRate=start.sgd.learning_rate,
            learningRateDecay=start.sgd.learning_rate_decay,
            weightDecay=start.sgd.weight_decay,
            momentum=start.sgd.momentum,
            dampening=start.sgd.dampening,
            nesterov=start.sgd.nesterov,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ImageClassifierModel:
        spark = dataset.sparkSession
        get = self.getOrDefault
        sgd_params = (
            self.learningRate,
            self.learningRateDecay,
            self.weightDecay,
            self.momentum,
            self.dampening,
        )
        run = replace(
            self.start, sgd=SgdConfig(*map(get, sgd_params), get(self.nesterov))
        ).run(spark, self.uid, self.getSeed())
        images_df = dataset.select(
            col(get(self.idCol)).alias("id"),
            col(self.getLabelCol()).cast("int").alias("label"),
            col(self.getInputCol()).alias("image"),
            lit("train").alias("split"),
        )
        schedule = Schedule(get(self.batchSize), get(self.maxEpoch), self.getSeed())
        with storage.ScratchFolder(spark, "fit") as temp_dir:
            [train_df] = stage_splits(
                images_df, run.model.network.image_size, ["train"], f"{temp_dir}/images"
            )
            result = train(
                train_df,
                run,
                schedule,
                OutputConfig(temp_dir, checkpoint_every=None, histogram_every=None),
            )
        return self._copyValues(ImageClassifierModel(result.model))
