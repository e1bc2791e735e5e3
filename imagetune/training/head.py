"""Single-pass fitting of a linear classifier on frozen features.

Uses linear discriminant analysis with shrinkage (Friedman, 1989). It needs only sums over the rows, so
unlike gradient descent it takes one scan regardless of row count and has no learning rate to tune.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from imagetune import session
from imagetune.functions import arrow
from imagetune.model.layers import log_softmax
from imagetune.model.network import Layer
from imagetune.model.weights import InMemoryWeights

# The linear system is solved on the driver; the covariance matrix takes 128 MB at this feature count.
MAX_FEATURES = 4096

# The log-prior of a class without training rows, low enough that it is never predicted.
_UNSEEN_LOG_PRIOR = -1e4


def _compute_moments(
    features_df: DataFrame, num_features: int, num_classes: int
) -> np.ndarray:
    """Compute the sum over all rows of [features, one-hot label].T @ [features, 1]."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_features + num_classes, num_features + 1))
        for batch in batches:
            labels = batch["label"].fill_null(0).to_numpy()
            if labels.min() < 1 or labels.max() > num_classes:
                raise ValueError(f"Labels must be from 1 to {num_classes}")
            values = (
                batch["features"].flatten().to_numpy().reshape(len(batch), num_features)
            )
            one_hot = labels[:, None] == np.arange(1, num_classes + 1)
            moments += np.column_stack([values, one_hot]).T @ np.column_stack(
                [values, np.ones(len(batch))]
            )
        yield pa.record_batch(
            {
                "row": np.arange(len(moments)),
                "sums": arrow.list_array(moments, np.float64),
            }
        )

    session.ship_package(features_df.sparkSession)
    partials_df = features_df.select("features", "label").mapInArrow(
        sum_partition, "row long, sums array<double>"
    )
    totals_df = partials_df.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
    )
    return (
        totals_df.toArrow()
        .sort_by("row")["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features + 1)
    )


def fit_head(
    features_df: DataFrame,
    layer: Layer,
    shrinkage: float = 0.1,
    max_features: int = MAX_FEATURES,
) -> InMemoryWeights:
    """Fit the weights of a linear ``layer`` that predicts ``label`` from the ``features`` column.

    ``shrinkage``, in (0, 1], regularises the covariance towards a scaled identity, which matters for small datasets.
    All rows are used. The covariance takes 8 bytes per feature pair in every task, so a layer with more than
    ``max_features`` inputs is rejected; increase the limit if memory allows.
    """
    if layer.n_in > max_features:
        raise ValueError(
            f"{layer.n_in} features exceed max_features; raise it, or train the layer by gradient descent"
        )
    if not 0 < shrinkage <= 1:
        raise ValueError(
            f"The shrinkage must be above 0 and at most 1, not {shrinkage}"
        )
    moments = _compute_moments(features_df, layer.n_in, layer.n_out)
    gram = moments[: layer.n_in, :-1]
    sums = moments[layer.n_in :, :-1]
    counts = moments[layer.n_in :, -1]
    weight = np.zeros((layer.n_out, layer.n_in))
    bias = np.zeros(layer.n_out)
    if num_rows := counts.sum():
        seen = counts > 0
        class_means = sums[seen] / counts[seen, None]
        global_mean = sums.sum(axis=0) / num_rows
        within_cov = (gram - class_means.T @ sums[seen]) / num_rows
        total_variance = np.trace(gram) / num_rows - global_mean @ global_mean
        target_cov = (
            np.eye(layer.n_in)
            * max(np.trace(within_cov), 1e-3 * total_variance, 1e-12)
            / layer.n_in
        )
        weight[seen] = np.linalg.solve(
            (1 - shrinkage) * within_cov + shrinkage * target_cov,
            (class_means - global_mean).T,
        ).T
        bias[:] = _UNSEEN_LOG_PRIOR
        bias[seen] = (
            np.log(counts[seen] / num_rows)
            - (weight[seen] * (class_means + global_mean)).sum(axis=1) / 2
        )
    return InMemoryWeights(
        {(layer.name, "weight"): weight, (layer.name, "bias"): bias}, "double"
    )


def apply_head(
    features_df: DataFrame, layer: Layer, head: InMemoryWeights
) -> DataFrame:
    """Replace the precomputed ``features`` column with ``log_probs``, without rerunning the earlier layers."""
    shared_weights = head.share(features_df.sparkSession)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = shared_weights.value[layer.name, "weight"]
        bias = shared_weights.value[layer.name, "bias"]
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(len(batch), layer.n_in)
            yield arrow.list_array(log_softmax(values @ weight.T + bias), np.float64)

    log_probs = arrow.map_column(score_batches, "array<double>", col("features"))
    return features_df.withColumn("log_probs", log_probs).drop("features")
