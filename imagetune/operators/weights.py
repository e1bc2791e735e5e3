"""Initialisation, transfer and summary statistics for weights tables."""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from imagetune import session
from imagetune.functions.numbers import (
    array_sum,
    finite_values,
    is_finite,
    integer_divide,
    sum_of_squares,
)
from imagetune.functions.randomness import DEFAULT_SEED
from imagetune.model.network import Layer, Network, ParameterName
from imagetune.model.weights import (
    CHUNK_VALUES,
    WEIGHT_COLUMNS,
    build_chunk_batch,
    weights_schema,
)

HISTOGRAM_BUCKETS = 10
_BLOCK_CHUNKS = 64
_BLOCK_VALUES = _BLOCK_CHUNKS * CHUNK_VALUES

log = logging.getLogger(__name__)


def generate_weights(
    spark: SparkSession,
    network: Network,
    value_fn: Callable[[ParameterName, int, int], np.ndarray],
) -> DataFrame:
    """Build a weights table. Each task calls ``value_fn(name, start, stop)`` for its blocks of flat indices."""
    shapes = network.parameters
    blocks = [
        (name, start)
        for name, shape in shapes.items()
        for start in range(0, math.prod(shape), _BLOCK_VALUES)
    ]

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in batch["id"].to_pylist():
                name, start = blocks[block_id]
                block = value_fn(
                    name, start, min(start + _BLOCK_VALUES, math.prod(shapes[name]))
                )
                yield build_chunk_batch(
                    name, shapes[name], block.astype(np.float32), start // CHUNK_VALUES
                )

    session.ship_package(spark)
    num_partitions = min(
        session.cores(spark), math.ceil(network.n_values / _BLOCK_VALUES)
    )
    return spark.range(len(blocks), numPartitions=num_partitions).mapInArrow(
        generate_partition, weights_schema("float")
    )


def init_weights(
    spark: SparkSession,
    network: Network,
    seed: int = DEFAULT_SEED,
    gain: float = 1.0,
    zero_classifier: bool = False,
) -> DataFrame:
    """Initialise weights uniformly within ``gain / sqrt(fan_in)`` of zero, and biases to zero.

    The default gain suits inputs that are centred but not scaled; use ``sqrt(6)`` for inputs with unit
    variance (He et al., 2015). ``zero_classifier`` initialises the last layer to zero, so that its first
    gradients do not disturb pretrained layers. Values depend only on the seed, the layer and the index.
    """
    shapes = network.parameters
    zero_layer = network.classifier.name if zero_classifier else None

    def init_block(name: ParameterName, start: int, stop: int) -> np.ndarray:
        layer, param = name
        if param == "bias" or layer == zero_layer:
            return np.zeros(stop - start)
        bound = gain / math.sqrt(math.prod(shapes[name][1:]))
        rng = np.random.default_rng([seed % 2**64, zlib.crc32(layer.encode()), start])
        return rng.uniform(-bound, bound, stop - start)

    return generate_weights(spark, network, init_block)


@dataclass(frozen=True)
class TransferResult:
    """Merged ``weights`` with an ``origin`` of ``pretrained`` or ``kept``. ``unused`` lists source-only layers."""

    weights: DataFrame
    transferred: tuple[str, ...]
    kept: tuple[str, ...]
    unused: tuple[str, ...]


def transfer_weights(
    target_df: DataFrame, pretrained_df: DataFrame, match_all: bool = False
) -> TransferResult:
    """Copy pretrained weights into target layers with matching names, leaving other layers unchanged.

    Matched layers must have the same shapes; with ``match_all``, every layer must have a match. Matching
    uses only names and shapes, a few rows per layer, so no weight values are shuffled.
    """
    tagged_dfs = [
        df.select(*WEIGHT_COLUMNS, lit(origin).alias("origin"))
        for origin, df in (("kept", target_df), ("pretrained", pretrained_df))
    ]
    combined_df = tagged_dfs[0].unionByName(tagged_dfs[1])
    target_shapes, source_shapes = {}, {}
    for row in (
        combined_df.select("origin", "layer", "param", "shape").distinct().collect()
    ):
        (target_shapes if row.origin == "kept" else source_shapes).setdefault(
            row.layer, set()
        ).add((row.param, tuple(row.shape)))

    matched, target_only, source_only = (
        tuple(sorted(names))
        for names in (
            target_shapes.keys() & source_shapes,
            target_shapes.keys() - source_shapes,
            source_shapes.keys() - target_shapes,
        )
    )
    for layer in matched:
        if target_shapes[layer] != source_shapes[layer]:
            raise ValueError(
                f"Layer {layer} has shapes {sorted(target_shapes[layer])}, but pretrained {sorted(source_shapes[layer])}"
            )
    if match_all and (target_only or source_only):
        raise ValueError(
            f"Layers without a match: {list(target_only)} in the model, {list(source_only)} in the source"
        )
    log.info(
        "Transferred %d layers; without a match in the model: %s, in the source: %s",
        len(matched),
        target_only,
        source_only,
    )

    layer_origin = when(col("layer").isin(*target_only), "kept").when(
        col("layer").isin(*matched), "pretrained"
    )
    return TransferResult(
        combined_df.filter(col("origin") == layer_origin),
        matched,
        target_only,
        source_only,
    )


def describe_weights(weights_df: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and population standard deviation of each parameter."""
    values = col("vals")
    count = F.sum(size(values))
    mean = F.sum(array_sum(values)) / count
    return weights_df.groupBy("layer", "param", "shape").agg(
        count.alias("n_values"),
        F.min(array_min(values)).cast("double").alias("min_value"),
        F.max(array_max(values)).cast("double").alias("max_value"),
        mean.alias("mean"),
        sqrt(
            greatest(F.sum(sum_of_squares(values)) / count - mean * mean, lit(0.0))
        ).alias("deviation"),
    )


def _norm(chunks: Column) -> Column:
    return sqrt(F.sum(sum_of_squares(chunks)))


def parameter_norms(weights_df: DataFrame) -> DataFrame:
    """Compute the L2 ``norm`` of each parameter."""
    return weights_df.groupBy("layer", "param").agg(_norm(col("vals")).alias("norm"))


def compare_weights(weights_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute each parameter's ``norm`` and its L2 distance (``change_norm``) from an identically chunked baseline."""
    baseline_chunks_df = baseline_df.select(
        "layer", "param", "chunk", col("vals").alias("before")
    )
    delta = zip_with(
        "vals", "before", lambda current, baseline: current.cast("double") - baseline
    )
    joined_df = weights_df.join(baseline_chunks_df, ["layer", "param", "chunk"])
    return joined_df.groupBy("layer", "param").agg(
        _norm(col("vals")).alias("norm"), _norm(delta).alias("change_norm")
    )


def classifier_rows(weights_df: DataFrame, layer: Layer) -> DataFrame:
    """Reshape a linear layer into one row per output, with a one-based ``class_no``, ``bias`` and ``weights``."""
    values_df = weights_df.filter(col("layer") == layer.name).select(
        "param", "chunk", posexplode("vals").alias("place", "value")
    )
    index = col("chunk").cast("long") * CHUNK_VALUES + col("place")
    is_bias = col("param") == "bias"
    class_no = (
        when(is_bias, index).otherwise(integer_divide(index, layer.n_in)) + 1
    ).cast("int")
    return values_df.groupBy(class_no.alias("class_no")).agg(
        F.max(when(is_bias, col("value"))).alias("bias"),
        sort_array(collect_list(when(~is_bias, struct(index, "value"))))["value"].alias(
            "weights"
        ),
    )


def parameter_histograms(
    weights_df: DataFrame, by: Sequence[str] = (), num_buckets: int = HISTOGRAM_BUCKETS
) -> DataFrame:
    """Count each parameter's finite values in equal-width buckets between its min (``lo``) and max (``hi``).

    The maximum falls in the last bucket, and a constant parameter uses only the first. Duplicate chunks are
    counted once. They cannot affect the min or max, so ranges are computed without deduplication. Values are
    shuffled once, by block, so that a large parameter is spread across many tasks.
    """
    keys = [*by, "layer", "param"]
    block = integer_divide(col("chunk"), _BLOCK_CHUNKS).alias("block")
    finite_df = weights_df.select(
        *keys, block, "chunk", finite_values(col("vals")).alias("vals")
    )
    parameter_window = Window.partitionBy(keys)
    ranges_df = finite_df.groupBy(*keys, "block").agg(
        F.min(F.min(array_min("vals")))
        .over(parameter_window)
        .cast("double")
        .alias("lo"),
        F.max(F.max(array_max("vals")))
        .over(parameter_window)
        .cast("double")
        .alias("hi"),
    )
    blocks_df = finite_df.groupBy(*keys, "block").agg(
        collect_set(struct("chunk", "vals")).alias("chunks")
    )
    exploded_value = explode(flatten("chunks.vals")).alias("value")
    values_df = blocks_df.join(ranges_df, [*keys, "block"]).select(
        *keys, "lo", "hi", exploded_value
    )
    scaled_value = try_divide(
        num_buckets * (col("value") - col("lo")), col("hi") - col("lo")
    )
    bucket = (
        least(lit(num_buckets - 1), zeroifnull(floor(scaled_value)))
        .cast("int")
        .alias("bucket")
    )
    return values_df.groupBy(*keys, bucket).agg(
        F.count("*").alias("n_values"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def parameter_quantiles(
    weights_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Summarise finite values per parameter: exact count, min and max, and quantiles within ``1 / accuracy`` in rank."""
    keys = [*by, "layer", "param"]
    values_df = weights_df.select(*keys, explode("vals").alias("stored")).filter(
        is_finite(col("stored"))
    )
    value = col("stored").cast("double")
    summary_df = values_df.groupBy(keys).agg(
        F.count("*").alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        percentile_approx(
            value, [percent / 100 for percent in percents], accuracy
        ).alias("quantiles"),
    )
    quantile_columns = {
        f"p{percent:02d}": col("quantiles")[index]
        for index, percent in enumerate(percents)
    }
    return summary_df.withColumns(quantile_columns).drop("quantiles")
