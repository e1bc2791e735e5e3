"""The Parquet tables that the named queries read, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from imagetune import session
from imagetune.functions.pixels import IMAGE_TYPE
from imagetune.sources import storage

# Number of 64-bit words in a Bloom filter. This caps its broadcast size at 32 MB.
BLOOM_FILTER_WORDS = 1 << 21
_SMALL_TABLE_BYTES = 64 << 20

_CHUNK_COLUMNS = "kind string, layer string, param string, shape array<int>, chunk int, vals array<float>"
SGD_COLUMNS = (
    "learning_rate double, learning_rate_decay double, weight_decay double, momentum double, dampening double, "
    "nesterov boolean"
)

SCHEMAS = {
    "image_files": "path string, collection string, modified_at timestamp, length long, content binary",
    "decoded_images": f"image_id long, split string, label int, decoded_at timestamp, image {IMAGE_TYPE}",
    "network_layers": (
        "network string, layer_no int, layer string, kind string, image_size int, n_in int, n_out int, "
        "kernel int, stride int, pad int, drop_rate double"
    ),
    "saved_models": f"model string, network string, epoch int, iteration long, {SGD_COLUMNS}",
    "saved_weights": f"model string, {_CHUNK_COLUMNS}",
    "weight_files": "path string, length long, content binary",
    "training_runs": (
        "run_id long, app_name string, started_at timestamp, model_name string, class_num int, batch_size int, "
        f"max_epoch int, {SGD_COLUMNS}, checkpoint_every int"
    ),
    "run_scalars": (
        "run_id long, phase string, tag string, iteration long, epoch int, value float, written_at timestamp"
    ),
    "run_checkpoints": (
        "checkpoint_id long, run_id long, iteration long, epochs_done int, n_values long, saved_at timestamp"
    ),
    "checkpoint_chunks": f"checkpoint_id long, {_CHUNK_COLUMNS}",
    "image_scores": "score_id long, run_id long, label int, logits array<float>, scored_at timestamp",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def deduplicate_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a filtered Parquet scan of wide rows by key, distributing the result across all cores.

    Rows that share a key must be identical. Duplicate keys are found by reading only the key column. If there are
    few, a broadcast join drops the extra rows without shuffling the scan. If there are many, only the rows that
    match a Bloom filter of those keys are shuffled. A small table is simply repartitioned by key and deduplicated.
    """
    num_cores = session.cores(scan_df.sparkSession)
    if (
        session.estimated_bytes(scan_df) <= _SMALL_TABLE_BYTES
        and scan_df.rdd.getNumPartitions() <= num_cores
    ):
        return scan_df.repartition(num_cores, key).dropDuplicates([key])
    duplicate_keys_df, is_broadcast = session.broadcast_if_small(
        _first_duplicate_locations(scan_df, key)
    )
    if is_broadcast:
        joined_df = scan_df.withColumn("_place", _row_location()).join(
            duplicate_keys_df, key, "left"
        )
        return joined_df.filter(
            col("_first").isNull() | (col("_first") == col("_place"))
        ).select(scan_df.columns)

    candidates_df, unique_df = split_by_bloom_filter(scan_df, duplicate_keys_df, key)
    return unique_df.union(candidates_df.dropDuplicates([key]))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key might be in ``keys_df`` and rows whose key is definitely not.

    Uses a broadcast Bloom filter, so ``keys_df`` can be any size and ``df`` is not shuffled.
    """
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS)).alias("_word")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({salt}, `{key}`))" for salt in range(3))
    )
    cast_keys_df = keys_df.select(col(key).try_cast(df.schema[key].dataType).alias(key))
    bloom_df = storage.truncate_lineage(
        cast_keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    )
    joined_df = df.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    might_contain = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return joined_df.filter(might_contain).select(df.columns), joined_df.filter(
        ~might_contain
    ).select(df.columns)


def _row_location() -> Column:
    """Return a row's file path hash and row index, which distinguish otherwise identical rows."""
    return struct(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def _first_duplicate_locations(scan_df: DataFrame, key: str) -> DataFrame:
    key_counts_df = scan_df.groupBy(key).agg(
        F.min(_row_location()).alias("_first"), count("*").alias("copies")
    )
    return key_counts_df.filter(col("copies") > 1).drop("copies")
