"""Shared streaming helpers for reading file streams, deduplicating rows and starting restartable queries.

No job uses a watermark, because duplicates and late rows must be handled however late they arrive. State
therefore grows with the number of distinct keys, and is kept on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from imagetune import session
from imagetune.sources.tables import SCHEMAS

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, delivery_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the named table's schema.

    A backlog is processed in micro-batches of about ``delivery_bytes``, by default 1 GB per core.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": delivery_bytes or session.cores(spark) << 30,
        # By default Spark ignores files that are a week older than the newest it has seen.
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(folder)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row that arrives for each key.

    Spark's stateful operator has no map-side step, so all duplicates of a hot key would go to a single task.
    Each Arrow batch is therefore deduplicated before the shuffle to reduce skew.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that checkpoints under ``target``, so that a restart resumes where it left off.

    The query polls for input every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it
    processes all available input and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with session.settings(spark, _ROCKSDB_STATE_CONF):
        return (
            writer.option("checkpointLocation", f"{target}/progress")
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    changes_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows to ``process_batch``, which must be idempotent."""
    writer = changes_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return start(changes_df.sparkSession, writer, target, trigger_interval)
