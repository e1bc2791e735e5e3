"""Network weights and their distribution to Spark tasks.

A weights table has one row per chunk of a parameter flattened in row-major order. The total size is
known from the network before any data is read. Weights up to ``BROADCAST_LIMIT_BYTES`` are held in
memory and broadcast. Larger weights stay in shared storage, where tasks read and update them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from imagetune import session
from imagetune.functions import arrow
from imagetune.functions.numbers import integer_divide
from imagetune.model.network import Network, ParameterName
from imagetune.operators import ordered
from imagetune.sources import storage

CHUNK_VALUES = 4096
BROADCAST_LIMIT_BYTES = 64 << 20
_IN_TASK_LIMIT_BYTES = 1_000_000

# NumPy dtype for each supported precision, keyed by Spark type name.
DTYPES = {"float": np.dtype(np.float32), "double": np.dtype(np.float64)}

WEIGHT_COLUMNS = ("layer", "param", "shape", "chunk", "vals")

Shapes = Mapping[ParameterName, tuple[int, ...]]

# Stored weights cached across tasks in this Python worker, keyed by (path, column). Holds at most one entry.
_worker_cache: dict[tuple[str, str], dict[ParameterName, np.ndarray]] = {}


def weights_schema(precision: str) -> str:
    return f"layer string, param string, shape array<int>, chunk int, vals array<{precision}>"


def chunked(values: np.ndarray) -> pa.ListArray:
    """Flatten an array and split it into chunks of at most ``CHUNK_VALUES`` values."""
    offsets = np.array([*range(0, values.size, CHUNK_VALUES), values.size], np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def build_chunk_batch(
    name: ParameterName,
    shape: tuple[int, ...],
    values: np.ndarray,
    first_chunk: int = 0,
) -> pa.RecordBatch:
    """Build the weights table rows for a parameter, or for a slice of it starting at ``first_chunk``."""
    chunks = chunked(values)
    metadata_columns = [
        pa.repeat(value, len(chunks))
        for value in (*name, pa.scalar(shape, pa.list_(pa.int32())))
    ]
    chunk_ids = np.arange(first_chunk, first_chunk + len(chunks), dtype=np.int32)
    return pa.record_batch([*metadata_columns, chunk_ids, chunks], names=WEIGHT_COLUMNS)


def write_values(table: DataFrame, path: str) -> None:
    """Write weights to Parquet.

    Weights do not benefit from dictionary encoding or compression, so both are disabled. Small row groups
    limit the writer's buffer size.
    """
    options = {
        "parquet.enable.dictionary": False,
        "compression": "none",
        "parquet.block.size": 16 << 20,
    }
    table.write.options(**options).parquet(path)


@dataclass(frozen=True, eq=False)
class InMemoryWeights:
    """Weights that are small enough to hold in memory and broadcast."""

    arrays: Mapping[ParameterName, np.ndarray]
    precision: str

    def table(self, spark: SparkSession) -> DataFrame:
        arrow_table = pa.Table.from_batches(
            build_chunk_batch(name, values.shape, values)
            for name, values in self.arrays.items()
        )
        return spark.createDataFrame(
            arrow_table.combine_chunks(), weights_schema(self.precision)
        ).coalesce(1)

    def share(
        self, spark: SparkSession, lasting: bool = False
    ) -> InMemoryWeights | Broadcast:
        """Return a handle that exposes the arrays to tasks through ``value``.

        Very small weights are serialized in the task closure instead of being broadcast.
        """
        if (
            sum(values.nbytes for values in self.arrays.values())
            <= _IN_TASK_LIMIT_BYTES
        ):
            return self
        return spark.sparkContext.broadcast(dict(self.arrays))

    @property
    def value(self) -> Mapping[ParameterName, np.ndarray]:
        return self.arrays


@dataclass(frozen=True)
class StoredWeights:
    """Weights stored in one ``column`` of a scratch table in shared storage.

    Chunks are packed as raw bytes, which Spark transfers many times faster than numeric arrays.
    """

    path: str
    shapes: Shapes
    precision: str
    column: str = "weights"
    lasting: bool = False

    def packed(self, spark: SparkSession) -> DataFrame:
        """Read the packed chunks as ``layer``, ``param``, ``chunk`` and a binary ``data`` column."""
        return (
            spark.read.schema(_packed_schema(self.column))
            .parquet(self.path)
            .withColumnRenamed(self.column, "data")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        shapes = self.shapes
        dtype = DTYPES[self.precision]

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                layers, params, _, data = (
                    column.to_pylist() for column in batch.columns
                )
                shape = pa.array(
                    [shapes[name] for name in zip(layers, params)], pa.list_(pa.int32())
                )
                values = arrow.list_array(
                    [np.frombuffer(chunk, dtype) for chunk in data], dtype
                )
                yield pa.record_batch(
                    [batch["layer"], batch["param"], shape, batch["chunk"], values],
                    names=WEIGHT_COLUMNS,
                )

        session.ship_package(spark)
        return self.packed(spark).mapInArrow(
            unpack_batches, weights_schema(self.precision)
        )

    def share(self, spark: SparkSession, lasting: bool = False) -> StoredWeights:
        """Return a handle that exposes the arrays to tasks through ``value``.

        If ``lasting`` is true, each worker reads the weights once and caches them.
        """
        return replace(self, lasting=lasting)

    @property
    def value(self) -> dict[ParameterName, np.ndarray]:
        arrays = _worker_cache.get((self.path, self.column))
        if arrays is None:
            _worker_cache.clear()
            flat_arrays = self.read(
                {name: range(math.prod(shape)) for name, shape in self.shapes.items()}
            )
            arrays = {
                name: values.reshape(self.shapes[name])
                for name, values in flat_arrays.items()
            }
        if self.lasting:
            _worker_cache[self.path, self.column] = arrays
        return arrays

    def read(
        self, ranges: Mapping[ParameterName, range]
    ) -> dict[ParameterName, np.ndarray]:
        """Read slices of flattened parameters from within a task. Index ranges must be chunk-aligned."""
        flat_arrays = {
            name: np.empty(len(indices), DTYPES[self.precision])
            for name, indices in ranges.items()
        }
        missing_bytes = sum(values.nbytes for values in flat_arrays.values())
        for batch in self._read_in_task(ranges):
            for layer, param, chunk, data in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if chunk * CHUNK_VALUES in (indices := ranges.get((layer, param), ())):
                    copy_chunk_into(
                        flat_arrays[layer, param],
                        chunk - indices.start // CHUNK_VALUES,
                        data,
                    )
                    missing_bytes -= len(data)
        if missing_bytes:
            raise OSError(f"This executor does not see all the weights in {self.path}")
        return flat_arrays

    def _read_in_task(
        self, ranges: Mapping[ParameterName, range]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, directory = storage.arrow_location(self.path)
        columns = ["layer", "param", "chunk", self.column]
        for file_info in filesystem.get_file_info(pyarrow.fs.FileSelector(directory)):
            if file_info.extension == "parquet":
                with pq.ParquetFile(
                    file_info.path, filesystem=filesystem, buffer_size=1 << 22
                ) as parquet_file:
                    for group_index in range(parquet_file.num_row_groups):
                        if _may_contain_chunks(
                            parquet_file.metadata.row_group(group_index), ranges
                        ):
                            yield from parquet_file.iter_batches(
                                256, [group_index], columns, use_threads=False
                            )


Weights = InMemoryWeights | StoredWeights


def _packed_schema(column: str) -> str:
    return f"layer string, param string, chunk int, {column} binary"


def _may_contain_chunks(
    row_group: pq.RowGroupMetaData, ranges: Mapping[ParameterName, range]
) -> bool:
    """Return whether a row group may contain a requested chunk, based on its min/max statistics."""
    columns = {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }

    def may_overlap(column: str, lower: str | int, upper: str | int) -> bool:
        stats = columns[column].statistics
        return (
            stats is None
            or not stats.has_min_max
            or (stats.min <= upper and lower <= stats.max)
        )

    return any(
        may_overlap("layer", layer, layer)
        and may_overlap(
            "chunk", indices[0] // CHUNK_VALUES, indices[-1] // CHUNK_VALUES
        )
        for (layer, _), indices in ranges.items()
    )


def copy_chunk_into(flat_array: np.ndarray, chunk: int, data: bytes) -> None:
    """Copy a packed chunk into a flat array at the chunk's offset."""
    flat_array[chunk * CHUNK_VALUES : (chunk + 1) * CHUNK_VALUES] = np.frombuffer(
        data, flat_array.dtype
    )


def pack(chunks: pa.ListArray) -> pa.BinaryArray:
    """Convert each numeric chunk to raw bytes."""
    return arrow.binary_array(
        [values.view(np.uint8) for values in chunks.to_numpy(zero_copy_only=False)]
    )


def load_weights(
    network: Network, table: DataFrame, precision: str = "float"
) -> Weights:
    """Load a network's weights from a table, raising an error if any parameter is missing or incomplete.

    Input chunks may be of any size.
    """
    if precision not in DTYPES:
        raise ValueError(
            f"The precision must be one of {sorted(DTYPES)}, not {precision!r}"
        )
    shapes = {
        layer.name: layer.parameter_shapes
        for layer in network.layers
        if layer.parameter_shapes
    }
    expected_shapes = from_json(
        lit(json.dumps(shapes)), "map<string, map<string, array<int>>>"
    )[col("layer")]
    # Discard values with an unexpected shape, since only the network's shapes bound how much data is read.
    values = when(expected_shapes[col("param")] == col("shape"), col("vals")).otherwise(
        array()
    )
    weights_df = (
        table.filter(expected_shapes.isNotNull())
        .select(*WEIGHT_COLUMNS)
        .withColumn("vals", values.cast(f"array<{precision}>"))
    )
    can_broadcast = (
        network.n_values * DTYPES[precision].itemsize <= BROADCAST_LIMIT_BYTES
    )
    return (
        _collect_weights(network, weights_df, precision)
        if can_broadcast
        else _store_weights(network, weights_df, precision)
    )


def _store_weights(network: Network, table: DataFrame, precision: str) -> StoredWeights:
    """Write packed weights to shared storage, collecting only the chunk metadata for validation."""

    def pack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pack, batches)

    spark = table.sparkSession
    path = storage.new_scratch_path(table.sparkSession, "weights")
    data = arrow.map_column(pack_batches, "binary", col("vals"))
    packed_df = table.select(
        "layer",
        "param",
        "shape",
        "chunk",
        F.size("vals").alias("size"),
        data.alias("weights"),
    )
    write_values(packed_df, path)
    stored_df = spark.read.schema(packed_df.schema).parquet(path)
    _check_size_limit(network, stored_df.select("size"))
    chunk_metadata = stored_df.drop("weights").toArrow()
    if not _validate_chunks(
        network, zip(*(column.to_pylist() for column in chunk_metadata.columns))
    ):
        path = storage.new_scratch_path(spark, "weights")
        write_values(_rechunk(stored_df, DTYPES[precision].itemsize), path)
    return StoredWeights(path, network.parameters, precision)


def _rechunk(packed_df: DataFrame, itemsize: int) -> DataFrame:
    """Split and merge packed chunks of arbitrary size into chunks of ``CHUNK_VALUES`` values."""
    size = col("size")
    chunk = col("chunk")
    end = col("end")
    offsets_df = ordered.with_running_aggregates(
        packed_df.filter(size > 0),
        ["layer", "param"],
        chunk,
        ["chunk"],
        end=ordered.total(size),
    )
    target_chunks = sequence(
        integer_divide(end - size, CHUNK_VALUES), integer_divide(end - 1, CHUNK_VALUES)
    )
    start = greatest(end - size, chunk * CHUNK_VALUES)
    stop = least(end, (chunk + 1) * CHUNK_VALUES)
    data = substring(
        "weights", (start - end + size) * itemsize + 1, (stop - start) * itemsize
    )
    slices = sort_array(collect_list(struct(start, data.alias("data"))))["data"]
    concatenated = aggregate(slices, lit(b""), lambda acc, x: concat(acc, x)).alias(
        "weights"
    )
    exploded_df = offsets_df.withColumn("chunk", explode(target_chunks))
    return exploded_df.groupBy("layer", "param", chunk.cast("int").alias("chunk")).agg(
        concatenated
    )


def _check_size_limit(network: Network, sizes_df: DataFrame) -> None:
    """Check the value count in Spark so that a later collect is bounded by the network's size."""
    num_values = sizes_df.agg(F.sum(greatest("size", lit(1)))).first()[0] or 0
    if num_values > network.n_values:
        raise ValueError(
            f"Some chunks are missing, incomplete or repeated: {num_values} values for {network.n_values}"
        )


def _collect_weights(
    network: Network, table: DataFrame, precision: str
) -> InMemoryWeights:
    _check_size_limit(network, table.select(F.size("vals").alias("size")))
    arrow_table = table.toArrow().sort_by("chunk")
    layers, params, shapes, chunks = (
        column.to_pylist() for column in arrow_table.columns[:4]
    )
    _validate_chunks(
        network,
        zip(
            layers,
            params,
            shapes,
            chunks,
            pc.list_value_length(arrow_table["vals"]).to_pylist(),
        ),
    )
    chunks_by_param = {name: [] for name in network.parameters}
    for layer, param, values in zip(layers, params, arrow_table["vals"]):
        chunks_by_param[layer, param].append(
            values.values.to_numpy(zero_copy_only=False)
        )
    arrays = {
        name: np.concatenate(chunks_by_param[name]).reshape(shape)
        for name, shape in network.parameters.items()
    }
    return InMemoryWeights(arrays, precision)


def _validate_chunks(network: Network, chunks: Iterable[tuple]) -> bool:
    """Validate (layer, param, shape, chunk, size) tuples against the network.

    Return whether the chunks are already aligned to ``CHUNK_VALUES`` and need no rechunking.
    """
    sizes_by_param = {name: [] for name in network.parameters}
    is_aligned = True
    for layer, param, shape, chunk, size in chunks:
        expected_shape = network.parameters.get((layer, param))
        if tuple(shape) != expected_shape:
            raise ValueError(
                f"{layer} {param} has shape {tuple(shape)}, but network {network.name} needs {expected_shape}"
            )
        sizes_by_param[layer, param].append((chunk, size))
    for (layer, param), shape in network.parameters.items():
        sorted_chunks = sorted(sizes_by_param[layer, param])
        chunk_ids = [chunk for chunk, _ in sorted_chunks]
        lengths = [size for _, size in sorted_chunks]
        if chunk_ids != list(range(len(sorted_chunks))) or sum(lengths) != math.prod(
            shape
        ):
            raise ValueError(
                f"{layer} {param} is missing, incomplete or repeated; it needs {math.prod(shape)} values"
            )
        is_aligned &= (
            set(lengths[:-1]) <= {CHUNK_VALUES} and 0 < lengths[-1] <= CHUNK_VALUES
        )
    return is_aligned


@dataclass(frozen=True)
class Model:
    """A network and its complete set of weights. Computation uses the precision of the weights."""

    network: Network
    weights: Weights

    @classmethod
    def from_table(
        cls, network: Network, table: DataFrame, precision: str = "float"
    ) -> Model:
        return cls(network, load_weights(network, table, precision))

    @property
    def dtype(self) -> np.dtype:
        return DTYPES[self.weights.precision]

    def up_to(self, layer_name: str) -> Model:
        return Model(self.network.up_to(layer_name), self.weights)
