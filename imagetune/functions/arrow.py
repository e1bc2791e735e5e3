"""Helpers for converting columns between Arrow and NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from imagetune import session


def map_column(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply a generator function to a column as an iterator Arrow UDF.

    The generator may yield smaller batches than it receives, which bounds memory when output rows are larger.
    Spark chains nested calls in a single Python pass, so intermediate results never reach the JVM.
    """
    session.ship_package(SparkSession.active())
    return arrow_udf(func, return_type)(column)


def pieces(batches: Iterable, max_rows: int) -> Iterator:
    """Split arrays or record batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _compute_offsets(rows) -> np.ndarray:
    return np.cumsum([0, *(row.size for row in rows)], dtype=np.int32)


def _flatten_rows(rows, dtype) -> np.ndarray:
    if isinstance(rows, np.ndarray):
        return np.ascontiguousarray(rows, dtype).reshape(-1)
    return np.concatenate([np.empty(0, dtype), *rows], axis=None, dtype=dtype)


def list_array(rows, dtype) -> pa.ListArray:
    """Build an Arrow list array with one flattened list per NumPy array."""
    return pa.ListArray.from_arrays(_compute_offsets(rows), _flatten_rows(rows, dtype))


def binary_array(rows) -> pa.BinaryArray:
    """Build an Arrow binary array with one byte string per uint8 array."""
    buffers = [
        None,
        pa.py_buffer(_compute_offsets(rows)),
        pa.py_buffer(_flatten_rows(rows, np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``valid_mask`` is true and fill the rest with nulls."""
    if valid_mask.all():
        return values
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
