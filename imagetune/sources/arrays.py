"""Import externally trained weights from NumPy files."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from imagetune import session
from imagetune.model.weights import CHUNK_VALUES, build_chunk_batch, weights_schema
from imagetune.sources.files import FileSource, read_files

ARRAY_FILE = r"(?:^|/)([A-Za-z0-9_]+)\.(weight|bias)\.npy(\.gz)?(?![\s\S])"
_BATCH_VALUES = 256 * CHUNK_VALUES


def read_npy_weights(spark: SparkSession, source: FileSource) -> DataFrame:
    """Read ``<layer>.weight.npy`` and ``<layer>.bias.npy`` files from a folder or file table into a weights table.

    Any framework can export this format. Convolution weights must be [out, in, row, column] with BGR input channels,
    and dense weights [out, in]. Files may be gzip-compressed (``.npy.gz``) and contain floats of any width, byte order
    and memory layout. Other files are ignored. A corrupt file, or duplicate files for one parameter, fails the job.
    Each file is read by a single task.
    """

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            layer, param, gzip_suffix = re.search(ARRAY_FILE, path).groups()
            values = _read_array(path, io.BytesIO(content.as_py()), bool(gzip_suffix))
            for start in range(0, values.size, _BATCH_VALUES):
                flat_values = values.flat[start : start + _BATCH_VALUES].astype(
                    np.float32
                )
                yield build_chunk_batch(
                    (layer, param), values.shape, flat_values, start // CHUNK_VALUES
                )

    files_df = read_files(spark, source).filter(col("path").rlike(ARRAY_FILE))
    param_key = (regexp_extract("path", ARRAY_FILE, group) for group in (1, 2))
    param_paths_df = files_df.groupBy(*param_key).agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    if duplicate := param_paths_df.filter("one != other").first():
        raise ValueError(
            f"{duplicate.one} and {duplicate.other} hold the same parameter"
        )
    session.ship_package(spark)
    return files_df.select("path", "content").mapInArrow(
        to_chunks, weights_schema("float")
    )


def _read_array(path: str, content: io.BytesIO, is_gzipped: bool) -> np.ndarray:
    stream = gzip.open(content) if is_gzipped else content
    try:
        values = np.lib.format.read_array(stream, allow_pickle=False)
        # Reading to EOF also verifies the checksum of a gzipped file.
        if stream.read(1) or values.dtype.kind != "f":
            raise ValueError("it is not just an array of floats")
    except Exception as error:
        raise ValueError(f"Damaged array file {path}: {error}") from error
    return values
