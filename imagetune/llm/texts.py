"""Vectorized text processing: batches of texts represented as arrays of code points and words.

Offsets are in code points, matching Spark and Python string functions. Null texts are treated as empty strings.
A task processes about :data:`BATCH_BYTES` of text at a time, or a single text if it exceeds that size.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from imagetune import session
from imagetune.functions.arrow import map_column
from imagetune.llm import arrays

BATCH_BYTES = 1 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SEPARATOR = np.uint32(0xFFFFFFFF)


class Alphabet(NamedTuple):
    """Regex character classes for tokenization: the word characters, and the subset of them to lowercase."""

    characters: str
    capitals: str = r"[\p{Lu}\p{Lt}]"


@functools.cache
def _build_case_folding_table(alphabet: Alphabet) -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full_like(points, _SEPARATOR)
    for match in regex.finditer(f"{alphabet.characters}+", all_chars):
        table[slice(*match.span())] = points[slice(*match.span())]
    for capital in regex.findall(alphabet.capitals, all_chars):
        table[ord(capital)] = ord(capital.lower()[0])
    return table


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and the offsets of each string."""
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return points, arrays.lengths_to_offsets([len(string) for string in strings])


def dictionary_encode_segments(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Split code points at the offsets and return the distinct segments and each segment's dictionary index."""
    buffers = [None, pa.py_buffer(offsets * points.itemsize), pa.py_buffer(points)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(encoded.dictionary).to_numpy()
    )
    joined = str(encoded.dictionary.buffers()[2][: byte_offsets[-1]], "utf-32-le")
    segments = [
        joined[start:end]
        for start, end in pairwise((byte_offsets // points.itemsize).tolist())
    ]
    return segments, encoded.indices.to_numpy()


class TokenizedTexts:
    """A batch of texts tokenized into words, with word indices running across the whole batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``. Word ``w`` belongs to text ``text_of[w]``,
    has the value ``vocabulary[ids[w]]``, and spans ``starts[w]`` to ``ends[w]`` in the concatenated texts.
    ``text_starts`` holds each text's offset in that concatenation.
    """

    def __init__(self, strings: Sequence[str], alphabet: Alphabet) -> None:
        points, self.text_starts = code_points(strings)
        folded = _build_case_folding_table(alphabet)[points]
        is_word_char = folded != _SEPARATOR
        self.starts, self.ends = arrays.runs(is_word_char, self.text_starts)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.text_of = arrays.get_parent_indices(self.counts)
        self.vocabulary, self.ids = dictionary_encode_segments(
            folded[is_word_char], arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the start and end character offsets of each inclusive word range, relative to its text."""
        text_start = self.text_starts[self.text_of[first_words]]
        return {
            "start": self.starts[first_words] - text_start,
            "end": self.ends[last_words] - text_start,
        }


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert Arrow strings to Python strings. Invalid UTF-8 bytes become replacement characters."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode("utf-8", "replace") for text in encoded]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about :data:`BATCH_BYTES` of data in ``column``."""
    for batch in batches:
        byte_offsets = arrays.lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the caller has already configured it.

    Spark keeps several off-heap copies of each batch, which by default takes hundreds of megabytes per task.
    The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    **extra_columns: Column,
) -> Column:
    """Return a column computed by ``func(strings, **extra_arrays)``, which must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_size(
            map(pa.RecordBatch.from_struct_array, batches)
        ):
            yield func(
                to_python_strings(batch["text"]),
                **{name: batch[name] for name in batch.column_names[1:]},
            )

    _limit_arrow_batch_size(SparkSession.active())
    fields = {
        "text": (col(text) if isinstance(text, str) else text).cast("string"),
        **extra_columns,
    }
    return map_column(
        apply,
        result_type,
        struct(*(column.alias(name) for name, column in fields.items())),
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over Arrow batches. Each output batch is a dictionary of columns matching ``schema``."""
    session.ship_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = session.arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def pack_row(df: DataFrame, **columns: str) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the given columns, to avoid name collisions with added columns."""
    return df.select(
        struct("*").alias("row"),
        *(col(column).alias(name) for name, column in columns.items()),
    )


def count_words(df: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Aggregate ``label, text`` rows into ``label, word, count``. Counts are pre-aggregated before the shuffle."""

    def count_batch(input_batch: pa.RecordBatch) -> Iterator[dict]:
        for batch in split_batches_by_size([input_batch]):
            words = TokenizedTexts(to_python_strings(batch["text"]), alphabet)
            labels = batch["label"].dictionary_encode("encode")
            label_ids = labels.indices.to_numpy().astype(np.int64)[words.text_of]
            packed_keys, counts = np.unique(
                label_ids << 32 | words.ids, return_counts=True
            )
            vocabulary = pa.array(words.vocabulary, pa.string())
            label = labels.dictionary.take(packed_keys >> 32)
            word = vocabulary.take(packed_keys & 0xFFFFFFFF)
            yield {"label": label, "word": word, "count": counts}

    schema = (
        f"label {df.schema['label'].dataType.simpleString()}, word string, count long"
    )
    partial_counts_df = map_batches(df.select("label", "text"), count_batch, schema)
    return partial_counts_df.groupBy("label", "word").agg(F.sum("count").alias("count"))


def replace_spans(text: str, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with ``replacement``. Spans must be sorted by start; overlaps are merged."""

    def replace(string: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts.append(string[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return replacement.join([*parts, string[cursor:]])

    def replace_batch(strings: list[str], spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                replace(string, text_spans)
                for string, text_spans in zip(strings, spans.to_pylist())
            ],
            pa.string(),
        )

    has_spans = size(spans) > 0
    replaced = map_texts(
        replace_batch, "string", when(has_spans, col(text)), spans=spans
    )
    return when(has_spans, replaced).otherwise(col(text))
