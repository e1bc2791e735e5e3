"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are broadcast as a set of hashes. Every window of every document is
looked up map-side, and each candidate is verified word by word, so hash collisions cause no false positives.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from imagetune import session
from imagetune.functions.arrow import struct_array
from imagetune.llm import arrays, texts
from imagetune.operators import ordered
from imagetune.sources import storage

# Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
ALPHABET = texts.Alphabet(r"[0-9A-Za-z\x80-\U0010FFFF]", "[A-Z]")
SHARD_BYTES = 16 << 20
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_TYPE = (
    f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"
)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_share: float = 0.05,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark, a table of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of a benchmark item; a shorter item forms a single window. A document's
    word matches if it lies in an occurrence of a window. These columns are added, replacing any of the same name:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``item_ids``: the ids of items with a matching window, as sorted, distinct strings;
    - ``spans``: the start and end of each run of matched words;
    - ``contaminated``: whether at least one word, and at least ``min_share`` of all words, matched.

    Null and empty texts have no words, in either input. Each row is evaluated independently and in full, so
    duplicates are preserved. An item with a null id matches words but is not listed. An empty benchmark matches
    nothing.

    A benchmark larger than ``shard_bytes`` is broadcast one shard at a time, with the same result: each
    additional shard costs a scan of the documents, and only its matches are joined back.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    *earlier_shards, last_shard = _split_into_shards(items, shard_bytes)
    if earlier_shards:
        earlier_df = _scan_earlier_shards(documents, earlier_shards, window, text)
        joined = documents.join(
            earlier_df, sha2(documents[text], 256) == earlier_df["found.digest"], "left"
        )
        matches = _match_windows(last_shard, window, text, earlier_df["found.spans"])
        item_ids = concat(
            matches["item_ids"], coalesce(earlier_df["found.item_ids"], array())
        )
        return joined.withColumns(
            _build_contamination_columns(matches, item_ids, min_share)
        ).drop(earlier_df["found"])
    matches = _match_windows(last_shard, window, text)
    return documents.withColumns(
        _build_contamination_columns(matches, matches["item_ids"], min_share)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that :func:`find_overlaps` flags as contaminated and return the rest unchanged."""
    annotated = find_overlaps(
        texts.pack_row(documents, text=text), benchmark, **options
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def cut_overlaps(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Remove the spans found by :func:`find_overlaps` from each text, keeping all rows. Null texts stay null."""
    annotated = find_overlaps(
        texts.pack_row(documents, text=text), benchmark, **options
    )
    cleaned = col("row").withField(text, texts.replace_spans("text", col("spans"), ""))
    return annotated.select(cleaned.alias("row")).select("row.*")


def _build_contamination_columns(
    matches: Column, item_ids: Column, min_share: float
) -> dict[str, Column]:
    threshold = Fraction(min_share).limit_denominator()
    meets_threshold = (
        matches["n_hit"] * threshold.denominator
        >= matches["n_words"] * threshold.numerator
    )
    return {
        "n_words": matches["n_words"],
        "n_hit": matches["n_hit"],
        "item_ids": sort_array(array_distinct(item_ids)),
        "spans": matches["spans"],
        "contaminated": (matches["n_hit"] > 0) & meets_threshold,
    }


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the items into shards, each of which may exceed ``shard_bytes`` by less than one item."""
    size = octet_length(concat_ws("", "item_id", "text")) + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= shard_bytes:
        return [items]
    cumulative = ordered.with_running_aggregates_by_range(
        items.distinct(), [], ["item_id", "text"], through=ordered.total(size)
    )
    sharded = storage.truncate_lineage(
        cumulative.withColumn("shard", floor((col("through") - size) / shard_bytes))
    )
    return [
        sharded.filter(col("shard") == row.shard)
        for row in sharded.select("shard").distinct().collect()
    ]


def _scan_earlier_shards(
    documents: DataFrame, shards: Sequence[DataFrame], window: int, text: str
) -> DataFrame:
    """Return one row of merged matches for each distinct text that matches any of the shards."""

    def scan_shard(shard: DataFrame) -> DataFrame:
        matches = _match_windows(shard, window, text)
        digest = sha2(col(text), 256).alias("digest")
        return documents.select(
            digest,
            matches["spans"].alias("spans"),
            matches["item_ids"].alias("item_ids"),
        )

    matches = functools.reduce(DataFrame.union, map(scan_shard, shards)).filter(
        F.size("spans") > 0
    )
    merged = matches.groupBy("digest").agg(
        *(flatten(collect_set(name)).alias(name) for name in matches.columns[1:])
    )
    return session.broadcast_if_small(merged.select(struct("*").alias("found")))[0]


def _match_windows(
    items: DataFrame, window: int, text: str, earlier_spans: Column | None = None
) -> Column:
    """Match the items' windows against a text column. Words in ``earlier_spans`` also count as matched."""
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window)
    )

    def scan_batch(strings: list[str], earlier: pa.ListArray) -> pa.Array:
        words = texts.TokenizedTexts(strings, ALPHABET)
        match_mask, text_indices, item_ids = broadcast_index.value.search(words)
        text_starts = words.text_starts[pc.list_parent_indices(earlier).to_numpy()]
        start, end = (
            np.searchsorted(words.starts, text_starts + bound.to_numpy())
            for bound in earlier.flatten().flatten()
        )
        match_mask[arrays.concat_ranges(start, end - start)] = True
        start, end = arrays.runs(match_mask, words.offsets)
        spans = struct_array(**words.spans(start, end - 1))
        return struct_array(
            n_words=words.counts,
            n_hit=np.bincount(words.text_of[match_mask], minlength=len(strings)),
            item_ids=arrays.group_by_parent(item_ids, text_indices, len(strings)),
            spans=arrays.group_by_parent(spans, words.text_of[start], len(strings)),
        )

    empty_spans = array().cast(_SPANS_TYPE)
    earlier = (
        empty_spans if earlier_spans is None else coalesce(earlier_spans, empty_spans)
    )
    return texts.map_texts(scan_batch, _FINDINGS_TYPE, text, earlier=earlier)


def _windows_equal(
    ids: np.ndarray,
    starts: np.ndarray,
    other_ids: np.ndarray,
    other_starts: np.ndarray,
    length: int,
):
    return np.logical_and.reduce(
        [
            ids[starts + offset] == other_ids[other_starts + offset]
            for offset in range(length)
        ]
    )


class _WindowIndex:
    """Hash-sorted index from each distinct window of one length to its first position and the items containing it."""

    def __init__(
        self, words: texts.TokenizedTexts, items: np.ndarray, length: int
    ) -> None:
        window_counts = words.counts[items] - length + 1
        starts = arrays.concat_ranges(words.offsets[items], window_counts)
        item_indices = np.repeat(items, window_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = arrays.extend_hashes(hashes, words.ids[starts + offset])
        order = np.argsort(hashes, kind="stable")
        starts = starts[order]
        item_indices = item_indices[order]
        is_new_window = np.append(
            True, ~_windows_equal(words.ids, starts[1:], words.ids, starts[:-1], length)
        )
        is_new_posting = is_new_window | (np.diff(item_indices, prepend=-1) != 0)
        self.hashes = hashes[order][is_new_window]
        self.starts = starts[is_new_window]
        self.items = item_indices[is_new_posting]
        self.item_offsets = np.append(
            np.flatnonzero(is_new_window[is_new_posting]), len(self.items)
        )


class _BenchmarkIndex:
    """Index of all windows in the given items. Words are dictionary-encoded, so equal ids mean equal words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = texts.TokenizedTexts(
            texts.to_python_strings(items["text"].combine_chunks()), ALPHABET
        )
        lengths = np.minimum(words.counts, window)
        self._item_ids = items["item_id"].combine_chunks()
        self._ids = words.ids
        self._numbers = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        self._windows = {
            n: _WindowIndex(words, np.flatnonzero(lengths == n), n)
            for n in set(lengths.tolist()) - {0}
        }

    def search(
        self, words: texts.TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return a mask of matched words, and parallel arrays of text indices and matched item ids, sorted by text."""
        match_mask = np.zeros(len(words.ids), bool)
        pairs = [np.empty(0, np.int64)]
        for length, positions, window_idx in self._occurrences(words):
            for offset in range(length):
                match_mask[positions + offset] = True
            windows = self._windows[length]
            text_idx, window_idx = np.divmod(
                np.unique(words.text_of[positions] << 32 | window_idx), 1 << 32
            )
            start = windows.item_offsets[window_idx]
            end = windows.item_offsets[window_idx + 1]
            pairs.append(
                np.repeat(text_idx, end - start) << 32
                | windows.items[arrays.concat_ranges(start, end - start)]
            )
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        item_ids = self._item_ids.take(item_idx)
        return (
            match_mask,
            text_idx[item_ids.is_valid().to_numpy(zero_copy_only=False)],
            item_ids.drop_null(),
        )

    def _occurrences(
        self, words: texts.TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window length, the word positions where matches start, and the indices of the matched windows."""
        vocabulary_ids = np.array(
            [self._numbers.get(word, -1) for word in words.vocabulary], np.int32
        )
        ids = np.append(vocabulary_ids[words.ids], -1)
        positions = np.flatnonzero(ids >= 0)
        text_ends = words.offsets[words.text_of[positions] + 1]
        hashes = np.zeros(len(positions), np.uint64)
        for length in range(1, max(self._windows, default=0) + 1):
            can_extend = (positions + length <= text_ends) & (
                ids[positions + length - 1] >= 0
            )
            positions = positions[can_extend]
            text_ends = text_ends[can_extend]
            hashes = arrays.extend_hashes(
                hashes[can_extend], ids[positions + length - 1]
            )
            if windows := self._windows.get(length):
                query_idx, window_idx = arrays.find_all_matches(windows.hashes, hashes)
                verified = _windows_equal(
                    ids,
                    positions[query_idx],
                    self._ids,
                    windows.starts[window_idx],
                    length,
                )
                yield length, positions[query_idx[verified]], window_idx[verified]
