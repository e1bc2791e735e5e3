"""DataFrame helpers and brute-force reference implementations for the corpus tests."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from imagetune.session import create_local_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id has several rows"
    return rows_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(
    sets: dict[int, set], threshold_percent: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the intersection and union sizes of each pair whose Jaccard similarity meets the threshold."""
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): (overlap, union)
        for a, b, overlap, union in sizes
        if 100 * overlap >= threshold_percent * union
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def compute_overlaps(
    texts: dict[int, str | None], items: list[tuple], window: int
) -> dict[int, tuple]:
    """Return each document's word count, matched word count and sorted matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    expected = {}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return expected
