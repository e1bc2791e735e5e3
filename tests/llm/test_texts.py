"""Tests for the text tokenization, hashing, batching and span replacement helpers."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from imagetune.llm import arrays, shingles, texts
from imagetune.session import create_local_df
from tests.llm.helpers import ascii_lower, create_documents_df


@settings(deadline=None)
@given(st.lists(st.text("aBÉ \n\x00😀") | st.text()))
def test_tokens_and_spans_match_regex(strings):
    tokenized = texts.TokenizedTexts(strings, shingles.ALPHABET)
    token_indices = arrays.concat_ranges(tokenized.offsets[:-1], tokenized.counts)
    spans = tokenized.spans(token_indices, token_indices)
    actual = zip(
        tokenized.text_of,
        spans["start"],
        spans["end"],
        (tokenized.vocabulary[token_id] for token_id in tokenized.ids),
    )
    assert list(actual) == [
        (text_index, *match.span(), match[0])
        for text_index, text in enumerate(strings)
        for match in re.finditer(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    ]


def test_hash_strings_matches_spark_xxhash64(spark):
    strings = ["", "a", "größe", "😀" * 40]
    expected = [
        row[0]
        for row in create_documents_df(spark, strings)
        .select(xxhash64("text"))
        .collect()
    ]
    assert arrays.hash_strings(strings).tolist() == expected


def test_batches_are_split_by_byte_size_without_dropping_rows():
    rows = [
        None,
        "x" * (3 * texts.BATCH_BYTES),
        "",
        *["y" * (texts.BATCH_BYTES // 4)] * 8,
    ]
    batches = list(texts.split_batches_by_size([pa.record_batch({"text": rows})]))
    assert [len(batch) for batch in batches] == [2, 5, 4]


def test_overlapping_spans_are_replaced_once(spark):
    rows = [("😀abcdef", [(1, 4), (2, 3), (3, 5), (6, 7)]), ("kept", []), (None, [])]
    df = create_local_df(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = df.select(texts.replace_spans("text", col("spans"), "#"))
    assert [row[0] for row in replaced_df.collect()] == ["😀#e#", "kept", None]
