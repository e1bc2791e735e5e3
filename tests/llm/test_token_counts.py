"""Tests for prefix token counts, checked against encoding each prefix with the tokenizers library."""

import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from imagetune.llm import queries, token_counts
from imagetune.llm.bpe_prefixes import PrefixTokenCounter
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    read_rows,
)

FRAGMENTS = [
    *"'' \n\t\r\x1c\x85\xa0slrevtdm.=0é中😀",
    "  ",
    "\n\n",
    "'ll",
    " the",
    "tion",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixTokenCounter(path)


@pytest.fixture(scope="module")
def tokens(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
@example(
    [
        "=" * 200,
        "a" * 99,
        " " * 40 + "x",
        "we'l",
        "l",
        "x'",
        "s",
        "\n\n\nA\n\n",
        "! <|endoftext|><|endoftext|>'s",
    ]
)
def test_prefix_counts_match_encoding_each_prefix(counter, tokens, strings):
    expected = [
        tokens(text[:end]) for text in strings for end in range(1, len(text) + 1)
    ]
    assert counter.count(strings)[0].tolist() == expected


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixTokenCounter(path.with_name("word_bpe_49k.json"))


def test_budgets_stored_prefix_counts_and_truncation_match_tokenizer(
    spark, path, tokens
):
    strings = ["Internationalization isn't simple.", "😀😀😀", "short", "", None]
    df = create_documents_df(spark, strings).withColumn("fitting_chars", lit("own"))

    def max_prefix_length(text, budget):
        return max(
            end
            for end in range(len(text or "") + 1)
            if tokens((text or "")[:end]) <= budget
        )

    prefix_counts = col("prefix_tokens")
    result_df = token_counts.count_tokens(
        df, path, budgets=[0, 1, 3], keep_prefixes=True
    ).select(
        "fitting_chars",
        token_counts.longest_fitting(prefix_counts, lit(2)),
        token_counts.tokens_in_prefix(prefix_counts, lit(9)),
    )
    assert result_df.collect() == [
        (
            [max_prefix_length(text, budget) for budget in (0, 1, 3)],
            max_prefix_length(text, 2),
            tokens(text and text[:9]),
        )
        for text in strings
    ]
    expected = [
        (n, text and text[: max_prefix_length(text, 3)], "own")
        for n, text in enumerate(strings)
    ]
    assert token_counts.truncate(df, path, 3).collect() == expected


def test_count_tokens_handles_edge_cases(spark, path, tokens):
    strings = [None, "", "same", "same", "many words, " * 250_000, "ab" * 50_000]
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, strings).withColumn("n_tokens", lit("old")), path
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert [row.n_tokens for row in counts_df.collect()] == list(map(tokens, strings))
    assert (
        token_counts.count_tokens(create_documents_df(spark, []), path).collect() == []
    )


def test_query_matches_reference_tokenizer(spark, tables, tokens):
    result = collect_by_id(queries.count_tokens(spark, tables))
    documents = read_rows(tables, "documents")
    expected = {
        row["doc_id"]: (len(row["text"].encode()), tokens(row["text"]))
        for row in documents
    }
    assert {
        doc_id: (row.n_bytes, row.n_tokens) for doc_id, row in result.items()
    } == expected
    assert all(row.over_limit == (row.n_tokens > 1024) for row in result.values())
