"""Tests for detecting and removing benchmark contamination."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, replace

from imagetune.llm import arrays, decontamination, queries, texts
from imagetune.session import create_local_df
from tests.comparing import assert_matches_sql
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    compute_overlaps,
    get_executed_plan,
    read_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def random_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = ["a", "B", "b", "é", "É", "7", "😀"]
    separators = [" ", ", ", "_", "\n"]
    lengths = [rng.randint(0, max_words) for _ in range(count)]
    return [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))
        for length in lengths
    ]


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 200])
def test_overlaps_match_brute_force_for_single_and_multiple_shards(spark, shard_bytes):
    items = [item for item in enumerate(random_texts(1, 25, 9)) if len(item[1]) > 4]
    items += [items[3], (30, None), (31, "..."), (None, "7 7")]
    documents = [*random_texts(2, 120, 40), None, "", *[items[0][1]] * 2]
    overlaps_df = decontamination.find_overlaps(
        create_documents_df(spark, documents),
        create_local_df(spark, items, ITEM_SCHEMA),
        window=4,
        shard_bytes=shard_bytes,
    )
    assert overlaps_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        "contaminated",
    ]
    result = collect_by_id(overlaps_df)
    expected = compute_overlaps(dict(enumerate(documents)), items, 4)
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in result.items()
    } == expected
    span_texts = {
        doc_id: " ".join(row.text[span.start : span.end] for span in row.spans)
        for doc_id, row in result.items()
    }
    assert all(
        n_words == expected[doc_id][1]
        for doc_id, (n_words, _, _) in compute_overlaps(span_texts, [], 4).items()
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        arrays, "extend_hashes", lambda hashes, values: np.zeros_like(hashes)
    )
    benchmark_index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "c b a"]}), 3
    )
    match_mask, _, item_ids = benchmark_index.search(
        texts.TokenizedTexts(["b a c c b a"], decontamination.ALPHABET)
    )
    assert (match_mask.tolist(), item_ids.to_pylist()) == (
        [False] * 3 + [True] * 3,
        ["2"],
    )


def test_removes_documents_or_spans_and_preserves_other_columns(spark):
    benchmark_df = create_local_df(spark, [(1, "The Answer")], ITEM_SCHEMA)
    at_threshold, below_threshold, long_text = (
        "x " * n_words + "the answer." for n_words in (38, 39, 1_500_000)
    )
    df = create_documents_df(
        spark, [at_threshold, below_threshold, long_text, None, "the", "answer"]
    )
    df = df.withColumns({name: lit("own") for name in ("contaminated", "spans", "row")})
    filtered_df = decontamination.drop_contaminated(df.union(df), benchmark_df)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert sorted(filtered_df.collect()) == sorted(
        df.filter("doc_id > 0").collect() * 2
    )
    stripped_df = decontamination.cut_overlaps(df, benchmark_df)
    assert (
        stripped_df.collect()
        == df.withColumn("text", replace("text", lit("the answer"))).collect()
    )


def test_empty_tables(spark):
    empty_df = create_local_df(spark, [], ITEM_SCHEMA)
    assert decontamination.find_overlaps(
        create_documents_df(spark, ["a b"]), empty_df
    ).first()[2:] == (2, 0, [], [], False)
    assert (
        decontamination.find_overlaps(
            create_documents_df(spark, []), empty_df
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, tables):
    items = [tuple(row.values()) for row in read_rows(tables, "benchmark")]
    expected = compute_overlaps(
        {row["doc_id"]: row["text"] for row in read_rows(tables, "documents")},
        items,
        13,
    )
    assert any(n_hit for _, n_hit, _ in expected.values())
    assert {
        doc_id: tuple(row)[1:]
        for doc_id, row in collect_by_id(
            queries.find_contamination(spark, tables)
        ).items()
    } == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, (n_words, n_hit, ids) in expected.items()
    }


def test_query_matches_reference_sql(spark, tiny_tables):
    assert_matches_sql(
        queries.find_contamination(spark, tiny_tables),
        queries.CONTAMINATION_SQL,
        tiny_tables,
    )
