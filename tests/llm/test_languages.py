"""Tests for training and applying the language identification model."""

import zlib

import pytest
from pyspark.sql.functions import lit

from imagetune.llm import languages, queries
from imagetune.session import create_local_df
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    read_rows,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The weather is nothing worth thinking about, so the die is cast", "en"),
    ("Die Zeitung und die Rechnung über die Größe sind so schön", "de"),
    ("ignored ignored", None),
    (None, "fr"),
    ("123", "es"),
]


@pytest.fixture(scope="module")
def model(spark):
    return languages.train(create_local_df(spark, EXAMPLES, LABELLED_SCHEMA))


def predict(model, *texts):
    return [tuple(row.values()) for row in model.predict(texts).to_pylist()]


def test_scores_known_words_by_frequency_and_unknown_words_by_ngram_backoff(model):
    assert model.languages == ["de", "en"]
    predictions = predict(
        model, "die", "THE", "GRÖSSENORDNUNG", "anything", "ßß", "qwq"
    )
    assert [language for language, _ in predictions] == [
        "de",
        "en",
        "de",
        "en",
        "de",
        "en",
    ]


def test_texts_without_letters_or_in_unknown_script_score_zero(model):
    assert predict(model, "", "12 + 3", "́", "привет") == [("und", 0.0)] * 3 + [
        ("en", 0.0)
    ]


def test_ties_resolve_to_first_language_and_vocabulary_is_capped(spark):
    tied_df = create_local_df(
        spark, [("aa aa aa bb bb cc", lang) for lang in ("y", "x")], LABELLED_SCHEMA
    )
    model = languages.train(tied_df, max_words=4)
    assert len(model.frequencies[0].hashes) == 4
    assert predict(model, "aa cc") == [("x", 0.5)]


def test_handles_edge_case_rows(spark, model):
    mostly_german = "the " * 200_000 + "und " * 500_000
    df = create_documents_df(
        spark, [None, "", "привет", "the weather", mostly_german]
    ).withColumn("score", lit("own"))
    predictions_df = languages.detect_languages(df, model)
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert [row.lang_pred for row in predictions_df.collect()] == [
        "und",
        "und",
        "en",
        "en",
        "de",
    ]
    assert sorted(
        languages.filter_by_language(df.union(df), model).collect()
    ) == sorted(df.tail(2) * 2)
    assert [
        row.doc_id
        for row in languages.filter_by_language(df, model, languages=["de"]).collect()
    ] == [4]


def test_empty_tables(spark):
    empty_df = create_local_df(spark, [], LABELLED_SCHEMA)
    model = languages.train(empty_df)
    assert languages.detect_languages(empty_df, model).collect() == []
    assert languages.detect_languages(
        create_documents_df(spark, ["word"]), model
    ).first()[2:] == ("und", 0.0)


def test_query_is_accurate_on_held_out_documents(spark, tables):
    result = collect_by_id(queries.identify_languages(spark, tables))
    documents = read_rows(tables, "documents")
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert len(result) == len(documents) and all(
        0 <= row.score <= 1 for row in result.values()
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in result.items() if row.held_out
    }
    assert sum(
        result[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
