"""Named queries over a text corpus. Each takes a Spark session and a folder of tables.

The ``*_SQL`` constants are brute-force DuckDB reference implementations of the corresponding queries.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from imagetune.llm import (
    chats,
    decontamination,
    jaccard_join,
    languages,
    mixing,
    neighbours,
    token_counts,
    toxicity,
    toxicity_training,
)
from imagetune.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)
_LOWERED_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _is_held_out() -> Column:
    """Flag the 20% of documents held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format logged conversations for training, dropping any that are a prefix of a longer conversation."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels in the training split."""
    documents = _read_documents(spark, folder)
    model = toxicity_training.train(
        documents, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        size("hits").alias("n_hits"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matched items."""
    return decontamination.find_overlaps(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), onward AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
           AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), places AS (SELECT doc_id, place, size, words[:size] AS passage FROM onward, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM places JOIN windows USING (size, passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = _read_documents(spark, folder, "lang")
    predictions = languages.detect_languages(
        documents, languages.train(documents.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def weighted_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights 5, 2, 1 and at most two epochs each."""
    weights = mixing.cycle_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, total_share=1.5, max_repeats=2)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words :func:`weighted_mix` samples from each document."""
    return weighted_mix(_read_documents(spark, folder, "source")).usage()


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, with recall measured against brute force."""
    vectors = read_table(spark, folder, "embeddings")
    result = neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), 20
    )
    return result.rows.withColumn("measured_recall", lit(result.recall))


def count_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit within the token limit.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_counts.count_tokens(
        _read_documents(spark, folder), tokenizer_path, budgets=[TOKEN_LIMIT]
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fitting_chars")[0].alias("chars_within_limit"),
    )


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, linking at 4-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join.self_join(
        _read_documents(spark, folder), words=4, threshold=0.85
    ).linked_documents()


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), onward AS (
    SELECT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(total - 3, 1)
), sets AS (
    SELECT doc_id, list_sort(list_distinct(list(shingle))) AS shingles
    FROM texts LEFT JOIN onward USING (doc_id) GROUP BY doc_id
), held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS via FROM sets
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON via = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(via) FROM reached WHERE doc_id = sets.doc_id) AS component_id,
       CASE WHEN n_shingles = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY shingles) END AS class_id,
       (SELECT count(*) FROM links WHERE doc_id = sets.doc_id) AS n_links
FROM sets
"""
