"""Build a training mix from raw documents. Each stage reads the previous stage's Parquet output."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from imagetune.llm import decontamination, jaccard_join, languages, queries, secret_scan
from imagetune.llm.tables import read_table
from imagetune.sources import storage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match one of the corpus's language labels."""
    return languages.filter_by_language(docs, languages.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied example values."""
    return secret_scan.redact(
        docs, length="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix documents by source weight into shuffled shards."""
    return queries.weighted_mix(docs).shards()


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes its table under ``output``, which defaults to a new shared scratch directory. Pass the
    directory of an interrupted run to resume it: completed stages are read back instead of recomputed.
    """
    output = output or storage.new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        committed_path = next(storage.committed_versions(spark, stage_dir), None)
        path = committed_path or storage.publish(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where each stage's table is kept")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        arguments.tables,
        arguments.output,
    )
