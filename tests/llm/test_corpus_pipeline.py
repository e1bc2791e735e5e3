"""End-to-end pipeline tests on a corpus with a test case injected for each stage. The credential is fake."""

import random

import pytest

import corpus_pipeline
from imagetune.session import create_local_df
from imagetune.sources import storage
from tests.llm.helpers import collect_by_id, split_on_whitespace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, benchmark_texts):
    sources = None, "a", "b"
    rows = [
        (n, text, "en" if n % 7 else None, sources[n % 3], text and len(text))
        for n, text in texts.items()
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, list(enumerate(benchmark_texts)), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_stages_clean_injected_cases_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    texts = [
        " ".join("".join(rng.choices("ghijklmn", k=4)) for _ in range(80))
        for _ in range(24)
    ]
    clean_docs = dict(enumerate(texts[:20]))
    injected_docs = {
        100: None,
        101: "12 34 !",
        102: clean_docs[3],
        103: f"{clean_docs[4]} more",
        104: f"{texts[20]} {texts[21]}",
        106: f"{texts[22]} password=Zx81kq0P",
    }
    write_corpus(spark, tmp_path, clean_docs | injected_docs, [texts[21]])
    segments = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    expected_docs = clean_docs | injected_docs
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [(100, 101), (102, 103), (104,), ()]
    ):
        expected_docs = {
            doc_id: text
            for doc_id, text in expected_docs.items()
            if doc_id not in dropped_ids
        }
        if name == "secret_scan":
            expected_docs[106] = f"{texts[22]} password=[REDACTED]"
        stage_df = spark.read.parquet(
            storage.current_version(spark, f"{tmp_path}/out/{name}")
        )
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        assert {
            n: (row.text, row.n_chars) for n, row in collect_by_id(stage_df).items()
        } == {n: (text, len(text)) for n, text in expected_docs.items()}
    assert all(segment.text in expected_docs[segment.doc_id] for segment in segments)
    total_words = sum(len(split_on_whitespace(text)) for text in expected_docs.values())
    assert sum(segment.n_words for segment in segments) == pytest.approx(
        1.5 * total_words, abs=2
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
        == segments
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
