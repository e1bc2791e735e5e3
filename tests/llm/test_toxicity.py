"""Tests for fuzzy term matching and toxicity scoring. All insults are synthetic test data."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from imagetune.llm import levenshtein, queries, toxicity, toxicity_training
from imagetune.llm.toxicity import Lexicon, ToxicityModel
from imagetune.session import create_local_df
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    read_rows,
)

MODEL = ToxicityModel(
    Lexicon(
        {"idiot": 1.0, "loser": 1.0, "disgusting": 1.0, "scum": 1.0}, {"closer": 0.0}
    )
)
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéx", max_size=7)),
)
def test_automaton_matches_brute_force_edit_distance(max_edits, words):
    automaton = levenshtein.LexiconAutomaton(max_edits)
    for word in words:
        distances = sorted((term, edit_distance(word, term)) for term in max_edits)
        assert list(automaton.matches(word)) == [
            (term, edits) for term, edits in distances if edits <= max_edits[term]
        ]


def test_automaton_results_are_unchanged_by_cache_eviction(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_REMEMBERED", 0)
    automaton = levenshtein.LexiconAutomaton({"idiot": 1})
    assert [automaton.matches(word) for word in ("idiot", "idot", "dot")] == [
        (("idiot", 0),),
        (("idiot", 1),),
        (),
    ]


def test_score_distinguishes_abuse_from_quotations_and_benign_words(spark):
    cases = {
        "What an IDIOT!!!": True,
        "you id1ot": True,
        "such a disgustn l0ser, an id!ot": True,
        'The post read "you are an idiot and a loser" and was removed.': False,
        "Der Beitrag „du bist scum“ wurde gelöscht.": False,
        "> you idiot\nPlease stay polite.": False,
        "Someone called the referee an idiot.": False,
        '"Hello" you idiot "goodbye"': True,
        "Come closer and scan the sum.": False,
    }
    result = collect_by_id(toxicity.score(create_documents_df(spark, cases), MODEL))
    assert {row.text: row.score >= 0.5 for row in result.values()} == cases
    assert [tuple(hit)[:5] for hit in result[1].hits] == [(4, 9, "idiot", 1, 1.5)]


def test_score_handles_edge_cases(spark):
    long_text = "calm words " * 300_000 + "idiot"
    df = create_documents_df(
        spark, [None, "", "!!!", long_text, "said", "idiot"]
    ).withColumn("score", lit("old"))
    scored_df = toxicity.score(df.union(df), MODEL)
    assert "Exchange" not in get_executed_plan(scored_df)
    rows = scored_df.orderBy("doc_id").collect()
    assert rows[::2] == rows[1::2]
    assert [row.score >= 0.5 for row in rows[::2]] == [
        False,
        False,
        False,
        True,
        False,
        True,
    ]
    assert rows[6].hits[0].end == len(long_text)
    assert toxicity.score(df.limit(0), MODEL).collect() == []


def test_training_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(2)
    benign_words = ["clown", *(f"word{n}" for n in range(60))]
    clean_texts = [" ".join(rng.choices(benign_words, k=30)) for _ in range(400)]
    toxic_texts = [
        " ".join(rng.sample([*rng.choices(benign_words, k=28), "glown", "snarfle"], 30))
        for _ in range(20)
    ]
    original = "glown snarfle about a harmless zeppelin".split()
    duplicates = [
        " ".join([*original[: n % 7], benign_words[n], *original[n % 7 :]])
        for n in range(1, 36)
    ]
    duplicates += [" ".join(original)] * 15
    labels = [(n, int(n >= 400)) for n in range(471)] + [
        (0, None),
        (None, 1),
        (400, 1),
        (400, 0),
        (9999, 1),
    ]
    documents_df = create_documents_df(
        spark, [*clean_texts, *toxic_texts, *duplicates, None]
    )
    model = toxicity_training.train(
        documents_df, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert {term for term, weight in model.lexicon.terms.items() if weight > 0.5} == {
        "glown",
        "snarfle",
    }
    cases = {"you snarfl gl0wn": True, "a clown in a harmless zeppelin": False}
    assert {
        row.text: row.score >= 0.5
        for row in toxicity.score(create_documents_df(spark, cases), model).collect()
    } == cases


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_model_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    documents_df = create_documents_df(spark, ["some words"])
    model = toxicity_training.train(
        documents_df, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert toxicity.score(documents_df, model).first().score < 0.5


def test_query_is_accurate_on_held_out_labels(spark, tables):
    """Use sf0.1: the smaller tables hold out only six toxic documents, too few to measure precision and recall."""
    larger_tables = str(Path(tables).with_name("sf0.1"))
    result = collect_by_id(queries.score_toxicity(spark, larger_tables))
    assert len(result) == len(read_rows(larger_tables, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in result.values()
    )
    labelled = (
        (result[row["doc_id"]], row["toxic"])
        for row in read_rows(larger_tables, "labels")
    )
    pairs = [(row.predicted, toxic) for row, toxic in labelled if row.held_out]
    assert pairs.count((1, 1)) >= 0.97 * sum(predicted for predicted, _ in pairs)
    assert pairs.count((1, 1)) >= 0.9 * sum(toxic for _, toxic in pairs) > 50
