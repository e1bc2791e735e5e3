"""Toxicity model training: learn a lexicon of abusive terms and scoring coefficients from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    count,
    desc,
    length,
    lit,
    log,
    struct,
    when,
)

from imagetune import session
from imagetune.llm import arrays, texts
from imagetune.llm.toxicity import (
    ALPHABET,
    MASK_CHARS,
    ContextWeights,
    Lexicon,
    ToxicityModel,
    find_terms,
)
from imagetune.operators import sampling
from imagetune.sources import storage

# Priors: the expected number of abusive terms, and the ratio of each term's frequency in toxic texts to its
# frequency in clean texts.
EXPECTED_TERMS = 50
TERM_RATE_RATIO = 100

_SHORTLIST_RATE_RATIO = 3
_MAX_TERM_LENGTH = 64
_MIN_WEIGHT = 0.05
_RIDGE_PENALTY = 0.05

Counts = Mapping[str, tuple[int, int]]


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    context: ContextWeights = ContextWeights(),
    max_examples: int = 500_000,
    max_words: int = 50_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents whose id appears in ``labels``, where ``toxic`` is 0 or 1.

    Labels are sampled down to ``max_examples`` by a hash of the id, then broadcast to avoid shuffling the text. The
    lexicon holds at most ``max_words`` terms and at most ``max_words`` spelling variants.

    Labels with a null id or value are dropped, and an id with multiple labels is toxic if any of them is. Occurrences
    of a word that share an adjacent word are deduplicated, so duplicate rows, near-duplicates and boilerplate do not
    produce spurious terms. If either class has no words, the lexicon is empty and no text is classified as toxic.
    """
    valid_labels_df = labels.select(
        col(doc_id).alias("id"), (col("toxic").cast("int") > 0).alias("label")
    ).dropna()
    sampled_labels_df = sampling.at_most(
        valid_labels_df.groupBy("id").agg(F.max("label").alias("label")),
        "id",
        max_examples,
    )
    text_df = documents.select(
        col(doc_id).alias("id"), col(text).cast("string").alias("text")
    )
    examples_df = text_df.join(
        broadcast(storage.truncate_lineage(sampled_labels_df)), "id"
    )

    usage = _compute_term_usage(examples_df, max_words)
    if usage is None:
        return ToxicityModel(Lexicon({}), context)

    # Leave-one-out: exclude each example's own occurrence of a word from the counts, so it is scored like unseen text.
    def extract_features(label: bool, lexicon: Lexicon) -> DataFrame:
        findings = find_terms("text", lexicon, context)
        return examples_df.filter(col("label") == label).select(
            "label", findings["evidence"], findings["n_words"]
        )

    features_df = extract_features(True, usage.lexicon(less_toxic=1)).union(
        extract_features(False, usage.lexicon(less_clean=1))
    )
    targets, evidence, n_words = (
        column.to_numpy() for column in features_df.toArrow().columns
    )
    order = np.lexsort((targets, evidence, n_words))
    features = np.column_stack(
        [np.ones(len(targets)), np.log1p(evidence), np.log1p(n_words)]
    )
    return ToxicityModel(
        usage.lexicon(),
        context,
        _fit_logistic(features[order], targets[order].astype(float)),
    )


@dataclass(frozen=True)
class _TermUsage:
    """Occurrence counts of candidate terms and their spelling variants in toxic and clean texts."""

    toxic_share: float
    vocabulary: int
    candidates: Counts
    spellings: Counts = field(default_factory=dict)

    def lexicon(self, less_toxic: int = 0, less_clean: int = 0) -> Lexicon:
        """Build a lexicon that weights each word by its posterior probability of being abusive.

        ``less_toxic`` and ``less_clean`` are subtracted from each word's counts first.
        """
        p_toxic = (
            TERM_RATE_RATIO
            * self.toxic_share
            / (TERM_RATE_RATIO * self.toxic_share + 1 - self.toxic_share)
        )
        toxic_log_ratio = math.log(p_toxic / self.toxic_share)
        clean_log_ratio = math.log((1 - p_toxic) / (1 - self.toxic_share))

        def compute_weight(prior: float, toxic_count: int, clean_count: int) -> float:
            evidence = (
                max(toxic_count - less_toxic, 0) * toxic_log_ratio
                + max(clean_count - less_clean, 0) * clean_log_ratio
            )
            posterior = float(_sigmoid(math.log(prior / (1 - prior)) + evidence))
            return posterior if posterior >= _MIN_WEIGHT else 0.0

        prior = min(EXPECTED_TERMS / self.vocabulary, 0.01)
        terms = {
            word: weight
            for word, counts in self.candidates.items()
            if (weight := compute_weight(prior, *counts))
        }
        base_lexicon = Lexicon(terms)
        matches = (
            (word, base_lexicon.match(word))
            for word in self.spellings
            if word not in terms
        )
        return Lexicon(
            terms,
            {
                word: compute_weight(match[0], *self.spellings[word])
                for word, match in matches
                if match
            },
        )


def _compute_term_usage(examples_df: DataFrame, max_words: int) -> _TermUsage | None:
    spark = examples_df.sparkSession
    toxic = col("toxic")
    clean = col("clean")
    counts_df = texts.count_words(examples_df, ALPHABET).withColumn(
        "word", btrim("word", lit(MASK_CHARS))
    )
    with session.cached(
        _count_by_label(
            counts_df.filter(length("word").between(1, _MAX_TERM_LENGTH)), col("count")
        )
    ) as words_df:
        toxic_total, clean_total, vocab_size = words_df.agg(
            F.sum(toxic), F.sum(clean), count("*")
        ).first()
        if not toxic_total or not clean_total:
            return None
        rate_ratio = (toxic / toxic_total) / ((clean + 0.5) / clean_total)
        eligible_df = words_df.filter(
            (toxic > 1) & (rate_ratio >= _SHORTLIST_RATE_RATIO)
        )
        shortlist = _collect_counts(
            eligible_df.orderBy(desc(toxic * log(rate_ratio)), "word").limit(max_words)
        )
        occurrences_df = _deduplicate_by_context(
            _find_occurrences(
                examples_df, spark.sparkContext.broadcast(frozenset(shortlist))
            )
        )
        candidates = _collect_counts(
            _count_by_label(occurrences_df, lit(1)).filter(toxic > 1)
        )
        usage = _TermUsage(
            toxic_total / (toxic_total + clean_total), vocab_size, candidates
        )

        variants_df = words_df.filter(
            find_terms("word", usage.lexicon(less_clean=1), ContextWeights())[
                "evidence"
            ]
            > 0
        )
        return replace(
            usage,
            spellings=_collect_counts(
                variants_df.orderBy(desc(toxic + clean), "word").limit(max_words)
            ),
        )


def _deduplicate_by_context(occurrences_df: DataFrame) -> DataFrame:
    """Per label and word, keep the most frequent next word for each previous word, then deduplicate by next word."""
    counts_df = occurrences_df.groupBy("label", "word", "before", "after").count()
    most_frequent_df = counts_df.groupBy("label", "word", "before").agg(
        F.max(struct("count", "after"))["after"]
    )
    return most_frequent_df.drop("before").distinct()


def _count_by_label(df: DataFrame, count_col: Column) -> DataFrame:
    toxic, clean = (
        F.sum(when(col("label") == label, count_col).otherwise(0))
        for label in (True, False)
    )
    return df.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))


def _collect_counts(words_df: DataFrame) -> Counts:
    return {row.word: (row.toxic, row.clean) for row in words_df.collect()}


def _find_occurrences(examples_df: DataFrame, shortlist: Broadcast) -> DataFrame:
    """Return one row per occurrence of a shortlisted word, with hashes of the words ``before`` and ``after`` it."""

    def find_in_batch(input_batch: pa.RecordBatch) -> Iterator[dict]:
        for batch in texts.split_batches_by_size([input_batch]):
            words, candidates = (
                texts.TokenizedTexts(texts.to_python_strings(batch["text"]), ALPHABET),
                shortlist.value,
            )
            stripped_vocab = [word.strip(MASK_CHARS) for word in words.vocabulary]
            hit_indices = np.flatnonzero(
                np.array([word in candidates for word in stripped_vocab], bool)[
                    words.ids
                ]
            )
            hashes = np.append(arrays.hash_strings(stripped_vocab)[words.ids], 0)
            text_indices = words.text_of[hit_indices]
            yield {
                "label": batch["label"].take(text_indices),
                "word": pa.array(stripped_vocab, pa.string()).take(
                    words.ids[hit_indices]
                ),
                "before": hashes[
                    np.where(
                        hit_indices > words.offsets[text_indices], hit_indices - 1, -1
                    )
                ],
                "after": hashes[
                    np.where(
                        hit_indices + 1 < words.offsets[text_indices + 1],
                        hit_indices + 1,
                        -1,
                    )
                ],
            }

    schema = "label boolean, word string, before long, after long"
    return texts.map_batches(examples_df.select("label", "text"), find_in_batch, schema)


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, with a small L2 penalty toward the default coefficients."""
    prior = np.array(ToxicityModel.coefficients)

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return np.sum(
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + _RIDGE_PENALTY / 2 * np.sum((coefs - prior) ** 2)

    coefs = prior
    for _ in range(100):
        predicted = _sigmoid(features @ coefs)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (predicted - targets) + _RIDGE_PENALTY * (coefs - prior),
        )
        while np.abs(step).max() > 1e-6 and loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() <= 1e-6:
            break
    return tuple(coefs.tolist())
