"""Language identification using word frequencies with character n-gram backoff.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean log frequency of its longest character n-grams found in the model, backing off as far as single letters
(Jauhiainen et al., 2016).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from imagetune import session
from imagetune.functions.arrow import struct_array
from imagetune.llm import arrays, texts

ALPHABET = texts.Alphabet(r"[\p{L}\p{M}]")
UNDETERMINED = "und"
UNSEEN_FREQUENCY = 1e-7
_WHOLE_WORDS = 0


class FrequencyTable(NamedTuple):
    """Frequencies of words or fixed-length n-grams: one entry per observed (feature, language) pair, sorted by hash.

    ``gain`` is the log ratio of the feature's frequency to that of a feature unseen in the language.
    """

    hashes: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages in alphabetical order, their log corpus sizes, and frequencies by n-gram length."""

    languages: Sequence[str]
    log_sizes: np.ndarray
    frequencies: Mapping[int, FrequencyTable]

    def predict(self, strings: Sequence[str]) -> pa.StructArray:
        """Return the most likely language and its confidence score for each text."""
        words = texts.TokenizedTexts(strings, ALPHABET)
        n_texts = len(strings)
        if not self.languages:
            return struct_array(
                lang_pred=pa.repeat(UNDETERMINED, n_texts), score=np.zeros(n_texts)
            )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.text_of, word_values[words.ids], n_texts)

        gains = self._gains(words.vocabulary)
        log_scores = (
            np.column_stack([sum_per_text(column) for column in gains.T])
            + self.log_sizes
        )
        # Words in a text are not independent, so evidence is assumed to grow with the square root of the word count.
        word_counts = np.maximum(words.counts, 1)
        odds = np.exp(
            (log_scores - log_scores.max(axis=1, keepdims=True))
            / np.sqrt(word_counts)[:, None]
        )
        score = sum_per_text(gains.any(axis=1)) / word_counts / odds.sum(axis=1)
        word_has_letter = [
            word.isalpha() or any(map(str.isalpha, word)) for word in words.vocabulary
        ]
        has_letter = sum_per_text(np.array(word_has_letter)) > 0
        best_idx = np.where(has_letter, log_scores.argmax(axis=1), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=score * has_letter,
        )

    def _gains(self, vocabulary: Sequence[str]) -> np.ndarray:
        """Return a word-by-language gain matrix, scoring each word at the first backoff level with a match."""
        gains, pending = np.zeros((len(vocabulary), len(self.languages))), np.arange(
            len(vocabulary)
        )
        for length in sorted(
            self.frequencies, key=lambda length: (length != _WHOLE_WORDS, -length)
        ):
            table = self.frequencies[length]
            features, word_idx = _extract_features(
                [vocabulary[word_id] for word_id in pending.tolist()], length
            )
            feature_idx, entry_idx = arrays.find_all_matches(
                table.hashes, arrays.hash_strings(features)
            )
            n_matched = np.bincount(
                word_idx[feature_idx[np.diff(feature_idx, prepend=-1) > 0]],
                minlength=len(pending),
            )
            np.add.at(
                gains,
                (pending[word_idx[feature_idx]], table.language[entry_idx]),
                table.gain[entry_idx] / n_matched[word_idx[feature_idx]],
            )
            pending = pending[n_matched == 0]
        return gains


def _extract_features(
    words: Sequence[str], length: int
) -> tuple[Sequence[str], np.ndarray]:
    """Return the words or their n-grams, with the index of each source word. Spaces mark word boundaries."""
    if length == _WHOLE_WORDS:
        return words, np.arange(len(words))
    padded = words if length == 1 else [f" {word} " for word in words]
    counts = [max(len(word) - length + 1, 0) for word in padded]
    ngrams = [
        word[start : start + length]
        for word, count in zip(padded, counts)
        for start in range(count)
    ]
    return ngrams, arrays.get_parent_indices(np.array(counts, np.int64))


def _features_column(word: Column, length: int) -> Column:
    if length == _WHOLE_WORDS:
        return array(word)
    padded = word if length == 1 else concat(lit(" "), word, lit(" "))
    return regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))."), 1)


def train(
    documents: DataFrame,
    *,
    longest_ngram: int = 5,
    max_words: int = 400_000,
    max_ngrams: int = 100_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a model by counting the words and character n-grams of all texts labelled with a language.

    The counts cover every row and word. The model keeps the ``max_words`` most frequent words and ``max_ngrams``
    n-grams of each length, split evenly across languages; this bounds its size, at 20 bytes per entry. Rows with a
    null language or no words are ignored, duplicate rows count each time, and empty input gives a model with no
    languages.
    """
    labelled = documents.select(
        col(lang).cast("string").alias("label"), col(text).cast("string").alias("text")
    )
    word_counts = texts.count_words(labelled.filter(col("label").isNotNull()), ALPHABET)
    features_by_length = array(
        *(_features_column(col("word"), length) for length in range(longest_ngram + 1))
    )
    counts = (
        word_counts.select(
            "label", "count", posexplode(features_by_length).alias("length", "features")
        )
        .select("label", "count", "length", explode("features").alias("feature"))
        .groupBy("label", "length", xxhash64("feature").alias("hash"))
        .agg(F.sum("count").alias("count"))
    )
    with session.cached(counts):
        max_features = when(col("length") == _WHOLE_WORDS, max_words).otherwise(
            max_ngrams
        )
        top_features = _filter_most_frequent(
            counts, max_features / max(counts.select("label").distinct().count(), 1)
        ).toArrow()
    return _build_model(
        top_features.sort_by([("hash", "ascending"), ("label", "ascending")])
    )


def _filter_most_frequent(counts: DataFrame, max_features: Column) -> DataFrame:
    """Keep at most ``max_features`` top features per label and length, using a cutoff from the count histogram."""
    window_spec = Window.partitionBy("label", "length")
    histogram = counts.groupBy("label", "length", "count").agg(
        F.count("*").alias("features")
    )
    ranked = histogram.withColumns(
        {
            "total": F.sum(col("count") * col("features")).over(window_spec),
            "as_frequent": F.sum("features").over(window_spec.orderBy(desc("count"))),
        }
    )
    within_limit = ranked.filter(col("as_frequent") <= max_features)
    cutoffs, _ = session.broadcast_if_small(
        within_limit.groupBy("label", "length", "total").agg(
            F.min("count").alias("least")
        )
    )
    return (
        counts.join(cutoffs, ["label", "length"])
        .filter(col("count") >= col("least"))
        .drop("least")
    )


def _build_model(entries: pa.Table) -> LanguageModel:
    languages = sorted(entries["label"].unique().to_pylist())
    language_idx = pc.index_in(
        entries["label"], pa.array(languages, pa.string())
    ).to_numpy()
    hashes, lengths, counts, totals = (
        entries[name].to_numpy() for name in ("hash", "length", "count", "total")
    )
    corpus_sizes = np.ones(len(languages))
    np.maximum.at(corpus_sizes, language_idx, totals)
    columns = hashes, language_idx, np.log1p(counts / totals / UNSEEN_FREQUENCY)
    tables = {
        n: FrequencyTable(*(column[lengths == n] for column in columns))
        for n in np.unique(lengths).tolist()
    }
    return LanguageModel(languages, np.log(corpus_sizes), tables)


def detect_languages(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing any columns of those names. Requires no shuffle.

    Texts are never truncated. The score, from 0 to 1, is the language's probability times the fraction of words with
    at least one feature in the model, so an unknown script scores 0. Ties are broken alphabetically. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Duplicate rows get
    identical results.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction = texts.map_texts(
        lambda strings: broadcast_model.value.predict(strings),
        "lang_pred string, score double",
        text,
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    text: str = "text",
) -> DataFrame:
    """Keep, unchanged, the rows scoring at least ``min_score`` in one of ``languages`` (default: all in the model)."""
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = detect_languages(texts.pack_row(documents, text=text), model)
    return predictions.filter(is_target_language & (col("score") >= min_score)).select(
        "row.*"
    )
