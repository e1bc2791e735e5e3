"""Toxicity scoring: fuzzy-match words against a lexicon and weight each hit by its context."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, log1p, when

from imagetune.functions.arrow import struct_array
from imagetune.llm import arrays, texts
from imagetune.llm.levenshtein import LexiconAutomaton

# Characters that mask letters inside a word, as in "id!ot". Leading and trailing ones are treated as punctuation.
MASK_CHARS = "!$*@"
ALPHABET = texts.Alphabet(rf"[\p{{L}}\p{{M}}\p{{N}}{MASK_CHARS}]")
WEIGHT_PER_EDIT = 0.6

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calls calling quote quoted word term slur insult "
    "sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself dich dir bist tu toi vous tú eres usted".split()
)

# Matches up to 300 characters between quotation marks, or an email-style quoted line.
_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"[^"\n]{1,300}"|(?<!\w)'[^'\n]{1,300}'(?!\w)|"""
    r"[“„][^“”\n]{1,300}[”“]|‘[^’\n]{1,300}’|«[^»\n]{1,300}»|^>.*",
    re.MULTILINE,
)
_QUOTATION_MARKS = "\"'“„‘«>"
_FINDINGS_TYPE = (
    "n_words long, evidence double, "
    "hits array<struct<start: long, end: long, term: string, edits: long, context: double, strength: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms (single lowercase words), each with a weight from 0 to 1.

    The weight of a fuzzy match decays with edit distance unless ``spellings`` overrides it. Overrides prevent false
    positives on ordinary words such as "closer", which would otherwise match as a misspelled insult.
    """

    terms: Mapping[str, float]
    spellings: Mapping[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "spellings": self.spellings}

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(
            {term: allowed_edits(term, weight) for term, weight in self.terms.items()}
        )

    def match(self, word: str) -> tuple[float, str, int] | None:
        """Return the weight, term and edit distance of the word's best match, or None if no term matches."""
        word = word.strip(MASK_CHARS)
        if matches := self.automaton.matches(word):
            weight, term, edits = max(
                (self.terms[term] * WEIGHT_PER_EDIT**edits, term, edits)
                for term, edits in matches
            )
            return self.spellings.get(word, weight), term, edits
        return None


def allowed_edits(term: str, weight: float) -> int:
    """Return the maximum edit distance. Short or low-weight terms must match exactly to avoid false positives."""
    return 0 if weight < 0.5 or len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to a term's weight, based on the ``window`` words on either side of it.

    ``quoted`` applies inside quotation marks, ``reported`` after a word such as "said", and ``addressed`` near a word
    such as "you". Direct address is ignored in quoted or reported speech, since those words are not the author's own.
    """

    window: int = 5
    quoted: float = 0.15
    reported: float = 0.4
    addressed: float = 1.5
    reporting_words: frozenset[str] = REPORTING_WORDS
    addressing_words: frozenset[str] = ADDRESSING_WORDS

    def factors(
        self,
        strings: Sequence[str],
        words: texts.TokenizedTexts,
        hit_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the context multiplier for each word index in ``hit_indices``."""
        text_indices = words.text_of[hit_indices]
        window_starts = np.maximum(
            hit_indices - self.window, words.offsets[text_indices]
        )
        window_ends = np.minimum(
            hit_indices + self.window + 1, words.offsets[text_indices + 1]
        )

        def has_cue(cues: frozenset[str], ends: np.ndarray) -> np.ndarray:
            cue_indices = np.flatnonzero(
                np.array(
                    [word.strip(MASK_CHARS) in cues for word in words.vocabulary], bool
                )[words.ids]
            )
            return np.searchsorted(cue_indices, window_starts) < np.searchsorted(
                cue_indices, ends
            )

        quote_boundaries = [
            words.text_starts[text_index] + boundary
            for text_index in np.unique(text_indices).tolist()
            if any(mark in strings[text_index] for mark in _QUOTATION_MARKS)
            for quotation in _QUOTATION_PATTERN.finditer(strings[text_index])
            for boundary in quotation.span()
        ]
        is_quoted = (
            np.searchsorted(quote_boundaries, words.starts[hit_indices], "right") % 2
            == 1
        )
        is_reported = has_cue(self.reporting_words, hit_indices)
        is_addressed = (
            has_cue(self.addressing_words, window_ends) & ~is_quoted & ~is_reported
        )
        return (
            self.quoted**is_quoted
            * self.reported**is_reported
            * self.addressed**is_addressed
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose ``coefficients`` are the intercept and weights for log(1 + evidence) and log(1 + words)."""

    lexicon: Lexicon
    context: ContextWeights = ContextWeights()
    coefficients: tuple[float, float, float] = (-3.0, 5.0, 0.0)


def find_terms(text: str, lexicon: Lexicon, context: ContextWeights) -> Column:
    """Return a struct of ``n_words``, ``hits`` with their spans and strengths, and ``evidence`` (total strength)."""
    lexicon_broadcast = SparkSession.active().sparkContext.broadcast(lexicon)

    def match_batch(strings: list[str]) -> pa.Array:
        words = texts.TokenizedTexts(strings, ALPHABET)
        vocab_matches = list(map(lexicon_broadcast.value.match, words.vocabulary))
        weights = np.array([match[0] if match else 0.0 for match in vocab_matches])[
            words.ids
        ]
        hit_indices = np.flatnonzero(weights)
        factors = context.factors(strings, words, hit_indices)
        hit_matches = [vocab_matches[i] for i in words.ids[hit_indices]]
        strengths = weights[hit_indices] * factors
        text_indices = words.text_of[hit_indices]
        hits = struct_array(
            **words.spans(hit_indices, hit_indices),
            term=pa.array([term for _, term, _ in hit_matches], pa.string()),
            edits=pa.array([edits for _, _, edits in hit_matches], pa.int64()),
            context=factors.astype(np.float64),
            strength=strengths,
        )
        evidence = np.bincount(text_indices, strengths, len(strings)).astype(np.float64)
        hits = arrays.group_by_parent(hits, text_indices, len(strings))
        return struct_array(n_words=words.counts, evidence=evidence, hits=hits)

    return texts.map_texts(match_batch, _FINDINGS_TYPE, text)


def score(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its supporting ``hits``, overwriting any columns with those names.

    The score depends only on the text, which is never truncated. Null and empty texts have no hits and get the
    zero-evidence score. A word matching several terms uses the one that gives it the highest weight, with ties going
    to the alphabetically last term. Duplicate rows get identical results. No shuffle is required.
    """
    findings = find_terms(text, model.lexicon, model.context)
    intercept, evidence_coef, length_coef = model.coefficients
    log_odds = (
        intercept
        + evidence_coef * log1p(findings["evidence"])
        + length_coef * log1p(findings["n_words"])
    )
    probability = 1 / (1 + exp(-log_odds))
    # A hit counts for more in a short text, but short length alone is not evidence of toxicity.
    max_score = when(findings["evidence"] > 0, 1.0).otherwise(0.25)
    return documents.withColumns(
        {"score": probability * max_score, "hits": findings["hits"]}
    )
