"""Exact byte-level BPE token counts for every prefix of a text, computed with dynamic programming.

Two adjacent tokens are compatible if encoding their concatenation yields the same two tokens. A token sequence is
the encoding of its text exactly when all adjacent pairs are compatible (Berglund and van der Merwe, 2023). So of the
tokens ending at a given byte, exactly one is compatible with the last token of the preceding prefix, and the count
at that byte is that prefix's count plus one.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from imagetune.llm import arrays, texts

_NUM_BYTE_TOKENS = 256
_MAX_CACHE_SIZE = 300_000
_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PrefixTokenCounter:
    """Counts tokens per prefix using a byte-level BPE ``tokenizers`` file. Each special token counts as one.

    Internal token IDs follow merge order: the 256 byte tokens first, then one ID per merge.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in _get_merges(config, path)
        ]
        # The file stores visible Latin-1 bytes as themselves and maps the rest to code points starting at 256.
        remapped_bytes = [
            byte
            for byte in range(_NUM_BYTE_TOKENS)
            if not chr(byte).isprintable() or chr(byte) == " "
        ]
        byte_decoder = dict(enumerate(remapped_bytes, _NUM_BYTE_TOKENS))
        merges = [
            (left.translate(byte_decoder), right.translate(byte_decoder))
            for left, right in merges
        ]
        self._spellings = [
            *map(chr, range(_NUM_BYTE_TOKENS)),
            *(left + right for left, right in merges),
        ]
        vocab = {token: token_id for token_id, token in enumerate(self._spellings)}
        self._parts = [(vocab[left], vocab[right]) for left, right in merges]
        self._merged = {
            pair: token_id
            for token_id, pair in enumerate(self._parts, _NUM_BYTE_TOKENS)
        }
        if len(vocab) < len(self._spellings) or any(
            max(pair) > token_id for pair, token_id in self._merged.items()
        ):
            raise ValueError(f"{path} makes a token twice, or before its parts")
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )

    def count(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token counts for the prefix ending at each character, and the string offsets."""
        code_points, offsets = texts.code_points(strings)
        special_pattern = re.compile("|".join(map(re.escape, self._specials)) or "(?!)")
        special_spans = [
            (offset + match.start(), offset + match.end())
            for string, offset in zip(strings, offsets.tolist())
            for match in special_pattern.finditer(string)
        ]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[[*offsets, *(end for _, end in special_spans)]] = True
        deltas = self._ordinary_steps(code_points, is_text_boundary)
        # A special token is counted as ordinary text until its last character, where it collapses to one token.
        for start, end in special_spans:
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()
        totals = arrays.lengths_to_offsets(deltas)
        return (totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        ), offsets

    def _ordinary_steps(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the token count delta at each character. ``is_text_boundary`` marks where a text starts or ends.

        Tokens never cross pre-token boundaries. A pre-token is a contraction or a run of letters, numbers, symbols
        or whitespace. The last whitespace character before non-whitespace is split from its run and, if it is a
        space, attached to the next pre-token.
        """
        char_classes = _classify_code_points(code_points)
        split_mask = is_text_boundary.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        run_starts = np.flatnonzero(split_mask)
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_boundary[1:-1]
        )
        detached_spaces = last_spaces[~split_mask[last_spaces]]
        split_mask[last_spaces] = True
        split_mask[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        partial_contractions = _adjust_contraction_boundaries(
            code_points, split_mask, is_text_boundary
        )
        deltas = self._steps_in_pieces(code_points, np.flatnonzero(split_mask))

        # A prefix is pre-tokenized differently from the full text in two cases: its trailing whitespace run is not
        # split, and a partial contraction is two pre-tokens. The next character's delta cancels the adjustment.
        starts = run_starts[np.searchsorted(run_starts, detached_spaces) - 1]
        lengths = detached_spaces + 1 - starts
        offsets = arrays.lengths_to_offsets(lengths)
        unsplit_deltas = self._steps_in_pieces(
            code_points[arrays.concat_ranges(starts, lengths)], offsets
        )[offsets[1:] - 1]
        for positions, delta in (
            (detached_spaces, unsplit_deltas),
            (partial_contractions, 1),
        ):
            deltas[positions + 1] += deltas[positions] - delta
            deltas[positions] = delta
        return deltas

    def _steps_in_pieces(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        pre_tokens, indices = texts.dictionary_encode_segments(code_points, offsets)
        deltas = np.frombuffer(
            b"".join(map(self._remembered_steps, pre_tokens)), np.int16
        )
        starts = arrays.lengths_to_offsets([len(pre_token) for pre_token in pre_tokens])
        return deltas[arrays.concat_ranges(starts[indices], np.diff(offsets))]

    def _steps(self, pre_token: str) -> bytes:
        """Compute per-character token count deltas by dynamic programming over the pre-token's bytes."""
        byte_string = pre_token.encode().decode("latin-1")
        is_compatible = self._remembered_fits
        last_tokens, counts = [0], [0]
        for index, (token_id, length) in self._token_finder.iter(byte_string):
            if index + 1 == len(last_tokens):
                start = index + 1 - length
                if not start or is_compatible(last_tokens[start], token_id):
                    last_tokens.append(token_id)
                    counts.append(counts[start] + 1)
        if len(byte_string) > len(pre_token):
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, pre_token)), initial=0)
            ]
        return array(
            "h", [current - previous for previous, current in pairwise(counts)]
        ).tobytes()

    def _fits(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Check that no merge across the token boundary takes priority, undoing the tokens' merges in reverse order."""
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit = left
                left = self._parts[left - _NUM_BYTE_TOKENS][1]
            else:
                rank_limit = right + 1
                right = self._parts[right - _NUM_BYTE_TOKENS][0]
        return False

    @cached_property
    def _token_finder(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton matching the tokens that end at each byte. Unreachable tokens are excluded."""
        automaton = ahocorasick.Automaton()
        reachable = [True] * _NUM_BYTE_TOKENS
        for token_id, (left, right) in enumerate(self._parts, _NUM_BYTE_TOKENS):
            reachable.append(
                reachable[left]
                and reachable[right]
                and self._fits(left, right, token_id)
            )
        for token_id, token in enumerate(self._spellings):
            if reachable[token_id]:
                automaton.add_word(token, (token_id, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _remembered_steps(self):
        return lru_cache(_MAX_CACHE_SIZE)(self._steps)

    @cached_property
    def _remembered_fits(self):
        return lru_cache(_MAX_CACHE_SIZE)(self._fits)


def _get_merges(config: dict, path: str | Path) -> list:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "end_of_word_suffix", "continuing_subword_prefix")
    ]
    unsupported += [
        model.get("ignore_merges"),
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if "merges" not in model or not uses_byte_level_regex or any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return model["merges"]


def _adjust_contraction_boundaries(
    code_points: np.ndarray, split_mask: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Update ``split_mask`` in place so that each contraction is one pre-token.

    Returns the position of the first letter of each two-letter suffix.
    """
    apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
    partial_positions = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
        partial_positions += [matches + 1] * (len(suffix) - 1)
    return np.concatenate(partial_positions)


@cache
def _get_char_class_cache() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Probes ``tokenizers`` once per code point and caches the result, as its Unicode tables differ from Python's.
    """
    class_cache = _get_char_class_cache()
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(
        code_points[class_cache[code_points] == _UNKNOWN]
    ).tolist():
        probes = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "."}.items()
        matches = (
            char_class
            for char_class, probe in probes
            if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
        )
        class_cache[code_point] = next(matches, _SPACE)
    return class_cache[code_points]
