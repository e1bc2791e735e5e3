"""Build the word shingle set of each distinct text, ordered by document frequency.

Exploding to one row per shingle would be several times the size of the corpus, so texts are grouped into blocks.
Each block pre-aggregates its shingle counts and sends them, packed, to hash buckets. The buckets sum the partial
counts and return a one-byte frequency level per shingle. Duplicate texts are merged before the shuffle, and even a
shingle that appears in most texts produces only one entry per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from imagetune import session
from imagetune.functions.arrow import list_array
from imagetune.llm import arrays, texts

# Words are separated by ASCII whitespace; only A-Z are lowercased.
ALPHABET = texts.Alphabet(r"[^\x20\x09-\x0D]", "[A-Z]")
BLOCK_BYTES = 2 << 20
_BLOCKS_PER_BUCKET = 4
_DIGEST_BYTES = 16
_SETS_SCHEMA = "digest binary, fingerprint binary, size long, shared array<long>, levels array<byte>"


def text_digest(text: Column) -> Column:
    """Compute the ``digest`` that identifies a text in the output of :func:`build_shingle_sets`."""
    return substring(unhex(sha2(text, 256)), 1, _DIGEST_BYTES)


def build_shingle_sets(
    df: DataFrame, total_bytes: int, words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct value of ``text``, which must not be null.

    ``size`` is the number of distinct shingles, and equal sets have the same ``fingerprint``. ``shared`` holds the
    64-bit hashes of shingles that may also occur in other texts, rarest first, and ``levels`` their log2 document
    frequencies. Both are empty if the text shares too few shingles to meet the threshold with any other text.
    """
    n_blocks = max(session.cores(df.sparkSession), total_bytes // BLOCK_BYTES)
    # Shingles are counted by the 32 hash bits after the bucket id. A collision overcounts both shingles, which
    # changes their order consistently across all texts and so causes no false negatives.
    ignored_bits = np.uint64(32 - (n_blocks // _BLOCKS_PER_BUCKET).bit_length())

    def count_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
        for block_id, block_texts in zip(batch["block"].to_pylist(), batch["texts"]):
            sets = _hash_shingles(block_texts.values, words)
            keys, counts = np.unique(
                np.concatenate(sets) >> ignored_bits, return_counts=True
            )
            buckets, bucket_starts = np.unique(keys >> np.uint64(32), return_index=True)
            packed = (
                _pack_arrays(values.astype(np.uint32), [*bucket_starts, len(keys)])
                for values in (keys, counts)
            )
            yield dict(
                zip(("keys", "counts"), packed),
                bucket=buckets.astype(np.int64),
                block=[block_id] * len(buckets),
            )

    def build_sorted_sets(batch: pa.RecordBatch) -> Iterator[dict]:
        for block_texts, packed_levels in zip(
            batch["texts"], batch["answers"].to_pylist()
        ):
            sets = _hash_shingles(block_texts.values, words)
            _, key_indices = np.unique(
                np.concatenate(sets) >> ignored_bits, return_inverse=True
            )
            all_levels = np.frombuffer(b"".join(packed_levels or ()), np.int8)[
                key_indices
            ]
            levels = [
                all_levels[start:end]
                for start, end in pairwise(
                    arrays.lengths_to_offsets(list(map(len, sets)))
                )
            ]
            shared_indices = [
                _sort_shared_by_rarity(set_levels, threshold) for set_levels in levels
            ]
            yield {
                "digest": [
                    hashlib.sha256(text.as_buffer()).digest()[:_DIGEST_BYTES]
                    for text in block_texts.values
                ],
                "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                "size": list(map(len, sets)),
                "shared": list_array(
                    [
                        hashes[indices].view(np.int64)
                        for hashes, indices in zip(sets, shared_indices)
                    ],
                    np.int64,
                ),
                "levels": list_array(
                    [
                        set_levels[indices]
                        for set_levels, indices in zip(levels, shared_indices)
                    ],
                    np.int8,
                ),
            }

    block_id = pmod(xxhash64("text"), lit(n_blocks)).alias("block")
    text_blocks = df.groupBy(block_id).agg(collect_set("text").alias("texts"))
    partial_counts = texts.map_batches(
        text_blocks,
        count_shingles,
        "bucket long, block long, keys binary, counts binary",
    )
    bucket_levels = partial_counts.groupBy("bucket").applyInArrow(
        _lookup_shingle_levels, "block long, bucket long, levels binary"
    )
    sorted_levels = sort_array(collect_list(struct("bucket", "levels")))[
        "levels"
    ].alias("answers")
    blocks_with_levels = text_blocks.join(
        bucket_levels.groupBy("block").agg(sorted_levels).hint("shuffle_hash"),
        "block",
        "left",
    )
    return texts.map_batches(blocks_with_levels, build_sorted_sets, _SETS_SCHEMA)


def _hash_shingles(block: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words is a single shingle."""
    words = texts.TokenizedTexts(texts.to_python_strings(block), ALPHABET)
    padded = np.append(
        arrays.hash_strings(words.vocabulary)[words.ids], np.zeros(width, np.int64)
    )
    hashes, short_text_hashes = np.zeros(len(words.ids), np.uint64), {}
    for length in range(1, width + 1):
        hashes = arrays.extend_hashes(hashes, padded[length - 1 :][: len(hashes)])
        short_text_hashes |= {
            text_index: hashes[words.offsets[text_index : text_index + 1]]
            for text_index in np.flatnonzero(words.counts == length)
        }
    sets = []
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        sorted_hashes = np.sort(
            short_text_hashes.get(
                text_index, hashes[start : max(start, end - width + 1)]
            )
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _pack_arrays(values: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(offsets)]


def _lookup_shingle_levels(questions: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the log2 document frequency of each block's shingles."""
    packed_keys, packed_counts = (
        questions[name].to_pylist() for name in ("keys", "counts")
    )
    _, key_indices = np.unique(
        np.frombuffer(b"".join(packed_keys), np.uint32), return_inverse=True
    )
    levels = np.log2(
        np.bincount(key_indices, np.frombuffer(b"".join(packed_counts), np.uint32))
    ).astype(np.int8)[key_indices]
    packed_levels = _pack_arrays(
        levels, arrays.lengths_to_offsets([len(keys) // 4 for keys in packed_keys])
    )
    return questions.select(["block", "bucket"]).append_column(
        "levels", pa.array(packed_levels, pa.binary())
    )


def _sort_shared_by_rarity(levels: np.ndarray, threshold: Fraction) -> np.ndarray:
    shared_indices = np.flatnonzero(levels)
    if len(shared_indices) * threshold.denominator < len(levels) * threshold.numerator:
        return shared_indices[:0]
    return shared_indices[np.argsort(levels[shared_indices], kind="stable")]
