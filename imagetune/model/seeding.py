"""Fast seeding of per-key random generators. NumPy's own seeding takes longer than sampling values for a layer.

The seeds match ``numpy.random.SeedSequence([key, salt])``, but its hash (O'Neill, 2015) is vectorised across
all keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from numpy.random.bit_generator import ISeedSequence

_UINT32_MASK = 0xFFFFFFFF


class _PrecomputedSeedSequence(ISeedSequence):
    def __init__(self, state: np.ndarray) -> None:
        self._state = state

    def generate_state(self, n_words: int, dtype: type = np.uint32) -> np.ndarray:
        return self._state.view(dtype)[:n_words]


def _make_hasher(
    hash_const: int, multiplier: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a stateful hash function for 32-bit words that updates its hash constant on every call."""

    def hash_words(words: np.ndarray) -> np.ndarray:
        nonlocal hash_const
        previous_const, hash_const = hash_const, hash_const * multiplier & _UINT32_MASK
        words = (words ^ previous_const) * hash_const
        return words ^ words >> 16

    return hash_words


def create_generators(keys: np.ndarray, salt: int) -> Iterator[np.random.Generator]:
    """Yield the equivalent of ``default_rng([key, salt])`` for each key. Keys are read as uint64; salt is 32-bit."""
    low = keys.astype(np.uint32)
    high = (keys >> 32).astype(np.uint32)
    words = np.array(
        [low, np.where(high, high, salt), np.where(high, salt, 0), np.zeros_like(low)],
        np.uint32,
    )
    hash_entropy = _make_hasher(0x43B0D7E5, 0x931E8875)
    hash_output = _make_hasher(0x8B51F9DD, 0x58F38DED)
    pool = [hash_entropy(word) for word in words]
    for source, target in np.ndindex(4, 4):
        if source != target:
            mixed = pool[target] * 0xCA01F9DD - hash_entropy(pool[source]) * 0x4973F715
            pool[target] = mixed ^ mixed >> 16
    for state in np.stack([hash_output(word) for word in pool * 2], axis=1):
        yield np.random.Generator(np.random.PCG64(_PrecomputedSeedSequence(state)))
