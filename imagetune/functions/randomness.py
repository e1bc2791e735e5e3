"""Deterministic pseudo-random values keyed by row id.

Unlike ``rand()``, they do not depend on partitioning or row order, so reruns and task retries
produce the same values. Different salts give independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 123


def random_key(row_id: Column, seed: int, salt: str | Column) -> Column:
    """Return the hex MD5 of ``<seed>:<salt>:<id>``. Sorting by this key puts rows in random order."""
    return md5(concat_ws(":", lit(str(seed)), lit(salt), row_id.cast("string")))


def epoch_key(row_id: Column, seed: int, epoch: int | Column) -> Column:
    return random_key(row_id, seed, concat(lit("epoch"), lit(epoch).cast("string")))


def uniform(key: Column) -> Column:
    """Map a random key to a uniform value in [0, 1), preserving the sort order of the keys."""
    return conv(substring(key, 1, 13), 16, 10).cast("long") / float(16**13)
