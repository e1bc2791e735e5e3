"""Token counts for texts and all their prefixes, to support truncation and token budgets without re-encoding."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    left,
    size,
    transform,
    when,
    zeroifnull,
)

from imagetune.functions.arrow import list_array, struct_array
from imagetune.llm import texts
from imagetune.llm.bpe_prefixes import PrefixTokenCounter


def count_tokens(
    documents: DataFrame,
    tokenizer: str | Path,
    *,
    budgets: Sequence[int] = (),
    keep_prefixes: bool = False,
    text: str = "text",
) -> DataFrame:
    """Count tokens in every prefix of each text using a byte-level BPE file, in a single pass with no shuffle.

    Adds the following columns, overwriting any with the same name:

    - ``n_tokens``: the token count of the full text;
    - ``fitting_chars``: for each budget, the length in characters of the longest prefix within that budget;
    - ``prefix_tokens`` (only with ``keep_prefixes``): the token count after each character. Store it to query later
      with :func:`tokens_in_prefix` and :func:`longest_fitting`.

    Each count equals that of encoding the prefix on its own, so counts can decrease when a word is completed. Null
    and empty texts have zero tokens. Long texts are counted in full, and duplicate rows get identical results.
    """
    counter_broadcast = documents.sparkSession.sparkContext.broadcast(
        PrefixTokenCounter(tokenizer)
    )

    def count_batch(strings: list[str]) -> pa.Array:
        counts, offsets = counter_broadcast.value.count(strings)
        starts, ends = offsets[:-1], offsets[1:]
        fitting_chars = np.zeros((len(strings), len(budgets)), np.int32)
        for i, budget in enumerate(budgets):
            valid_ends = np.append(0, np.flatnonzero(counts <= budget) + 1)
            fitting_chars[:, i] = np.maximum(
                valid_ends[np.searchsorted(valid_ends, ends, "right") - 1] - starts, 0
            )
        prefix_fields = (
            {
                "prefix_tokens": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), counts
                )
            }
            if keep_prefixes
            else {}
        )
        total_tokens = np.where(ends > starts, np.append(0, counts)[ends], 0).astype(
            np.int64
        )
        return struct_array(
            n_tokens=total_tokens,
            fitting_chars=list_array(fitting_chars, np.int32),
            **prefix_fields,
        )

    column_types = {"n_tokens": "long", "fitting_chars": "array<int>"}
    if keep_prefixes:
        column_types["prefix_tokens"] = "array<int>"
    result = texts.map_texts(
        count_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
        text,
    )
    return documents.withColumns({name: result[name] for name in column_types})


def truncate(
    documents: DataFrame, tokenizer: str | Path, budget: int, *, text: str = "text"
) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``budget`` tokens. All rows and null texts are preserved."""
    counts_df = count_tokens(
        texts.pack_row(documents, text=text), tokenizer, budgets=[budget]
    )
    truncated_row = col("row").withField(text, left("text", col("fitting_chars")[0]))
    return counts_df.select(truncated_row.alias("row")).select("row.*")


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column) -> Column:
    """Look up the token count of the first ``num_chars`` characters, or of the full text if it is shorter."""
    return zeroifnull(get(prefix_tokens, least(num_chars, size(prefix_tokens)) - 1))


def longest_fitting(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length of the longest prefix of at most ``budget`` tokens, using stored prefix counts."""
    valid_lengths = transform(
        prefix_tokens, lambda count, index: when(count <= budget, index + 1)
    )
    return zeroifnull(array_max(valid_lengths))
