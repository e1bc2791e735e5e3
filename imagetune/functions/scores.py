"""Column expressions for arrays of class scores (logits or log-probabilities). Columns are passed by name.

Classes are 1-based and ranked by descending score, with ties going to the lower class index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from imagetune.functions.numbers import all_finite


def _bind_once(name: str, expr: str, body: str) -> str:
    """Bind ``expr`` to ``name`` once per row; inside a lambda Spark would evaluate it once per element."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def is_valid_prediction(scores: str, label: str) -> Column:
    """Check that the scores are non-empty and finite and that the label is in range. Never null."""
    return all_finite(col(scores)) & F.expr(
        f"({label} BETWEEN 1 AND size({scores})) IS TRUE"
    )


def prediction(scores: str) -> Column:
    return F.expr(f"int(array_position({scores}, array_max({scores})))")


def _softmax_denominator(scores: str) -> str:
    """Return SQL for the sum of exp(score - max score). Subtracting the maximum prevents overflow."""
    return _bind_once(
        "best",
        f"double(array_max({scores}))",
        f"aggregate({scores}, 0D, (total, x) -> total + exp(x - best))",
    )


def confidence(scores: str) -> Column:
    """Return the softmax probability of the predicted class."""
    return F.expr(f"1 / {_softmax_denominator(scores)}")


def loss(scores: str, label: str) -> Column:
    """Return the cross-entropy loss, i.e. the negative log-probability of the label."""
    return F.expr(
        f"double(array_max({scores})) - get({scores}, {label} - 1) + ln({_softmax_denominator(scores)})"
    )


def label_rank(scores: str, label: str) -> Column:
    num_ranked_higher = (
        f"size(filter({scores}, (x, i) -> x >= own AND (x > own OR i + 1 < {label})))"
    )
    return F.expr(
        "1 + " + _bind_once("own", f"get({scores}, {label} - 1)", num_ranked_higher)
    )


def top_classes(scores: str, k: int) -> Column:
    """Return the top ``k`` classes by descending score. Only classes at or above the k-th score are sorted."""
    kth_score = f"element_at(sort_array({scores}), -least({k}, size({scores})))"
    candidates = _bind_once(
        "cut",
        kth_score,
        f"filter(sequence(1, size({scores})), n -> {scores}[n - 1] >= cut)",
    )
    return F.expr(
        f"slice(sort_array(transform({candidates}, n -> struct(-{scores}[n - 1] AS s, n AS n))), 1, {k}).n"
    )
