"""Error-handling helpers for operators that can either fail on a bad row or skip it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit


def should_fail(on_error: str, alternative_mode: str) -> bool:
    """Return whether ``on_error`` is ``"fail"``. The only other accepted value is ``alternative_mode``."""
    if on_error not in ("fail", alternative_mode):
        raise ValueError(
            f"on_error must be 'fail' or {alternative_mode!r}, not {on_error!r}"
        )
    return on_error == "fail"


def raise_error(*message_parts: str | Column) -> Column:
    """Return an expression that fails the job with the space-separated ``message_parts`` as its message."""
    return F.raise_error(
        concat_ws(" ", *(lit(part).cast("string") for part in message_parts))
    )
