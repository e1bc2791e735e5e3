"""Column functions for floating-point values that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    call_function,
    coalesce,
    lit,
    when,
)


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Never null. Spark orders NaN above infinity, so one comparison excludes both."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(values: Column) -> Column:
    """Check that an array is non-empty and all its elements are finite. Never null.

    Avoids a lambda so that the expression stays in codegen. Null elements are caught because
    ``array_contains`` returns null, not false, for an array that contains a null.
    """
    is_bounded = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return coalesce(
        is_bounded & ~array_contains(values, lit(math.nan).cast("float")), lit(False)
    )


def finite_values(values: Column) -> Column:
    return when(all_finite(values), values).otherwise(F.filter(values, is_finite))


def array_sum(values: Column, transform=lambda value: value) -> Column:
    """Apply ``transform`` to each array element and sum the results in double precision."""
    return aggregate(
        values, lit(0.0), lambda acc, value: acc + transform(value.cast("double"))
    )


def sum_of_squares(values: Column) -> Column:
    return array_sum(values, lambda value: value * value)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient. Unlike ``/``, this is exact for every long."""
    return call_function("div", dividend, lit(divisor))
