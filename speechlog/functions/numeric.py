"""Numeric expressions for rounding and aggregating metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    greatest,
    least,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

_THOUSANDTHS = 1_000
_EXACT_LIMIT = 2**53 / _THOUSANDTHS


def round_metric(value: Column, digits: int = 2) -> Column:
    """Round a double half to even using its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the decimal string representation, so they round 2.675
    (stored as 2.67499...) to 2.68.
    """
    pattern = lit("0." + "0" * digits)
    return call_function("format_number", value, pattern).try_cast("double")


def clamp(value: Column, bounds: tuple[float, float]) -> Column:
    """Clamp a non-null value to ``bounds``. NaN clamps to the upper bound."""
    low, high = bounds
    return greatest(lit(low), least(lit(high), value))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, even where a double would lose precision."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def non_null_join_key(value: Column) -> Column:
    """Make a derived numeric key non-nullable, for joining rows to their own aggregate.

    Otherwise the optimizer adds a null filter to only one side of the join, which prevents scan and
    shuffle reuse.
    """
    return coalesce(value, lit(0))


def non_negative(value: Column) -> Column:
    """Replace null and negative values with zero."""
    return greatest(value, lit(0))


def stable_sum(value: Column) -> Column:
    """Sum doubles reproducibly, regardless of partitioning and batch boundaries.

    Controls and timings are logged with at most three decimals, and whole thousandths sum exactly
    in any order. Any remainder is summed separately so that no precision is lost.
    """
    thousandths = when(
        F.abs(value) < _EXACT_LIMIT, rint(value * _THOUSANDTHS)
    ).otherwise(0.0)
    return F.sum(thousandths) / _THOUSANDTHS + F.sum(value - thousandths / _THOUSANDTHS)


def stable_mean(value: Column) -> Column:
    """Average the non-null values using `stable_sum`, returning null if there are none."""
    return try_divide(stable_sum(value), count(value))
