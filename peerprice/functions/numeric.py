"""Floating-point arithmetic that behaves the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    count_if,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

INFINITY = float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on `value - value` being NaN for both."""
    return nanvl(value + (value - value), lit(None))


def divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning signed infinity for a zero divisor and null for 0 / 0."""
    zero_divisor_result = when(divisor == 0, dividend * INFINITY)
    return nanvl(
        coalesce(try_divide(dividend, divisor), zero_divisor_result), lit(None)
    )


def round_scaled(value: Column, places: int) -> Column:
    """Scale by a power of ten, round half to even and scale back. Never returns negative zero.

    `round` and `bround` use the decimal representation of a double, so they break some ties differently.
    """
    scale = 10.0**places
    return rint(value * scale) / scale + 0.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range from `low` to `high`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def load_factor(total_seats: Column, available_seats: Column) -> Column:
    """Return the fraction of seats sold. It is not clamped, so invalid seat counts remain detectable."""
    return divide(total_seats - available_seats, total_seats)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows matching `condition`, or null for empty input."""
    return try_divide(count_if(condition), count("*"))


def exact_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return a weighted mean whose rounding does not depend on row order.

    Values are scaled by 1e6 to integers, which doubles sum exactly. A group containing a value with
    more than six decimal places falls back to a plain floating-point sum.
    """
    scaled = rint(value * 1e6)
    is_exact = bool_and(scaled / 1e6 == value)
    total = when(is_exact, F.sum(scaled * weight) / 1e6).otherwise(
        F.sum(value * weight)
    )
    return try_divide(total, F.sum(when(value.isNotNull(), weight)))
