"""String formatting expressions for columns."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit, when

from peerprice.functions.numeric import INFINITY, round_scaled


def format_template(template: str, **fields: Column | str) -> Column:
    """Fill a `str.format`-style template with column values. Plain strings are treated as literals."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if name:
            parts.append(coalesce(lit(fields[name]).cast("string"), lit("N/A")))
    return concat(*parts)


def format_decimal(value: Column, places: int = 0) -> Column:
    """Format a number to the given number of decimal places, preserving nulls."""
    formatted = format_string(f"%.{places}f", round_scaled(value, places))
    return (
        when(value == INFINITY, "inf")
        .when(value == -INFINITY, "-inf")
        .when(value.isNotNull(), formatted)
    )
