"""Classify buses into products by air conditioning and seat category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, substring_index, when

UNKNOWN = "Unknown"
SEAT_CATEGORIES = ("Seater", "Sleeper", "Mixed")


def seat_category(is_seater: Column, is_sleeper: Column) -> Column:
    """Classify a bus as 'Seater', 'Sleeper', 'Mixed' (both) or 'Unknown' (neither)."""
    sleeper_category = when(is_seater, "Mixed").otherwise("Sleeper")
    non_sleeper_category = when(is_seater, "Seater").otherwise(UNKNOWN)
    return when(is_sleeper, sleeper_category).otherwise(non_sleeper_category)


def product_key(is_ac: Column, category: Column) -> Column:
    """Build one of the eight product keys, such as 'AC_Sleeper' or 'NonAC_Unknown'."""
    return concat(when(is_ac, "AC_").otherwise("NonAC_"), category)


def category_of(product: Column) -> Column:
    """Extract the seat category from a product key."""
    return substring_index(product, "_", -1)
