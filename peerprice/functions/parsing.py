"""Parsers for the free-text fields of a listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    trim,
    typeof,
    when,
)

from peerprice.functions.numeric import finite_or_null

# A plain cast accepts '1d', 'nan' and '0x1p3' as numbers. Allowing only these characters makes it strict.
_NUMBER_PATTERN = r"^[-+.0-9eE ]++\z"
_HOUR_MINUTE_PATTERN = r"^ *+[+-]?+[0-9]++ *+: *+[+-]?+[0-9]++ *+"
_DIGITS_PATTERN = r"(?<![0-9])[0-9]++"


def _numeric_only(value: Column) -> Column:
    return when(
        (typeof(value) != "string") | value.cast("string").rlike(_NUMBER_PATTERN), value
    )


def coerce_numeric(value: Column) -> Column:
    """Cast a number or a decimal string such as ' 518.5 ' or '1e3' to a finite double, or return null."""
    return finite_or_null(_numeric_only(value).try_cast("double"))


def whole_number(value: Column) -> Column:
    """Cast an integral value such as '7' or '7.0' to bigint. Fractional values such as '7.5' become null."""
    decimal_value = _numeric_only(value).try_cast("decimal(38,19)")
    return when(decimal_value == floor(decimal_value), decimal_value.try_cast("bigint"))


def indicator(value: Column) -> Column:
    """Return true for the number 1 or boolean true. Anything else, including the string 'true', is false."""
    is_canonical_true = value.cast("string").eqNullSafe("1.0")
    return is_canonical_true | _numeric_only(value).try_cast("double").eqNullSafe(1.0)


def parse_rank(text: Column) -> Column:
    """Parse the search rank from the first run of digits that is followed by a slash."""
    return regexp_substr(text, lit(_DIGITS_PATTERN + "(?=/)")).try_cast("int")


def parse_rank_total(text: Column) -> tuple[Column, Column]:
    """Parse the rank and result count from text like '12/105'. Both are null if either is missing."""
    rank_and_total = regexp_substr(text, lit(_DIGITS_PATTERN + "/[0-9]+"))
    return (
        substring_index(rank_and_total, "/", 1).try_cast("int"),
        substring_index(rank_and_total, "/", -1).try_cast("int"),
    )


def format_time(time: Column) -> Column:
    """Format a timestamp as 'HH:MM:SS'. Strings are returned unchanged."""
    text = time.cast("string")
    return when(
        typeof(time).startswith("timestamp"), substring_index(text, " ", -1)
    ).otherwise(text)


def minute_of_day(time: Column, strict: bool = False) -> Column:
    """Convert a time to minutes since midnight, ignoring seconds, with no range check ('25:10' is 1510).

    With `strict`, return null if the time has any fields beyond hours and minutes.
    """
    text = format_time(time)
    hour = substring_index(text, ":", 1).try_cast("int")
    minute = substring_index(substring_index(text, ":", 2), ":", -1).try_cast("int")
    is_time = text.rlike(_HOUR_MINUTE_PATTERN + (r"\z" if strict else r"(?::|\z)"))
    return when(is_time, (hour.cast("bigint") * 60 + minute).try_cast("int"))


def time_key(time: Column) -> Column:
    """Truncate a time to its first five characters, so '09:55' and '09:55:30' share a key."""
    return substring(format_time(time), 1, 5)


def fold_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing each run of Unicode whitespace to a single space."""
    return lower(trim(regexp_replace(name, r"\p{IsWhite_Space}+", " ")))
