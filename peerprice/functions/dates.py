"""Date and wall-clock time expressions, all independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    lit,
    make_dt_interval,
    pmod,
    try_to_date,
    when,
)

from peerprice.functions.numeric import finite_or_null
from peerprice.functions.parsing import format_time

# Date formats accepted in source files, and the format used for display.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd MMM yyyy")
DISPLAY_FORMAT = "dd MMM yyyy"

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = dt.date(1899, 12, 30)

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = MINUTES_PER_DAY * 60


def _unix_epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _format_to_regex(date_format: str) -> str:
    """Build a regex for the format's layout, used as a pre-filter to avoid slow parse failures."""
    return (
        "^"
        + re.sub("[A-Za-z]+", "[0-9A-Za-z]+", re.escape(date_format.replace("'", "")))
        + r"\z"
    )


def date_literal(day: dt.date | str) -> Column:
    """Create a date literal. Unlike `lit`, this also supports placeholder dates such as 0001-01-01."""
    return lit(str(day)).cast("date")


def coerce_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date in any of `formats`, or return null."""
    attempts = [
        try_to_date(when(text.rlike(_format_to_regex(fmt)), text), fmt)
        for fmt in formats
    ]
    return coalesce(*attempts)


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial to a date, dropping the time. Returns null outside years 1 to 9999."""
    min_serial = (dt.date.min - SERIAL_EPOCH).days
    max_serial = (dt.date.max - SERIAL_EPOCH).days
    days = floor(when((serial >= min_serial) & (serial < max_serial + 1), serial))
    return date_add(lit(SERIAL_EPOCH), days.cast("int"))


def delivered_date(text: Column) -> Column:
    """Parse a source date given in one of `DATE_FORMATS` or as a five-digit spreadsheet serial."""
    serial = when(text.rlike(r"^[0-9]{5}\z"), text).cast("int")
    return coalesce(serial_to_date(serial), coerce_date(text))


def fraction_to_time(fraction: Column) -> Column:
    """Convert a spreadsheet day fraction to 'HH:MM:SS', rounding to the second and dropping whole days."""
    second = pmod(
        floor(finite_or_null(fraction) % 1 * SECONDS_PER_DAY + 0.5),
        lit(SECONDS_PER_DAY),
    )
    return format_time(_unix_epoch() + make_dt_interval(secs=second))


def format_display_date(date: Column) -> Column:
    """Format a date for display, e.g. '05 Sep 2025'."""
    return F.date_format(date, DISPLAY_FORMAT)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to seconds since the Unix epoch, as a double."""
    elapsed = timestamp - _unix_epoch()
    return elapsed.cast("decimal(19,6)").cast("double")


def days_ahead() -> Column:
    """Return the number of calendar days from a listing's extraction to its departure."""
    return datediff("departure_date", col("extracted_at").cast("date"))
