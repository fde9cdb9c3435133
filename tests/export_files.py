"""Helpers for writing and parsing small CSV exports with Python's csv module."""

import csv
import io

from peerprice.schemas import SOURCE_HEADERS

HEADER = list(SOURCE_HEADERS)


def make_record(route="7", date="2025-09-05", operator="Alder", bus="AC"):
    return [
        route,
        date,
        " 21:45 ",
        operator,
        bus,
        "3/9",
        "1.0",
        "",
        "1.0",
        "518.5",
        "4.4",
        "120",
        "450",
        "8",
        "40",
    ]


def make_csv_export(*rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def parse(content):
    """Parse CSV content into records, skipping blank lines and header rows."""
    rows = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    return [row for row in rows if row and row != HEADER]
