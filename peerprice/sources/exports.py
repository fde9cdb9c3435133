"""Parse listings from delivered CSV exports.

Files are split into records here because Spark's CSV file source does not expose a record's position
in its file and rewrites line breaks inside quoted fields. Those line breaks can occur anywhere, so the
files are not splittable: each is processed by a single task and must be smaller than 2 GB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
)

from peerprice.functions.dates import delivered_date
from peerprice.functions.parsing import whole_number
from peerprice.operators.relational import block_join, where_parsed
from peerprice.operators.sequences import add_running_totals
from peerprice.schemas import EXPORT_LISTINGS, SOURCE_COLUMNS, SOURCE_HEADERS

# A field is an optional quoted section, which may contain any character, followed by unquoted text.
# A record is a sequence of fields up to the end of the line, excluding the file's optional leading BOM.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\n|\z)"
)
_RECORD_SCHEMA = ", ".join(f"{name} string" for name in (*SOURCE_COLUMNS, "malformed"))
_RECORD_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def is_accepted() -> Column:
    """Return a predicate that is true for records with exactly one field per source column."""
    return col("malformed").isNull()


def parse_export_records(
    deliveries: DataFrame, keep: Column | bool = True
) -> DataFrame:
    """Parse each file into records of raw string fields, skipping blank lines and header lines.

    `record_no` is the record's position in its file. Records with too few or too many fields have their
    raw text in `malformed`. Only records matching the `keep` predicate are returned.
    """
    raw_records = regexp_extract_all(
        col("content").cast("string"), lit(_RECORD_PATTERN), 1
    )
    records = deliveries.select(
        "file_id", "file_name", posexplode(raw_records).alias("index", "text")
    )
    fields = from_csv(
        regexp_replace("text", r"\r\z", ""), _RECORD_SCHEMA, _RECORD_OPTIONS
    )
    parsed_df = records.where(~col("text").isin("", "\r")).withColumn("fields", fields)
    flattened_df = parsed_df.select(
        "file_id", "file_name", (col("index") + 1).alias("record_no"), "fields.*"
    )
    is_header = is_accepted() & array(*SOURCE_COLUMNS).eqNullSafe(
        lit(list(SOURCE_HEADERS))
    )
    return where_parsed(flattened_df, ~is_header & keep)


def build_export_listings(records: DataFrame, id_offset: int = 0) -> DataFrame:
    """Parse the route and date of accepted records and assign ids above `id_offset` in source order."""
    accepted_df = records.where(is_accepted())
    last_record_by_file = accepted_df.groupBy("file_id").agg(
        F.max("record_no").alias("last_record")
    )
    with_offsets_df = block_join(
        accepted_df,
        add_running_totals(
            last_record_by_file, ["file_id"], {"last_id": col("last_record")}
        ),
        ["file_id"],
    )
    typed_columns = {
        "listing_id": col("last_id")
        - col("last_record")
        + col("record_no")
        + id_offset,
        "route_number": whole_number(col("route_number")),
        "departure_date": delivered_date(col("departure_date")),
    }
    return with_offsets_df.withColumns(typed_columns).select(*EXPORT_LISTINGS.names)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their source file and position."""
    return records.where(~is_accepted()).select(
        "file_id", "file_name", "record_no", col("malformed").alias("record")
    )
