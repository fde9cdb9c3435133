"""Parse listings from delivered xlsx workbooks, decoding them on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema

from peerprice.functions.dates import delivered_date, fraction_to_time, serial_to_date
from peerprice.functions.parsing import coerce_numeric, indicator, whole_number
from peerprice.operators.relational import block_join
from peerprice.operators.sequences import add_running_totals
from peerprice.schemas import (
    BIGINT,
    INDICATOR_COLUMNS,
    INT,
    MEASURE_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_HEADERS,
    STRING,
    schema,
)
from peerprice.sources import xlsx
from peerprice.sources.inbox import BatchDecoder

# Pickle the xlsx module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

LISTINGS_SHEET = "Listings"
OK = "ok"
EMPTY = "empty"
MISSING_HEADERS = "missing_headers"
UNREADABLE = "unreadable"

_ROWS_PER_BATCH = 5_000
_DELIVERY_COLUMNS = ["file_id", "file_name", "content"]
_REPORT_SCHEMA = schema(
    file_name=STRING,
    sheet_name=STRING,
    missing_headers=STRING,
    error=STRING,
    rows=BIGINT,
    last_row=INT,
)
_CELL_FIELDS = dict.fromkeys(SOURCE_COLUMNS, schema(kind=STRING, value=STRING))
_DECODED_SCHEMA = schema(
    file_id=BIGINT, row_no=INT, **_CELL_FIELDS, report=_REPORT_SCHEMA
)


def decode_workbooks(deliveries: DataFrame, sheet: str = LISTINGS_SHEET) -> DataFrame:
    """Decode each workbook into data rows of raw cells, followed by one `report` row per file.

    Each file is decoded once by a single task, regardless of size. Rows are emitted as they are read,
    so a corrupt file may produce some rows before it fails. Use `extract_workbook_reports` and
    `extract_workbook_listings` to split the result.
    """
    return deliveries.select(*_DELIVERY_COLUMNS).mapInArrow(
        *make_workbook_decoder(sheet)
    )


def make_workbook_decoder(sheet: str = LISTINGS_SHEET) -> BatchDecoder:
    """Build the decoder used by `decode_workbooks`, for tasks that read the files directly."""
    headers = SOURCE_HEADERS
    input_columns = _DELIVERY_COLUMNS
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)

    def iter_data_rows(rows, report):
        columns = {}
        for row_no, cells in rows:
            if row_no == 1:
                header_columns = {
                    value: column for column, (_, value) in reversed(cells.items())
                }
                columns = {
                    name: header_columns[header]
                    for header, name in headers.items()
                    if header in header_columns
                }
            elif len(columns) == len(headers) and not cells.keys().isdisjoint(
                columns.values()
            ):
                report.update(rows=report["rows"] + 1, last_row=row_no)
                yield {
                    "row_no": row_no,
                    **{name: cells.get(column) for name, column in columns.items()},
                }
        missing = [header for header, name in headers.items() if name not in columns]
        report["missing_headers"] = "|".join(missing)

    def decode_file(file_id, file_name, content):
        report = {"file_name": file_name, "rows": 0}
        try:
            report["sheet_name"], rows = xlsx.open_sheet(content or b"", sheet)
            yield from (
                {"file_id": file_id, **row} for row in iter_data_rows(rows, report)
            )
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt archive can raise many exception types, and none of them should fail the job.
            report["error"] = f"{type(error).__name__}: {error}"
        yield {"file_id": file_id, "report": report}

    def decode_batches(batches):
        input_files = (
            file
            for batch in batches
            for file in zip(*batch.select(input_columns).columns)
        )
        decoded_rows = (
            row
            for file in input_files
            for row in decode_file(*[field.as_py() for field in file])
        )
        while chunk := list(islice(decoded_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return BatchDecoder(decode_batches, _DECODED_SCHEMA)


def extract_workbook_reports(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, sheet name, missing headers and any error."""
    is_readable = col("error").isNull()
    status = (
        when(col("error").isNotNull(), UNREADABLE)
        .when(col("missing_headers") != "", MISSING_HEADERS)
        .when(col("row_count") == 0, EMPTY)
        .otherwise(OK)
    )
    return (
        decoded_df.where(col("row_no").isNull())
        .select("file_id", "report.*")
        .withColumnRenamed("rows", "row_count")
        .withColumns(
            {
                "sheet_name": when(is_readable, col("sheet_name")),
                "missing_headers": when(is_readable, col("missing_headers")),
                "row_count": when(is_readable, col("row_count")).otherwise(0),
            }
        )
        .withColumn("status", status)
    )


def _parse_cell_column(name: str) -> Column:
    kind = col(name)["kind"]
    value = col(name)["value"]
    is_number = kind == xlsx.NUMBER
    if name in INDICATOR_COLUMNS:
        return indicator(value)
    if name in MEASURE_COLUMNS:
        return coerce_numeric(when(kind != xlsx.BOOLEAN, value))
    if name == "route_number":
        return whole_number(when(kind != xlsx.BOOLEAN, value))
    if name == "departure_date":
        return when(is_number, serial_to_date(coerce_numeric(value))).otherwise(
            delivered_date(value)
        )
    if name == "departure_time":
        return when(is_number, fraction_to_time(coerce_numeric(value))).otherwise(value)
    return value


def extract_workbook_listings(decoded_df: DataFrame) -> DataFrame:
    """Return typed rows from all valid files, with a `listing_id` ordered by file and sheet row."""
    valid_files = (
        extract_workbook_reports(decoded_df)
        .where(col("status") == OK)
        .select("file_id", "last_row")
    )
    file_offsets = add_running_totals(
        valid_files, ["file_id"], {"last_id": col("last_row")}
    )
    data_rows = block_join(
        decoded_df.where(col("row_no").isNotNull()), file_offsets, ["file_id"]
    )
    return data_rows.select(
        "file_id",
        "row_no",
        (col("last_id") - col("last_row") + col("row_no")).alias("listing_id"),
        *[_parse_cell_column(name).alias(name) for name in SOURCE_COLUMNS],
    )


def extract_cell_kinds(decoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the operator and the cell type of each of `columns` for every row in the valid files."""
    valid_files = extract_workbook_reports(decoded_df).where(col("status") == OK)
    data_rows = decoded_df.where(col("row_no").isNotNull()).join(
        valid_files, "file_id", "left_semi"
    )
    kinds = [col(name)["kind"].alias(name) for name in columns]
    return data_rows.select(
        _parse_cell_column("operator_name").alias("operator_name"), *kinds
    )


def audit_workbooks(deliveries: DataFrame, sheet: str = LISTINGS_SHEET) -> DataFrame:
    """Report each workbook's read status. For duplicates, `copy_of` is the first byte-identical file."""
    digests = deliveries.where(length("content") > 0).select(
        "file_id", sha2("content", 256).alias("digest")
    )
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    duplicates = block_join(digests, originals, ["digest"]).where(
        col("file_id") != col("copy_of")
    )
    audit_df = extract_workbook_reports(decode_workbooks(deliveries, sheet)).join(
        duplicates, "file_id", "left"
    )
    return audit_df.select(
        "file_id", "status", "sheet_name", "missing_headers", "row_count", "copy_of"
    )
