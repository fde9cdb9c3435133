"""Listing ingestion jobs. Invalid input is written to a `quarantine` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from peerprice.diagnostics.quality import with_validation_errors
from peerprice.files import writer_with_success_marker, replace_folder
from peerprice.schemas import EXPORT_LISTINGS, WORKBOOK_LISTINGS
from peerprice.session import run_concurrently, unsorted_writes
from peerprice.sources import exports, workbooks
from peerprice.sources.inbox import read_inbox, with_original_file_names
from peerprice.sources.listings import read_listings
from peerprice.sources.tables import Table, write_table
from peerprice.workspace import materialize


def _decode_workbooks(spark: SparkSession, inbox: str, sheet: str) -> DataFrame:
    return materialize(
        read_inbox(spark, inbox, workbooks.make_workbook_decoder(sheet)), "cells"
    )


def _quarantine_workbooks(decoded: DataFrame, inbox: str, output: str) -> None:
    rejected = workbooks.extract_workbook_reports(decoded).where(
        ~col("status").isin(workbooks.OK, workbooks.EMPTY)
    )
    reason = coalesce("error", concat(lit("lacks the header(s) "), "missing_headers"))
    rejected = rejected.select("file_id", "file_name", "status", reason.alias("reason"))
    write_table(with_original_file_names(rejected, inbox), f"{output}/quarantine")


def open_workbooks(
    spark: SparkSession, inbox: str, output: str, sheet: str = workbooks.LISTINGS_SHEET
) -> DataFrame:
    """Return the decoded cells of all workbooks in `inbox`, quarantining invalid files under `output`."""
    decoded = _decode_workbooks(spark, inbox, sheet)
    _quarantine_workbooks(decoded, inbox, output)
    return decoded


def ingest_workbooks(
    spark: SparkSession, inbox: str, output: str, sheet: str = workbooks.LISTINGS_SHEET
) -> DataFrame:
    """Overwrite the `listings` table under `output` with the rows of all workbooks in `inbox`.

    Files that are unreadable or missing a source header are quarantined with the reason.
    """
    decoded = _decode_workbooks(spark, inbox, sheet)
    table = Table(spark, f"{output}/listings", WORKBOOK_LISTINGS)
    listings, _ = run_concurrently(
        spark,
        lambda: table.overwrite(workbooks.extract_workbook_listings(decoded)),
        lambda: _quarantine_workbooks(decoded, inbox, output),
    )
    return listings


def ingest_csv_exports(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Overwrite the `listings` table under `output` with the records of all CSV exports in `inbox`.

    Records with too few or too many fields are quarantined with their source file name.
    """
    records = materialize(
        exports.parse_export_records(read_inbox(spark, inbox)), "records"
    )
    write_table(
        with_original_file_names(exports.rejected_records(records), inbox),
        f"{output}/quarantine",
    )
    return Table(spark, f"{output}/listings", EXPORT_LISTINGS).overwrite(
        exports.build_export_listings(records)
    )


def validate_listings(
    spark: SparkSession, listings_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Partition raw listings into `verdict=clean` and `verdict=quarantine` in `output/validated`; return both.

    Rows are unchanged, except that quarantined rows also list their `problems`. A single pass and
    write puts every row in exactly one partition, with no shuffle or sort.
    """
    verdict = when(col("problems").isNull(), "clean").otherwise("quarantine")
    validated = with_validation_errors(read_listings(spark, listings_path)).withColumn(
        "verdict", verdict
    )
    folder = f"{output}/validated"
    with unsorted_writes(spark):
        replace_folder(
            spark,
            folder,
            writer_with_success_marker(validated).partitionBy("verdict").parquet,
        )
    stored = spark.read.schema(validated.schema).parquet(folder)
    clean, quarantined = (
        stored.where(col("verdict") == name).drop("verdict")
        for name in ("clean", "quarantine")
    )
    return clean.drop("problems"), quarantined
