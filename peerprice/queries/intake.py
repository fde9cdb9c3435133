"""Queries that ingest source files, apply corrections and refresh stored results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from peerprice.config import Settings
from peerprice.keys import MARKET_KEYS
from peerprice.operators import changes as change_operators
from peerprice.operators.normalize import is_operator
from peerprice.operators.relational import spread
from peerprice.plans import corrections, daily, history, ingest, reports
from peerprice.queries.benchmark import RUN_DATE
from peerprice.queries.inputs import (
    FLAG_KEY,
    VERDICT_COLUMNS,
    changes,
    read_deliveries,
    raw_listings,
    create_run_output,
    table_path,
)
from peerprice.sources import workbooks
from peerprice.sources.inbox import restore_inbox
from peerprice.workspace import create_temp_dir


def _inbox(spark: SparkSession, data_dir: str, archive: str) -> str:
    return restore_inbox(
        read_deliveries(spark, data_dir, archive), create_temp_dir(spark, "inbox")
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source workbooks from an inbox directory into one typed listings table."""
    return ingest.ingest_workbooks(
        spark, _inbox(spark, data_dir, "workbooks"), create_temp_dir(spark, "ingest")
    )


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV exports from an inbox directory into one listings table."""
    return ingest.ingest_csv_exports(
        spark, _inbox(spark, data_dir, "csv_exports"), create_temp_dir(spark, "ingest")
    )


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what can be read from each source workbook, and whether it duplicates an earlier one."""
    return workbooks.audit_workbooks(
        spread(read_deliveries(spark, data_dir, "workbooks"), "file_id")
    )


def workbook_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each side's raw join keys in the source workbooks, and report whether they overlap."""
    inbox_dir = _inbox(spark, data_dir, "workbooks")
    return reports.diagnose_workbooks(
        spark, inbox_dir, create_temp_dir(spark, "diagnosis")
    )


def workbook_run(
    spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Generate flags and a brief from the source workbooks, and return each flag's file and row lineage."""
    lineage_df = daily.run_from_workbooks(
        spark,
        _inbox(spark, data_dir, "workbooks"),
        create_temp_dir(spark, "run"),
        as_of,
    )
    return lineage_df.select(
        "file_id",
        "row_no",
        "context_file_id",
        "context_row_no",
        *MARKET_KEYS,
        *VERDICT_COLUMNS,
    )


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid listings and return one row per listing and failed validation rule."""
    _, quarantined_df = ingest.validate_listings(
        spark, table_path(data_dir), create_temp_dir(spark, "validation")
    )
    return quarantined_df.select(
        "listing_id",
        explode("problems").alias("problem"),
        is_operator(Settings.focal).alias("is_focal"),
    )


def apply_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listings, merge the change feed into them and return the stored table."""
    store_dir = create_temp_dir(spark, "store")
    corrections.load_store(spark, table_path(data_dir), store_dir)
    return corrections.merge_changes(
        spark, table_path(data_dir, "listing_changes"), store_dir
    )


def refresh_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a full run, recompute the markets affected by the change feed, and return the stored flags."""
    listings_path = table_path(data_dir)
    changes_path = table_path(data_dir, "listing_changes")
    refreshed_df = corrections.refresh_flags(
        spark, listings_path, changes_path, create_run_output(spark, data_dir)
    )
    return refreshed_df.select(*FLAG_KEY, *MARKET_KEYS, *VERDICT_COLUMNS)


def flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags that are added, removed or reclassified when the change feed is applied."""
    return change_operators.flag_transitions(
        raw_listings(spark, data_dir), changes(spark, data_dir)
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the flag history, processing each extraction date independently."""
    history_df = history.backfill_daily_runs(
        spark, table_path(data_dir), create_temp_dir(spark, "history")
    )
    return history_df.select(
        *FLAG_KEY, "run_date", *MARKET_KEYS, "focal_departure_time", *VERDICT_COLUMNS
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the price validity periods of each departure."""
    return history.build_price_history(
        spark, table_path(data_dir), create_temp_dir(spark, "history")
    )
