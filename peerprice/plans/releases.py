"""Publish the current listings and results as plain Parquet releases for external consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from peerprice import files
from peerprice.sources.listings import read_listings
from peerprice.sources.stages import read_stage

RESULT_TABLES = ("comparables", "summary", "flags", "stats", "breakdown")


def load_current_tables(
    spark: SparkSession, listings_path: str, flags_root: str
) -> dict[str, DataFrame]:
    """Return the release tables keyed by name, with all merged changes and refreshes applied."""
    results = {name: read_stage(spark, flags_root, name) for name in RESULT_TABLES}
    return {"listings": read_listings(spark, listings_path), **results}


def write_release(
    spark: SparkSession, tables: Mapping[str, DataFrame], release: str
) -> None:
    """Replace the `release` folder with exactly these tables, swapping it in only after all are written."""

    def write_tables(folder: str) -> None:
        for name, df in tables.items():
            files.writer_with_success_marker(df).parquet(f"{folder}/{name}")

    files.write_and_swap(spark, release, write_tables, subfolders=tuple(tables))


def publish_tables(
    spark: SparkSession, listings_path: str, flags_root: str, release: str
) -> None:
    """Publish the stored listings and results as six Parquet folders that any tool can read.

    Deleted and superseded rows are excluded. If the job fails, the previous release stays intact.
    """
    write_release(spark, load_current_tables(spark, listings_path, flags_root), release)
