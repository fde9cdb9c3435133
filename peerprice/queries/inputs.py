"""Input table readers and preprocessing steps shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerprice.analytics.timelines import with_run_date
from peerprice.operators.flags import flag_listings
from peerprice.operators.normalize import normalize_listings
from peerprice.plans import stages
from peerprice.sources.inbox import read_archive
from peerprice.sources.listings import read_changes, read_listings
from peerprice.workspace import create_temp_dir

# Summary columns of a flag row: the price, its benchmark and the flag result.
VERDICT_COLUMNS = (
    "focal_price",
    "pool_size",
    "peer_median",
    "price_diff_pct",
    "flag",
    "direction",
    "severity",
    "confidence",
)
FLAG_KEY = ("listing_id", "context_id")


def table_path(data_dir: str, table_name: str = "listings") -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings."""
    return read_listings(spark, table_path(data_dir))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalise the listings."""
    return normalize_listings(raw_listings(spark, data_dir))


def flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flags for all listings without writing the output tables of a full run."""
    return flag_listings(listings(spark, data_dir))


def create_run_output(spark: SparkSession, data_dir: str) -> str:
    """Run the matching and flagging jobs and return the new temporary directory containing their tables."""
    output_dir = create_temp_dir(spark, "run")
    stages.run_similarity_stage(spark, table_path(data_dir), output_dir)
    stages.run_flagging_stage(spark, table_path(data_dir), output_dir, output_dir)
    return output_dir


def daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flags independently for each extraction date."""
    return flag_listings(with_run_date(listings(spark, data_dir)), by=["run_date"])


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing change feed."""
    return read_changes(spark, table_path(data_dir, "listing_changes"))


def read_deliveries(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `workbooks` or `csv_exports` archive of source files, one row per file."""
    return read_archive(spark, table_path(data_dir, table_name))
