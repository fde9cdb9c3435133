"""Diagnostic queries for data quality and match funnel drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerprice.diagnostics import funnel, keys, quality, repairs
from peerprice.keys import BLOCK_KEYS
from peerprice.operators.offers import split_focal
from peerprice.operators.relational import spread
from peerprice.plans import reports
from peerprice.queries.inputs import read_deliveries, listings, raw_listings, table_path
from peerprice.sources.exports import parse_export_records, is_accepted
from peerprice.sources.listings import read_fare_tiers
from peerprice.workspace import create_temp_dir


def side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count focal and competitor rows."""
    return keys.side_counts(raw_listings(spark, data_dir))


def diagnose_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each side's row count, plus the first raw values and the types of the matching columns."""
    return keys.sample_join_keys(raw_listings(spark, data_dir))


def diagnose_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each side's products, first routes and first dates, and the join keys found on both sides."""
    return keys.build_key_overlap_report(listings(spark, data_dir))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route, date and product combinations found in both focal and competitor listings."""
    return keys.key_overlap(*split_focal(listings(spark, data_dir)), BLOCK_KEYS).select(
        *BLOCK_KEYS
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each side's join key cardinality and the number of shared keys in a single pass."""
    return keys.approx_key_overlap(listings(spark, data_dir))


def key_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the route and date formats in the source CSV exports, per side."""
    exports_df = spread(read_deliveries(spark, data_dir, "csv_exports"), "file_id")
    return keys.count_key_types(parse_export_records(exports_df, keep=is_accepted()))


def diagnose_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures and the pairs remaining after each filter, under the strict diagnostic rules."""
    return reports.diagnose_match_funnel(
        spark, table_path(data_dir), create_temp_dir(spark, "diagnosis")
    )


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time, duration and rating gaps of all candidate pairs, before applying tolerances."""
    return funnel.gap_distribution(
        funnel.count_strict_profiles(listings(spark, data_dir))
    )


def route_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs remaining after each filter of the production matching job, per route."""
    return funnel.route_match_funnel(listings(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time, duration and rating gap quartiles per route, without generating the candidate pairs."""
    return funnel.compute_route_gap_quartiles(listings(spark, data_dir))


def no_comparables_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmatched focal listing has no comparables."""
    return funnel.no_comparables_reasons(listings(spark, data_dir))


def review_gate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competitor rows that meet the minimum review count for matching."""
    return funnel.review_gate_count(listings(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and unparsable values per side and field."""
    return quality.null_profile(raw_listings(spark, data_dir))


def daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and unparsable values per extraction date, side and field."""
    listings_df = raw_listings(spark, data_dir).withColumn(
        "extraction_date", col("extracted_at").cast("date")
    )
    return quality.null_profile(listings_df, by=["extraction_date"])


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the string patterns that fail to parse, per field, with counts and examples."""
    return repairs.unparsed_values(raw_listings(spark, data_dir))


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage and flags before and after repairing common malformed values."""
    return repairs.measure_repair_impact(raw_listings(spark, data_dir))


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitor departures whose snapshots have conflicting prices or products."""
    return quality.snapshot_conflicts(listings(spark, data_dir))


def operator_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operator names that differ only in case or whitespace."""
    return quality.operator_spellings(raw_listings(spark, data_dir))


def search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches with missing results."""
    return quality.search_completeness(listings(spark, data_dir))


def reconcile_fare_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listed prices with the seat-weighted mean of their fare tiers."""
    tiers_df = read_fare_tiers(spark, table_path(data_dir, "fare_tiers"))
    return quality.reconcile_fare_tiers(tiers_df, listings(spark, data_dir))
