"""Jobs that write diagnostic reports and model evaluations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from peerprice.config import Settings
from peerprice.diagnostics import funnel, keys
from peerprice.keys import MARKET_KEYS
from peerprice.models.holdout import Evaluation
from peerprice.operators.normalize import normalize_listings
from peerprice.plans.ingest import open_workbooks
from peerprice.session import run_concurrently
from peerprice.sources.listings import read_listings
from peerprice.sources.tables import write_table
from peerprice.sources.workbooks import extract_cell_kinds, extract_workbook_listings
from peerprice.workspace import materialize

log = logging.getLogger(__name__)


def diagnose_join_keys(
    spark: SparkSession, listings_path: str, output: str, focal: str = Settings.focal
) -> DataFrame:
    """Write `join_keys`: each side's row count and the first values of the columns used for matching."""
    samples = keys.sample_join_keys(read_listings(spark, listings_path), focal)
    return write_table(samples, f"{output}/join_keys")


def diagnose_key_overlap(
    spark: SparkSession, listings_path: str, output: str, focal: str = Settings.focal
) -> DataFrame:
    """Write `key_overlap`: each side's products, routes and dates, and the keys shared by both sides."""
    listings = normalize_listings(read_listings(spark, listings_path), focal)
    return write_table(keys.build_key_overlap_report(listings), f"{output}/key_overlap")


def diagnose_workbooks(
    spark: SparkSession, inbox: str, output: str, focal: str = Settings.focal
) -> DataFrame:
    """Write `workbook_diagnosis`: the source format of the workbooks' join keys and whether they overlap."""
    decoded = open_workbooks(spark, inbox, output)
    listings = materialize(extract_workbook_listings(decoded), "listings")
    report = keys.build_delivery_report(
        listings, extract_cell_kinds(decoded, MARKET_KEYS), focal
    )
    return write_table(report, f"{output}/workbook_diagnosis")


def diagnose_match_funnel(
    spark: SparkSession, listings_path: str, output: str, focal: str = Settings.focal
) -> DataFrame:
    """Write the strict `match_funnel` and its underlying `gap_distribution`, and return the funnel."""
    profile_counts = funnel.count_strict_profiles(
        normalize_listings(read_listings(spark, listings_path), focal)
    )
    match_funnel, _ = run_concurrently(
        spark,
        lambda: write_table(
            funnel.compute_strict_funnel(profile_counts), f"{output}/match_funnel"
        ),
        lambda: write_table(
            funnel.gap_distribution(profile_counts), f"{output}/gap_distribution"
        ),
    )
    return match_funnel


def store_evaluation(evaluation: Evaluation, output: str) -> DataFrame:
    """Write a model's `predictions` and holdout `metrics`, log the metrics, and return the predictions."""
    predictions = write_table(evaluation.predictions, f"{output}/predictions")
    metrics = write_table(evaluation.measure(predictions), f"{output}/metrics")
    log.info("held-out metrics: %s", metrics.first().asDict())
    return predictions
