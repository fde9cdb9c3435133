"""Queries for matching, flagging, reports and briefs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from peerprice.config import FlagRules, MatchRules, Settings
from peerprice.keys import DEPARTURE_KEYS, MARKET_KEYS, PROFILE_KEYS
from peerprice.operators import briefs, context, matching, offers, peers, reports
from peerprice.operators.flags import flag_against_offers
from peerprice.plans import daily, stages
from peerprice.prose import text_function
from peerprice.queries.inputs import (
    FLAG_KEY,
    VERDICT_COLUMNS,
    flags,
    listings,
    create_run_output,
    table_path,
)
from peerprice.sources.handoff import read_csv
from peerprice.sources.stages import read_stage, write_stage
from peerprice.workspace import create_temp_dir

log = logging.getLogger(__name__)

# The brief date is always passed explicitly, never read from the system clock.
RUN_DATE = dt.date(2025, 9, 29)

# Spark config key for the text function used by `brief_prose`, as 'package.module:function'.
TEXT_FUNCTION_SETTING = "spark.peerprice.textFunction"


def _store_flags(spark: SparkSession, data_dir: str) -> str:
    """Write the `flags` table to a new temporary directory and return its path."""
    output_dir = create_temp_dir(spark, "run")
    write_stage({"flags": flags(spark, data_dir)}, output_dir)
    return output_dir


def _store_flags_and_pairs(spark: SparkSession, data_dir: str) -> str:
    """Write a brief's inputs, `comparables` and `flags`, to a new temporary directory and return its path."""
    output_dir = create_temp_dir(spark, "run")
    join_inputs = offers.materialize_focal_and_offers(
        listings(spark, data_dir), MatchRules(), carry=("bus_type",)
    )
    pairs_df = matching.comparable_pairs(*join_inputs)
    flags_df = flag_against_offers(*join_inputs, Settings())
    write_stage({"comparables": pairs_df, "flags": flags_df}, output_dir)
    return output_dir


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings with their fields parsed and invalid values set to null."""
    return listings(spark, data_dir)


def competitor_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one offer per competitor departure: its best-ranked snapshot with enough reviews."""
    _, offers_df = offers.focal_and_offers(listings(spark, data_dir))
    return offers_df.select("listing_id", *DEPARTURE_KEYS, *offers.OFFER_FIELDS[1:])


def match_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each focal listing to its comparable competitor offers."""
    return matching.match_comparables(listings(spark, data_dir))


def peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peer price benchmark for each focal departure and product."""
    rules = MatchRules()
    required_cols = ("listing_id", *PROFILE_KEYS, "departure_time", "price")
    return peers.pool_stats(
        *offers.materialize_focal_and_offers(
            listings(spark, data_dir), rules, required_cols
        ),
        rules,
    )


def focal_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per focal departure with the load, rank and seats of its best-ranked snapshot."""
    focal_df, _ = offers.split_focal(listings(spark, data_dir))
    context_df = context.mark_top_rank(
        context.focal_context(focal_df), FlagRules.top_rank_fraction
    )
    return context_df.select(
        "context_id",
        *MARKET_KEYS,
        "departure_time",
        *context.CONTEXT_FIELDS,
        "rank_cutoff",
        "is_top_rank",
    )


def demand_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each focal listing with its departure's load factor and a top-rank indicator."""
    focal_df, _ = offers.split_focal(listings(spark, data_dir))
    return context.demand_context(focal_df)


def similarity_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching job and return its stored summary."""
    return stages.run_similarity_stage(
        spark, table_path(data_dir), create_temp_dir(spark, "run")
    )


def flagging_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching and flagging jobs and return the stored flags."""
    return read_stage(spark, create_run_output(spark, data_dir), "flags")


def daily_run(
    spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline through matching, resume it to completion and return output row counts."""
    output_dir = create_temp_dir(spark, "run")
    daily.run_daily(spark, table_path(data_dir), output_dir, as_of, until="matching")
    daily.run_daily(spark, table_path(data_dir), output_dir, as_of)
    return daily.count_output_rows(spark, output_dir)


def export_flag_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flags and their counts as CSV directories, and return the flags read back from CSV."""
    output_dir = _store_flags(spark, data_dir)
    stages.export_flag_tables(spark, output_dir, output_dir)
    listing_cols = (
        "route_number",
        "departure_date",
        "focal_departure_time",
        "focal_bus_type",
    )
    return read_csv(spark, output_dir, "flags").select(
        *FLAG_KEY, *listing_cols, *VERDICT_COLUMNS, "load_factor", "is_top_rank"
    )


def flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six run metrics covering listings, coverage, flags by direction and the flag rate."""
    return reports.flag_stats(flags(spark, data_dir))


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged listings by direction and severity."""
    return reports.flag_breakdown(flags(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volumes, pairs, coverage, typical deviation and critical flags in one row."""
    return reports.headline_metrics(listings(spark, data_dir))


def modal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently listed price for each departure."""
    return reports.modal_price(listings(spark, data_dir))


def top_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top critical flags with all columns, including pool size and peer range."""
    return briefs.top_critical(flags(spark, data_dir))


def critical_flag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each of the top critical flags as one line of text."""
    lines_df = briefs.add_flag_lines(top_critical(spark, data_dir))
    return lines_df.select("position", *FLAG_KEY, "price_diff_pct", "line")


def daily_brief(
    spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Write the flags and comparables, run the brief job on them and return the stored brief."""
    output_dir = _store_flags_and_pairs(spark, data_dir)
    return stages.run_brief_stage(spark, output_dir, output_dir, as_of).drop("answer")


def route_briefs(
    spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Write and return one brief for each route that has a critical flag."""
    output_dir = _store_flags_and_pairs(spark, data_dir)
    return stages.run_route_briefs(spark, output_dir, output_dir, as_of).drop(
        "as_of", "title", "answer"
    )


def brief_advice(
    spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Return advice per critical flag: whether to reprice, and to what target, or validate its pool first."""
    output_dir = _store_flags_and_pairs(spark, data_dir)
    return stages.run_advice_stage(spark, output_dir, output_dir, as_of)


def brief_prose(
    spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Return the brief text for the top flags and its `writer`: the configured model or rule-based fallback."""
    text_fn = text_function(spark.conf.get(TEXT_FUNCTION_SETTING, None))
    if text_fn is None:
        log.warning(
            "%s names no language model, so fixed rules write", TEXT_FUNCTION_SETTING
        )
    output_dir = _store_flags_and_pairs(spark, data_dir)
    return stages.run_brief_stage(spark, output_dir, output_dir, as_of, text_fn).select(
        "as_of",
        "critical_count",
        "shown_count",
        "request",
        col("answer").alias("prose"),
        lit(briefs.writer_name(text_fn)).alias("writer"),
    )
