"""Queries for peer pool audits, parameter sweeps, pricing actions and market analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerprice.analytics import actions, market, neighbours, pools, sweeps, timelines
from peerprice.operators.flags import flag_listings
from peerprice.queries.inputs import daily_flags, flags, listings


def listing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each focal listing's peer pool and whether repeated snapshots inflate its confidence."""
    return pools.listing_pools(listings(spark, data_dir))


def thin_pool_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flags based on a single competitor or a single price."""
    return pools.thin_pool_audit(listings(spark, data_dir))


def budget_peer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpricing flags with budget operators as peers, and recompute the benchmark without them."""
    return pools.budget_peer_audit(listings(spark, data_dir))


def rival_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each competitor is a peer, and how often and by how much it undercuts."""
    return pools.rival_scorecard(listings(spark, data_dir))


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five offers most similar to each focal listing, including those outside the tolerances."""
    return neighbours.nearest_peers(listings(spark, data_dir))


def widen_until_confident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each focal listing's peer pool at the narrowest tolerances that reach medium confidence."""
    return neighbours.widen_until_confident(listings(spark, data_dir))


def overnight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comparable departures across the midnight boundary."""
    return neighbours.overnight_matches(listings(spark, data_dir))


def competitive_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into connected components linked by shared peers."""
    return neighbours.competitive_sets(listings(spark, data_dir))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair counts and coverage across a grid of matching tolerances."""
    return sweeps.tolerance_sweep(listings(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flags across a grid of relative and absolute thresholds."""
    return sweeps.threshold_sweep(flags(spark, data_dir))


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of each component of the flag rules."""
    return sweeps.rule_ablation(flags(spark, data_dir))


def price_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended action, target price and revenue at stake for each flag."""
    return actions.price_actions(
        flag_listings(listings(spark, data_dir), carry=["available_seats"])
    )


def route_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by their critical flags."""
    return actions.route_hotspots(flags(spark, data_dir))


def demand_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departures that are top-ranked and overpriced with a low load, or nearly full and underpriced."""
    return actions.demand_mismatches(flags(spark, data_dir))


def price_position_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the price position overall and by product, route and date."""
    return actions.price_position_rollup(flags(spark, data_dir))


def flag_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of flags, stratified by direction and severity."""
    return actions.sample_flags_for_review(flags(spark, data_dir))


def all_operator_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each operator's offers against those of all other operators."""
    return market.all_operator_benchmark(listings(spark, data_dir))


def route_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dispersion of competitor prices around their own peer benchmarks, per route."""
    return market.route_price_bands(listings(spark, data_dir))


def market_seat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the focal operator's share of seats offered and sold per route, date and product."""
    return market.market_seat_share(listings(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load factor and price by time to departure."""
    return market.booking_curve(listings(spark, data_dir))


def approx_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, middle and high competitor price quantiles per product and route."""
    return market.approx_market_prices(listings(spark, data_dir))


def persistent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departures flagged in the same direction in consecutive daily runs."""
    return timelines.persistent_flags(daily_flags(spark, data_dir))


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load factor and price change of departures after each flag result."""
    return timelines.compute_flag_outcomes(daily_flags(spark, data_dir))


def mispriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seats sold on focal departures while flagged, and the revenue lost or gained."""
    focal_df = listings(spark, data_dir).where("is_focal")
    return timelines.mispriced_sales(focal_df, daily_flags(spark, data_dir))


def asof_peer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each focal snapshot with competitor prices as of its timestamp."""
    return timelines.asof_peer_prices(listings(spark, data_dir))
