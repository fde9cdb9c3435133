"""Audits of peer pool composition and the reliability of the resulting flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    median,
    when,
)

from peerprice.analytics.market import compute_relative_prices
from peerprice.config import MatchRules, Settings
from peerprice.functions.rules import FLAGGED, TOO_HIGH, pool_confidence
from peerprice.keys import BLOCK_KEYS, MARKET_KEYS, POOL_KEYS, PROFILE_KEYS
from peerprice.operators.flags import filter_flags, flag_against_offers
from peerprice.operators.matching import profile_pairs, profiles
from peerprice.operators.offers import materialize_focal_and_offers
from peerprice.operators.peers import pool_members
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import block_join, all_not_null
from peerprice.workspace import materialize


def _operator_count() -> Column:
    """Return an aggregate that counts distinct peer operators, treating all nulls as one operator."""
    return count_distinct(
        col("comp_operator").isNull(), coalesce("comp_operator", lit(""))
    )


def listing_pools(listings: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compare each focal listing's own pool with the reported pool, which sums peers across all snapshots."""
    focal, offers = materialize_focal_and_offers(listings, settings.match)
    own_keys = (*PROFILE_KEYS, "departure_time")
    reported_keys = (*BLOCK_KEYS, "departure_time")
    focal_profiles = profiles(focal, "departure_time")
    own_pools = (
        profile_pairs(
            focal_profiles,
            offers.where(all_not_null("price")),
            settings.match.tolerances,
        )
        .groupBy(*own_keys, "snapshots")
        .agg(
            count("*").alias("own_pool"),
            _operator_count().alias("operators"),
            median("comp_price").alias("own_median"),
        )
        .transform(materialize, "pools")
    )
    reported_pools = (
        own_pools.where(all_not_null(*MARKET_KEYS))
        .groupBy(*reported_keys)
        .agg(F.sum(col("snapshots") * col("own_pool")).alias("reported_pool"))
    )

    own_size = col("own_pool")
    reported_size = col("reported_pool")
    own_confidence = pool_confidence(own_size, settings.flag)
    has_same_confidence = own_confidence.eqNullSafe(
        pool_confidence(reported_size, settings.flag)
    )
    return (
        block_join(focal, own_pools, own_keys, "left")
        .transform(block_join, reported_pools, reported_keys, "left")
        .fillna(0, ["own_pool", "operators", "reported_pool"])
        .select(
            "listing_id",
            "own_pool",
            "operators",
            "own_median",
            own_confidence.alias("own_confidence"),
            "reported_pool",
            ((reported_size > own_size) & ~has_same_confidence).alias("is_inflated"),
        )
    )


def thin_pool_audit(listings: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Find flags whose pool has only one operator or one distinct price, regardless of confidence."""
    focal, offers = materialize_focal_and_offers(listings, settings.match)
    pools = (
        pool_members(focal, offers.where(all_not_null("price")), settings.match)
        .select(*POOL_KEYS, "comp_operator", "comp_listing_id")
        .distinct()
        .groupBy(*POOL_KEYS)
        .agg(count("*").alias("offers"), _operator_count().alias("operators"))
    )
    flagged = filter_flags(flag_against_offers(focal, offers, settings), flag=FLAGGED)
    audited = block_join(flagged, pools, POOL_KEYS).select(
        "listing_id",
        "context_id",
        "route_number",
        "direction",
        "severity",
        "confidence",
        "pool_size",
        "offers",
        "operators",
        (col("operators") == 1).alias("is_single_operator"),
        (col("peer_min") == col("peer_max")).alias("is_flat"),
    )
    return audited.where(col("is_single_operator") | col("is_flat"))


def budget_peer_audit(
    listings: DataFrame, settings: Settings = Settings(), budget_threshold: float = 0.8
) -> DataFrame:
    """Find overpriced listings with budget operators as peers, and recompute the median without those peers.

    A budget operator is one whose median `relative_price` is below `budget_threshold`.
    """
    focal, offers = materialize_focal_and_offers(listings, settings.match)
    offers = offers.where(all_not_null("price"))
    price_levels = exact_quantiles(
        compute_relative_prices(offers),
        ["operator_name"],
        "relative_price",
        {"level": 0.5},
    )
    budget_operators = price_levels.where(col("level") < budget_threshold).select(
        col("operator_name").alias("comp_operator"), "level"
    )
    pairs = profile_pairs(
        profiles(focal.where(all_not_null(*MARKET_KEYS))),
        offers,
        settings.match.tolerances,
    )
    pools = (
        block_join(pairs, budget_operators, ["comp_operator"], "left")
        .groupBy(*PROFILE_KEYS)
        .agg(
            count("*").alias("peers"),
            count("level").alias("budget_peers"),
            median("comp_price").alias("own_median"),
            median(when(col("level").isNull(), col("comp_price"))).alias(
                "clean_median"
            ),
        )
    )
    overpriced_ids = filter_flags(
        flag_against_offers(focal, offers, settings), direction=TOO_HIGH
    ).select("listing_id")
    audited = block_join(
        focal.join(overpriced_ids, "listing_id", "left_semi"),
        pools.where(col("budget_peers") > 0),
        PROFILE_KEYS,
    )
    return audited.select(
        "listing_id",
        col("price").alias("focal_price"),
        "peers",
        "budget_peers",
        "own_median",
        "clean_median",
    )


def rival_scorecard(listings: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """Summarise how often each competitor is a peer, and how often and by how much it undercuts focal prices."""
    focal, offers = (
        side.where(col("price") > 0)
        for side in materialize_focal_and_offers(listings, rules)
    )
    pairs = (
        profile_pairs(profiles(focal, "price"), offers, rules.tolerances)
        .select(
            "profile_id",
            "snapshots",
            "route_number",
            "price",
            "comp_operator",
            "comp_price",
        )
        .transform(materialize, "pairs")
    )
    pair_stats = pairs.groupBy(
        "profile_id", "snapshots", "route_number", "comp_operator"
    ).agg(
        count("*").alias("pairs"),
        count_if(col("comp_price") < col("price")).alias("undercuts"),
        F.min("comp_price").alias("lowest"),
    )
    is_cheapest = col("lowest") == F.min("lowest").over(
        Window.partitionBy("profile_id")
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(value.cast("bigint") * col("snapshots"))

    scores = (
        pair_stats.withColumn("is_cheapest", is_cheapest)
        .groupBy("comp_operator")
        .agg(
            weighted_sum(col("pairs")).alias("pair_count"),
            F.sum("snapshots").alias("focal_listings"),
            count_distinct("route_number").alias("routes"),
            (weighted_sum(col("undercuts")) / weighted_sum(col("pairs"))).alias(
                "undercut_share"
            ),
            weighted_sum(col("is_cheapest")).alias("cheapest_for"),
        )
    )
    ratios = pairs.withColumn("ratio", col("comp_price") / col("price"))
    medians = exact_quantiles(
        ratios,
        ["comp_operator"],
        "ratio",
        {"median_price_ratio": 0.5},
        weight="snapshots",
    )
    return block_join(scores, medians, ["comp_operator"]).select(
        "comp_operator",
        "pair_count",
        "focal_listings",
        "routes",
        "undercut_share",
        "median_price_ratio",
        "cheapest_for",
    )
