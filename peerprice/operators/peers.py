"""Compute peer price benchmarks and each focal listing's deviation from its benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, median, percentile, when

from peerprice.config import MatchRules
from peerprice.functions.numeric import divide, exact_mean, round_scaled
from peerprice.keys import BLOCK_KEYS, MARKET_KEYS, POOL_KEYS
from peerprice.operators.matching import profile_pairs, profiles, prefix_columns
from peerprice.operators.relational import block_join, all_not_null
from peerprice.schemas import SUMMARY


def peer_stats(
    comparables: DataFrame, keys: Sequence[str] = POOL_KEYS, weight: str | None = None
) -> DataFrame:
    """Compute the count, exact median, mean, minimum and maximum of peer prices per pool.

    Every pair with a price is counted, weighted by `weight` if given, so three snapshots of a bus
    with two peers give a pool size of six. Pass `keys=["listing_id"]` to keep snapshots from
    inflating the pools. Pairs with a null key are excluded.

    The median's aggregation state is a count per distinct price, so repeated snapshots do not grow it.
    """
    price = col("comp_price")
    frequency = col(weight) if weight else lit(1)
    return (
        comparables.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.sum(when(price.isNotNull(), frequency).otherwise(0)).alias("pool_size"),
            percentile(price, 0.5, frequency).alias("peer_median"),
            exact_mean(price, frequency).alias("peer_mean"),
            F.min(price).alias("peer_min"),
            F.max(price).alias("peer_max"),
        )
    )


def size_and_median() -> tuple[Column, Column]:
    """Return the `pool_size` and `peer_median` aggregate expressions for a single listing's pairs."""
    return count("comp_price").alias("pool_size"), median("comp_price").alias(
        "peer_median"
    )


def pool_members(
    focal: DataFrame, offers: DataFrame, rules: MatchRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return comparable pairs keyed by `POOL_KEYS`, each representing `snapshots` identical pairs."""
    focal_profiles = profiles(
        focal.where(all_not_null(*MARKET_KEYS)), "departure_time", *by
    )
    pairs = profile_pairs(
        focal_profiles,
        offers.where(all_not_null(*MARKET_KEYS)),
        rules.tolerances,
        (*BLOCK_KEYS, *by),
    )
    return pairs.withColumnsRenamed(
        {"departure_time": "focal_departure_time", "product": "focal_product"}
    )


def pool_stats(
    focal: DataFrame, offers: DataFrame, rules: MatchRules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `peer_stats` over all comparables without generating a pair for every snapshot."""
    return peer_stats(
        pool_members(focal, offers, rules, by), (*POOL_KEYS, *by), weight="snapshots"
    )


def attach_peer_stats(
    focal: DataFrame, stats: DataFrame, keys: Sequence[str] = POOL_KEYS
) -> DataFrame:
    """Prefix non-key columns with `focal_` and left join the pool stats, defaulting `pool_size` to 0."""
    prefixed = prefix_columns(focal, "focal_", keep=("listing_id", *MARKET_KEYS, *keys))
    return block_join(prefixed, stats, keys, "left").withColumn(
        "pool_size", coalesce("pool_size", lit(0))
    )


def add_price_deviation(df: DataFrame) -> DataFrame:
    """Round the peer median and mean to cents, and add the deviation from the median in currency and percent.

    Each value is derived from the previous rounded value, so it can be reproduced from the output.
    """
    diff = round_scaled(col("focal_price") - col("peer_median"), 2)
    diff_pct = round_scaled(divide(col("price_diff"), col("peer_median")) * 100, 1)
    rounded = df.withColumns(
        {name: round_scaled(col(name), 2) for name in ("peer_median", "peer_mean")}
    )
    return rounded.withColumn("price_diff", diff).withColumn("price_diff_pct", diff_pct)


def summarize(focal: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the summary table: every focal row with its peer benchmark and price deviation."""
    return add_price_deviation(
        attach_peer_stats(focal, stats, (*POOL_KEYS, *by))
    ).select(*SUMMARY.names, *by)
