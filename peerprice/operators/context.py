"""Demand and search visibility metrics for the focal operator's departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from peerprice.config import FlagRules
from peerprice.functions.parsing import time_key
from peerprice.keys import MARKET_KEYS
from peerprice.operators.offers import rank_order
from peerprice.operators.relational import block_join, first_per_group, all_not_null

CONTEXT_FIELDS = (
    "load_factor",
    "rank_num",
    "total_listings",
    "available_seats",
    "total_seats",
)


def focal_context(focal: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the load factor, rank and seat counts from each focal departure's best-ranked snapshot.

    `context_id` is that snapshot's listing id, and `first_seen` is the departure's minimum listing id.
    """
    keys = (*MARKET_KEYS, *by, "departure_time")
    snapshots = focal.select(*keys, "listing_id", *CONTEXT_FIELDS)
    best_ranked = first_per_group(
        snapshots, keys, rank_order("rank_num"), F.min("listing_id").alias("first_seen")
    )
    return best_ranked.withColumn(
        "time_key", time_key(col("departure_time"))
    ).withColumnRenamed("listing_id", "context_id")


def rank_cutoff(
    context: DataFrame, fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank_cutoff`, the inclusive top-rank threshold, as a `fraction` of the market's result count.

    The count varies between searches, so it is taken from the first listing in the market, in source
    order, whose context has one. The windows run over one row per departure, not per snapshot.
    """
    partition_keys = (*MARKET_KEYS, *by)
    first_seen = F.min("first_seen").over(
        Window.partitionBy(*partition_keys, "time_key")
    )
    precedence = struct(
        "first_seen", col("rank_num").isNull(), "rank_num", "context_id"
    )
    result_count = min_by(
        "total_listings", when(all_not_null("total_listings", *MARKET_KEYS), precedence)
    )
    return (
        context.repartition(*partition_keys)
        .withColumn("first_seen", first_seen)
        .withColumn(
            "rank_cutoff",
            result_count.over(Window.partitionBy(*partition_keys)) * float(fraction),
        )
    )


def mark_top_rank(
    context: DataFrame, fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank_cutoff` and `is_top_rank`, which is false if the rank or the cutoff is null."""
    is_top = coalesce(col("rank_num") <= col("rank_cutoff"), lit(False))
    return rank_cutoff(context, fraction, by).withColumn("is_top_rank", is_top)


def attach_context(
    df: DataFrame, context: DataFrame, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Left join `df` to `context` on market and departure minute, ignoring product.

    Times that differ only in seconds are separate departures with the same join key, so a row can
    match multiple context rows and appears once per match.
    """
    keyed = df.withColumn("time_key", time_key(col(time_col)))
    joined = block_join(
        keyed,
        context.drop("departure_time", "first_seen"),
        (*MARKET_KEYS, *by, "time_key"),
        "left",
    )
    return joined.drop("time_key")


def demand_context(focal: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Return every focal listing with the load factor and rank used to evaluate its price."""
    context = mark_top_rank(focal_context(focal), rules.top_rank_fraction)
    enriched = attach_context(
        focal.select("listing_id", *MARKET_KEYS, "departure_time"),
        context,
        "departure_time",
    )
    return enriched.select(
        "listing_id",
        "context_id",
        *MARKET_KEYS,
        *CONTEXT_FIELDS,
        "rank_cutoff",
        "is_top_rank",
    )
