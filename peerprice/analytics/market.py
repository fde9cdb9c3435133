"""Market-wide price, capacity and demand metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    median,
    percentile_approx,
    try_divide,
    when,
)

from peerprice.config import FlagRules, MatchRules, Settings
from peerprice.functions.dates import days_ahead
from peerprice.functions.numeric import fraction_where
from peerprice.keys import BLOCK_KEYS, DEPARTURE_KEYS, MARKET_KEYS
from peerprice.operators.matching import band_join
from peerprice.operators.normalize import has_plausible_load, is_operator
from peerprice.operators.offers import select_best_offers, recency_order, split_focal
from peerprice.operators.peers import size_and_median
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import (
    block_join,
    first_per_group,
    all_not_null,
    salt_sides,
    where_parsed,
)
from peerprice.workspace import materialize

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_relative_prices(offers: DataFrame) -> DataFrame:
    """Return priced offers from named operators, adding `relative_price` (price / block median)."""
    priced_offers = offers.where(
        all_not_null("operator_name", *MARKET_KEYS) & (col("price") > 0)
    )
    # The aggregation buffer holds one count per distinct fare, and even large blocks have few distinct fares.
    medians = priced_offers.groupBy(*BLOCK_KEYS).agg(
        median("price").alias("block_median")
    )
    return block_join(priced_offers, medians, BLOCK_KEYS).withColumn(
        "relative_price", col("price") / col("block_median")
    )


def all_operator_benchmark(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Benchmark all priced offers, including focal ones, against comparable offers from other operators."""
    offers = select_best_offers(
        listings.where(all_not_null("operator_name", *MARKET_KEYS)), rules
    ).where(col("price") > 0)
    offers = materialize(offers, "offers")
    # Use a sort-merge join: both sides are the full table, which is far larger in memory than on disk.
    salted_sides = [
        side.hint("merge")
        for side in salt_sides(offers, offers, BLOCK_KEYS, "listing_id")
    ]
    pools = (
        band_join(*salted_sides, rules.tolerances, (*BLOCK_KEYS, "salt"))
        .where(col("operator_name") != col("comp_operator"))
        .groupBy("listing_id")
        .agg(*size_and_median())
    )
    offer_details = offers.select("listing_id", "operator_name", *BLOCK_KEYS, "price")
    benchmarked = offer_details.join(pools, "listing_id", "left").fillna(
        {"pool_size": 0}
    )
    return benchmarked.withColumn("price_ratio", try_divide("price", "peer_median"))


def route_price_bands(
    listings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compute per-route quantiles of competitors' price-to-peer ratios and the share outside the base band."""
    benchmarked = all_operator_benchmark(listings, settings.match)
    confident_offers = benchmarked.where(
        (col("pool_size") >= settings.flag.medium_confidence_pool)
        & ~is_operator(settings.focal)
    )
    ratios = materialize(
        confident_offers.select("route_number", "price_ratio"), "ratios"
    )
    lower_bound = (100 - settings.flag.base_pct) / 100
    upper_bound = (100 + settings.flag.base_pct) / 100
    route_stats = ratios.groupBy("route_number").agg(
        count("*").alias("offers"),
        fraction_where(~col("price_ratio").between(lower_bound, upper_bound)).alias(
            "outside_share"
        ),
    )
    fractions = {f"ratio_{name}": fraction for name, fraction in _QUANTILES.items()}
    ratio_quantiles = exact_quantiles(
        ratios, ["route_number"], "price_ratio", fractions
    )
    return route_stats.join(ratio_quantiles, "route_number").select(
        "route_number", "offers", *fractions, "outside_share"
    )


def market_seat_share(listings: DataFrame) -> DataFrame:
    """Compute seats offered, seats sold and focal shares per route, date and product from the latest snapshots."""
    seats = col("total_seats")
    is_focal = col("is_focal")
    sold_seats = seats - col("available_seats")
    valid_listings = where_parsed(
        listings.where(all_not_null(*MARKET_KEYS)), (seats > 0) & has_plausible_load()
    )
    snapshots = valid_listings.select(
        *DEPARTURE_KEYS,
        "listing_id",
        "extracted_at",
        "product",
        is_focal,
        seats,
        "available_seats",
    )
    return (
        first_per_group(snapshots, DEPARTURE_KEYS, recency_order(), last=True)
        .groupBy(*BLOCK_KEYS)
        .agg(
            count("*").alias("departures"),
            count_if(is_focal).alias("focal_departures"),
            F.sum(seats).alias("seats"),
            F.sum(sold_seats).alias("sold"),
            try_divide(F.sum(when(is_focal, seats).otherwise(0)), F.sum(seats)).alias(
                "seat_share"
            ),
            try_divide(
                F.sum(when(is_focal, sold_seats).otherwise(0)), F.sum(sold_seats)
            ).alias("sold_share"),
        )
    )


def booking_curve(listings: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Compute median price, mean load and high/low load shares by route, `is_focal` and days to departure."""
    keys = ["route_number", "is_focal", "days_ahead"]
    load_factor = col("load_factor")
    stats_by_price = (
        listings.withColumn("days_ahead", days_ahead())
        .where(all_not_null("route_number") & (col("days_ahead") >= 0))
        .transform(where_parsed, (col("price") > 0) & has_plausible_load())
        .groupBy(*keys, "price")
        .agg(
            count("*").alias("rows"),
            F.sum(load_factor).alias("load_sum"),
            count_if(load_factor > rules.high_load).alias("high_rows"),
            count_if(load_factor < rules.low_load).alias("low_rows"),
        )
        .transform(materialize, "prices")
    )
    numerators = {
        "mean_load": "load_sum",
        "high_load_share": "high_rows",
        "low_load_share": "low_rows",
    }
    load_stats = stats_by_price.groupBy(*keys).agg(
        F.sum("rows").alias("snapshots"),
        *[
            (F.sum(numerator) / F.sum("rows")).alias(name)
            for name, numerator in numerators.items()
        ],
    )
    medians = exact_quantiles(
        stats_by_price, keys, "price", {"median_price": 0.5}, weight="rows"
    )
    return load_stats.join(medians, keys).select(
        *keys, "snapshots", "median_price", *numerators
    )


def approx_market_prices(
    listings: DataFrame, rules: MatchRules = MatchRules(), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate competitor price quantiles per product and route, plus product subtotals.

    Subtotal rows have a null route. The quantiles come from mergeable sketches, with a relative rank
    error of at most 1 / `accuracy`.
    """
    _, competitors = split_focal(listings.where(all_not_null("route_number")))
    eligible_listings = where_parsed(
        competitors, (col("price") > 0) & (col("reviews") >= rules.min_reviews)
    )
    quantiles = percentile_approx("price", list(_QUANTILES.values()), accuracy)
    return eligible_listings.groupingSets(
        [["product", "route_number"], ["product"]], "product", "route_number"
    ).agg(
        count("*").alias("price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
