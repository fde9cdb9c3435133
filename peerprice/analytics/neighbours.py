"""Peers beyond the standard match: further away, across midnight, or linked through other listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    when,
)

from peerprice.config import MatchRules, Settings, Tolerance
from peerprice.functions.dates import MINUTES_PER_DAY
from peerprice.functions.numeric import divide
from peerprice.keys import BLOCK_KEYS, MARKET_KEYS, PROFILE_KEYS
from peerprice.operators.components import connected_components
from peerprice.operators.matching import (
    add_pair_deltas,
    passes,
    profile_pairs,
    profiles,
    salted_band_join,
)
from peerprice.operators.offers import (
    matchable_rows,
    split_focal,
    materialize_focal_and_offers,
)
from peerprice.operators.peers import size_and_median
from peerprice.operators.relational import (
    block_join,
    first_per_group,
    all_not_null,
    union_by_name,
    top_n_rows,
)
from peerprice.workspace import materialize

WIDENING_FACTORS = (1.0, 1.5, 2.0, 3.0, 4.0)

# Successive radii for `nearest_peers`, as tolerance multiples. Only extreme outliers exceed the last.
_SEARCH_RADII = (1, 4, 16, 256)


def nearest_peers(
    listings: DataFrame, rules: MatchRules = MatchRules(), k: int = 5
) -> DataFrame:
    """Find the `k` nearest offers to each focal listing within its route, date and product.

    `distance` is the largest gap as a multiple of its tolerance, so values up to 1 are comparable. The
    search radius and grid cells grow until a listing has `k` offers or every offer in its block.
    Skewed blocks are salted at each iteration.
    """
    required_cols = (*PROFILE_KEYS, "listing_id", "price")
    focal, offers = materialize_focal_and_offers(
        listings.where(all_not_null(*MARKET_KEYS)), rules, required_cols
    )
    offers = offers.where(all_not_null(*PROFILE_KEYS))
    # Offers sharing a profile are equidistant and ties break on lowest id, so only the first k can qualify.
    offers = materialize(
        top_n_rows(offers, ["listing_id"], k, by=PROFILE_KEYS), "offers"
    )
    distance = greatest(
        lit(0.0), *[divide(col(t.delta), lit(t.max_gap)) for t in rules.tolerances]
    )

    def find_nearest_within(
        df: DataFrame, tolerances: Sequence[Tolerance]
    ) -> DataFrame:
        pairs = add_pair_deltas(profile_pairs(df, offers, tolerances), rules.tolerances)
        distances = pairs.select(
            "profile_id",
            "due",
            "comp_listing_id",
            distance.alias("distance"),
            "comp_price",
        )
        return top_n_rows(
            distances, ["distance", "comp_listing_id"], k, by=["profile_id"]
        )

    target_counts = offers.groupBy(*BLOCK_KEYS).agg(
        least(count("*"), lit(k)).alias("due")
    )
    focal_profiles = block_join(
        profiles(focal).where(all_not_null(*PROFILE_KEYS)), target_counts, BLOCK_KEYS
    )
    focal_profiles = pending = materialize(focal_profiles, "profiles")
    results = []
    for tolerances in (
        *(rules.widened(radius).tolerances for radius in _SEARCH_RADII),
        (),
    ):
        candidates = materialize(find_nearest_within(pending, tolerances), "near")
        completed_ids = candidates.where(col("position") == col("due")).select(
            "profile_id"
        )
        results.append(candidates.join(completed_ids, "profile_id", "left_semi"))
        pending = materialize(
            pending.join(completed_ids, "profile_id", "left_anti"), "pending"
        )
        if pending.isEmpty():
            break
    peers = block_join(
        focal, union_by_name(results).join(focal_profiles, "profile_id"), PROFILE_KEYS
    )
    return peers.select(
        "listing_id", "position", "comp_listing_id", "distance", "comp_price"
    )


def _pools_by_factor(
    buses: DataFrame, offers: DataFrame, rules: MatchRules, factors: Sequence[float]
) -> DataFrame:
    """Compute pool size and median per profile and `factor`, matching once at the largest factor."""
    matching_factors = [
        when(passes(rules.widened(factor).tolerances), float(factor))
        for factor in factors
    ]
    return (
        profile_pairs(buses, offers, rules.widened(max(factors)).tolerances)
        .withColumn("factor", explode(array(*matching_factors)))
        .where(all_not_null("factor"))
        .groupBy(*PROFILE_KEYS, "factor")
        .agg(*size_and_median())
    )


def widen_until_confident(
    listings: DataFrame,
    settings: Settings = Settings(),
    factors: Sequence[float] = WIDENING_FACTORS,
) -> DataFrame:
    """Return each focal listing's pool at the smallest widening factor that reaches medium confidence.

    Only listings with too few peers at the smallest factor are rematched, once, at the largest.
    """
    rules = settings.match
    max_factor = float(max(factors))
    is_confident = col("pool_size") >= settings.flag.medium_confidence_pool
    required_cols = ("listing_id", *PROFILE_KEYS, "price")
    focal, offers = materialize_focal_and_offers(
        listings.where(all_not_null(*MARKET_KEYS)), rules, required_cols
    )
    focal_profiles = profiles(focal)

    base_pools = _pools_by_factor(focal_profiles, offers, rules, [min(factors)]).where(
        is_confident
    )
    base_pools = materialize(base_pools, "confident")
    widened_pools = (
        block_join(focal_profiles, base_pools, PROFILE_KEYS, "left_anti")
        .transform(_pools_by_factor, offers, rules, factors)
        .where(is_confident | (col("factor") == max_factor))
        .transform(first_per_group, PROFILE_KEYS, col("factor"))
    )
    return (
        block_join(focal, base_pools.unionByName(widened_pools), PROFILE_KEYS, "left")
        .fillna({"factor": max_factor, "pool_size": 0})
        .withColumn("is_confident", is_confident)
        .select("listing_id", "factor", "pool_size", "is_confident", "peer_median")
    )


def overnight_matches(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find comparable pairs that standard matching misses because they depart on adjacent dates.

    Each focal departure time is expressed relative to the previous and next day, then matched on those dates.
    """
    required_cols = (*PROFILE_KEYS, "listing_id", "price")
    focal, offers = materialize_focal_and_offers(
        listings.where(all_not_null(*MARKET_KEYS)), rules, required_cols
    )
    shifted_focal = focal.withColumn("shift", explode(lit([-1, 1]))).withColumns(
        {
            "focal_date": col("departure_date"),
            "departure_date": date_add("departure_date", "shift"),
            "dep_min": col("dep_min").cast("bigint") - col("shift") * MINUTES_PER_DAY,
        }
    )
    return salted_band_join(shifted_focal, offers, rules.tolerances).select(
        "listing_id",
        "comp_listing_id",
        "route_number",
        "focal_date",
        col("departure_date").alias("comp_date"),
        col("dep_delta").cast("int"),
        col("price").alias("focal_price"),
        "comp_price",
    )


def competitive_sets(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Assign each matched focal or competitor listing to its connected component in the match graph.

    Listings sharing a profile have the same matches, so the graph uses profiles as nodes.
    """
    members = materialize(
        matchable_rows(listings, rules).select("listing_id", "is_focal", *PROFILE_KEYS),
        "members",
    )
    nodes = profiles(members, "is_focal")
    edges = profile_pairs(*split_focal(nodes), rules.tolerances)
    components = connected_components(edges, "profile_id", "comp_profile_id").toDF(
        "profile_id", "set_id"
    )
    labelled_nodes = nodes.join(components, "profile_id")
    set_sizes = labelled_nodes.groupBy("set_id").agg(
        F.sum(when(col("is_focal"), col("snapshots"))).alias("focal_members"),
        F.sum(when(~col("is_focal"), col("snapshots"))).alias("comp_members"),
    )
    sets = block_join(
        members,
        block_join(labelled_nodes, set_sizes, ["set_id"]),
        ("is_focal", *PROFILE_KEYS),
    )
    return sets.select(
        "listing_id", "is_focal", "set_id", "focal_members", "comp_members"
    )
