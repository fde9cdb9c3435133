"""Match funnel diagnostics: pair counts after each filter and delta distributions of candidate pairs.

Candidate pairs grow quadratically with the snapshot count, so they are counted without being
generated: each side is pre-aggregated to counts per distinct value, and each pair of values is
weighted by the product of its counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from peerprice.config import MatchRules, Tolerance
from peerprice.functions.parsing import minute_of_day
from peerprice.keys import BLOCK_KEYS, MARKET_KEYS, PROFILE_KEYS
from peerprice.operators.matching import (
    band_join,
    gap,
    add_pair_deltas,
    passes,
    profile_pairs,
    profiles,
    prefix_columns,
)
from peerprice.operators.offers import (
    matchable_rows,
    split_focal,
    materialize_focal_and_offers,
)
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import (
    block_join,
    single_row_df,
    all_not_null,
    salt_sides,
    union_by_name,
)
from peerprice.workspace import materialize

# Diagnostics use stricter rules than matching: a narrower rating window, applied to the unrounded delta.
STRICT_RULES = MatchRules(rating_window=0.3, rating_places=None)

STEPS = ("key_pairs", "after_time", "after_duration", "after_rating")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _total(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _merge_equivalent_profiles(
    profile_counts: DataFrame, tolerances: Sequence[Tolerance]
) -> DataFrame:
    """Sum snapshot counts by blocking key and the given tolerances' columns."""
    return profile_counts.groupBy(*BLOCK_KEYS, *[t.column for t in tolerances]).agg(
        F.sum("snapshots").alias("snapshots")
    )


def match_funnel(
    focal: DataFrame,
    competitors: DataFrame,
    tolerances: Sequence[Tolerance],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per side, pairs with matching join keys, and pairs remaining after each tolerance.

    Both inputs must be `profiles`, and `by` must be a subset of the blocking keys.
    """
    count_dfs = [
        focal.select(*by, col("snapshots").alias("focal_rows")),
        competitors.select(*by, col("snapshots").alias("offers")),
    ]
    weight = col("snapshots") * col("comp_snapshots")
    # The last two steps share a grid, so one join counts both. Only that join needs salting: a grid
    # cell holds few distinct minute values but an unbounded number of durations and ratings.
    salted_join = partial(
        profile_pairs, identity=struct(*[t.column for t in tolerances])
    )
    for steps, join_fn in (((0,), band_join), ((1,), band_join), ((2, 3), salted_join)):
        join_tolerances, checks = tolerances[: steps[0]], tolerances[: steps[-1]]
        pairs = join_fn(
            _merge_equivalent_profiles(focal, checks),
            _merge_equivalent_profiles(competitors, checks),
            join_tolerances,
        )
        counts = [
            when(passes(checks[:step]), weight).alias(STEPS[step]) for step in steps
        ]
        count_dfs.append(add_pair_deltas(pairs, checks).select(*by, *counts))
    return (
        union_by_name(count_dfs)
        .groupBy(*by)
        .agg(*[_total(name).alias(name) for name in ("focal_rows", "offers", *STEPS)])
    )


def compute_gap_histogram(
    focal: DataFrame,
    competitors: DataFrame,
    tolerances: Sequence[Tolerance],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count `pairs` with matching join keys by tolerance column (`gap`) and `delta`.

    Both inputs must be `profiles`. Each column is compared independently, so a block's cost is bounded
    by the product of the two sides' distinct value counts, regardless of row count. High-cardinality
    blocks are salted to spread them across tasks.
    """
    labelled_sides = {True: focal, False: competitors}.items()
    combined_df = union_by_name(
        side.withColumn("is_focal", lit(is_focal)) for is_focal, side in labelled_sides
    )
    long_df = combined_df.unpivot(
        [*BLOCK_KEYS, "is_focal", "snapshots"],
        [t.column for t in tolerances],
        "gap",
        "value",
    )
    keys = (*BLOCK_KEYS, "gap")
    grouped = long_df.where(all_not_null("value")).groupBy(*keys, "is_focal", "value")
    focal_counts, comp_counts = split_focal(
        materialize(grouped.agg(F.sum("snapshots").alias("rows")), "values")
    )
    delta = coalesce(
        *[
            when(col("gap") == t.column, gap(col("value"), col("comp_value"), t))
            for t in tolerances
        ]
    )
    salted = salt_sides(
        focal_counts, prefix_columns(comp_counts, "comp_", keys), keys, "value"
    )
    pairs = block_join(*salted, (*keys, "salt"))
    return pairs.groupBy(*by, "gap", delta.alias("delta")).agg(
        F.sum(col("rows") * col("comp_rows")).alias("pairs")
    )


def describe_deltas(
    focal: DataFrame, competitors: DataFrame, tolerances: Sequence[Tolerance]
) -> DataFrame:
    """Compute each delta's count, mean, sample stddev, min, max and exact quartiles before tolerances apply."""
    histogram = materialize(
        compute_gap_histogram(focal, competitors, tolerances), "gaps"
    )
    pairs, delta = col("pairs"), col("delta")
    # One row per tolerance, so it is safe to broadcast.
    means = histogram.groupBy("gap").agg(
        (F.sum(delta * pairs) / F.sum(pairs)).alias("mean")
    )
    variance = try_divide(F.sum((delta - col("mean")) ** 2 * pairs), F.sum(pairs) - 1)
    moments = (
        histogram.join(broadcast(means), "gap")
        .groupBy("gap", "mean")
        .agg(F.sum(pairs).alias("pair_count"), sqrt(variance).alias("std"))
    )
    quantiles = {"min": 0.0, **QUARTILES, "max": 1.0}
    stats = moments.join(
        exact_quantiles(histogram, ["gap"], "delta", quantiles, weight="pairs"), "gap"
    )
    gap_names = single_row_df(focal.sparkSession).select(
        explode(lit([t.column for t in tolerances])).alias("gap")
    )
    return (
        gap_names.join(stats, "gap", "left")
        .fillna({"pair_count": 0})
        .select("gap", "pair_count", "mean", "std", *quantiles)
    )


def review_gate_count(
    listings: DataFrame, min_reviews: float = MatchRules.min_reviews
) -> DataFrame:
    """Return one row counting all competitor rows and those with at least `min_reviews` reviews."""
    _, competitors = split_focal(listings)
    return competitors.agg(
        count("*").alias("comp_rows"),
        count_if(col("reviews") >= min_reviews).alias("comp_reviewed"),
    )


def count_strict_profiles(
    listings: DataFrame, rules: MatchRules = STRICT_RULES
) -> DataFrame:
    """Count rows by side, profile and review eligibility, parsing only 'HH:MM' departure times.

    `compute_strict_funnel` and `gap_distribution` both use this result, so listings are scanned once.
    """
    parsed_df = listings.withColumn(
        "dep_min", minute_of_day(col("departure_time"), strict=True)
    )
    grouped = parsed_df.groupBy(
        "is_focal",
        (col("reviews") >= rules.min_reviews).alias("is_reviewed"),
        *PROFILE_KEYS,
    )
    return materialize(grouped.agg(count("*").alias("snapshots")), "profiles")


def _split_eligible_sides(profile_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    focal, competitors = split_focal(profile_counts)
    return focal, competitors.where(col("is_reviewed"))


def compute_strict_funnel(
    profile_counts: DataFrame, rules: MatchRules = STRICT_RULES
) -> DataFrame:
    """Aggregate `count_strict_profiles` output into one row of parse failure and match funnel counts."""
    side_filters = {"focal": col("is_focal"), "comp": ~col("is_focal")}
    conditions = {
        "comp_rows": side_filters["comp"],
        **{
            f"{name}_null_{t.column}": is_side & col(t.column).isNull()
            for t in rules.tolerances
            for name, is_side in side_filters.items()
        },
        "comp_null_reviews": side_filters["comp"] & col("is_reviewed").isNull(),
    }
    quality_counts = profile_counts.agg(
        *[
            _total(when(condition, col("snapshots"))).alias(name)
            for name, condition in conditions.items()
        ]
    )
    funnel = match_funnel(
        *_split_eligible_sides(profile_counts), rules.tolerances
    ).withColumnRenamed("offers", "comp_reviewed")
    metric_names = ("focal_rows", *conditions, "comp_reviewed", *STEPS)
    return union_by_name([quality_counts, funnel]).agg(
        *[_total(name).alias(name) for name in metric_names]
    )


def gap_distribution(
    profile_counts: DataFrame, rules: MatchRules = STRICT_RULES
) -> DataFrame:
    """Run `describe_deltas` on the candidate pairs used by `compute_strict_funnel`."""
    return describe_deltas(*_split_eligible_sides(profile_counts), rules.tolerances)


def _matching_profiles(
    listings: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Build focal and competitor `profiles` using the same filters as the matching job."""
    return split_focal(
        materialize(profiles(matchable_rows(listings, rules), "is_focal"), "profiles")
    )


def route_match_funnel(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Compute the matching job's funnel for each route served by the focal operator."""
    funnel = match_funnel(
        *_matching_profiles(listings, rules), rules.tolerances, by=["route_number"]
    )
    return funnel.where(col("focal_rows") > 0)


def compute_route_gap_quartiles(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Compute per-route quartiles of the time, duration and rating deltas, without interpolation."""
    keys = ["route_number", "gap"]
    sides = _matching_profiles(listings.where(all_not_null("route_number")), rules)
    histogram = materialize(
        compute_gap_histogram(*sides, rules.tolerances, by=["route_number"]), "gaps"
    )
    counts = histogram.groupBy(*keys).agg(F.sum("pairs").alias("pair_count"))
    return counts.join(
        exact_quantiles(
            histogram, keys, "delta", QUARTILES, weight="pairs", interpolate=False
        ),
        keys,
    )


def _without_benchmark(
    focal: DataFrame, priced_offers: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return focal rows whose departure and product have no snapshot matching a priced offer."""
    pool_keys = (*BLOCK_KEYS, "departure_time")
    matches = profile_pairs(
        profiles(focal, "departure_time"), priced_offers, rules.tolerances
    )
    return block_join(
        focal, matches.select(*pool_keys).distinct(), pool_keys, "left_anti"
    )


def _count_tolerances_passed(
    focal_profiles: DataFrame, offers: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return, per profile, the maximum number of tolerances that any one offer `passed` in order.

    Profiles with no offer within the first tolerance are omitted.
    """
    tolerances = rules.tolerances
    time_matches = band_join(
        focal_profiles,
        _merge_equivalent_profiles(offers, tolerances[:1]),
        tolerances[:1],
    )
    duration_matches = add_pair_deltas(
        profile_pairs(
            focal_profiles,
            _merge_equivalent_profiles(offers, tolerances),
            tolerances[:2],
        ),
        tolerances,
    )
    pass_counts = [
        time_matches.select("profile_id", lit(1).alias("passed")),
        duration_matches.select(
            "profile_id", when(passes(tolerances), 3).otherwise(2).alias("passed")
        ),
    ]
    return (
        union_by_name(pass_counts)
        .groupBy("profile_id")
        .agg(F.max("passed").alias("passed"))
    )


def no_comparables_reasons(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each focal listing with an empty peer pool and the first check that left it with no offers.

    `candidates` is the number of offers with the same route, date and product.
    """
    required_columns = ("listing_id", *PROFILE_KEYS, "departure_time", "price")
    focal, offers = materialize_focal_and_offers(listings, rules, required_columns)
    offers = offers.where(all_not_null(*MARKET_KEYS)).withColumn("snapshots", lit(1))
    unmatched_df = _without_benchmark(focal, offers.where(all_not_null("price")), rules)
    unmatched_df = materialize(unmatched_df, "uncovered")

    unmatched_profiles = profiles(unmatched_df)
    comp_markets = (
        offers.select(*MARKET_KEYS).distinct().withColumn("has_market", lit(True))
    )
    candidate_counts = _merge_equivalent_profiles(offers, ()).withColumnRenamed(
        "snapshots", "candidates"
    )
    failure_reasons = lit(["time", "duration", "rating", "no_price"])
    reason = (
        when(~all_not_null(*MARKET_KEYS), "missing_key")
        .when(~all_not_null(*PROFILE_KEYS), "unparsed")
        .when(~all_not_null("has_market"), "no_market")
        .when(~all_not_null("candidates"), "product")
        .otherwise(failure_reasons[coalesce("passed", lit(0))])
    )
    profile_reasons = (
        unmatched_profiles.join(
            _count_tolerances_passed(unmatched_profiles, offers, rules),
            "profile_id",
            "left",
        )
        .transform(block_join, comp_markets, MARKET_KEYS, "left")
        .transform(block_join, candidate_counts, BLOCK_KEYS, "left")
        .withColumn("reason", reason)
        .fillna({"candidates": 0})
    )
    listing_reasons = block_join(unmatched_df, profile_reasons, PROFILE_KEYS)
    return listing_reasons.select("listing_id", *MARKET_KEYS, "reason", "candidates")
