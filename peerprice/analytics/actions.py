"""Reports on the flags table that help analysts prioritise reviews and pricing actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    xxhash64,
)

from peerprice.config import FlagRules
from peerprice.functions.numeric import finite_or_null
from peerprice.functions.rules import (
    CRITICAL,
    FLAGGED,
    HIGH,
    LOW,
    MEDIUM,
    TOO_HIGH,
    TOO_LOW,
)
from peerprice.keys import MARKET_KEYS
from peerprice.operators.advice import target_price
from peerprice.operators.flags import filter_flags
from peerprice.operators.normalize import has_plausible_load
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import (
    block_join,
    first_per_group,
    all_not_null,
    top_n_rows,
    where_parsed,
)
from peerprice.operators.reports import flag_counts
from peerprice.operators.sequences import add_running_totals
from peerprice.workspace import materialize

# Recommended action for each severity level.
ACTION_BY_SEVERITY = {
    CRITICAL: "Immediate review",
    HIGH: "Pricing action recommended",
    MEDIUM: "Review and consider",
    LOW: "Monitor",
}

_POSITION_COUNTS = ("flag_rows", "with_comparables", "too_high", "too_low")


def price_actions(flags: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Return each flag's action, nearest price within the band, and revenue at stake on unsold seats.

    `flags` must include the `available_seats` column.
    """
    target = target_price(rules)
    available_seats = col("available_seats")
    price_change = target - col("focal_price")
    action_map = map_from_arrays(
        lit(list(ACTION_BY_SEVERITY)), lit(list(ACTION_BY_SEVERITY.values()))
    )
    return filter_flags(flags, flag=FLAGGED).select(
        "listing_id",
        "context_id",
        "direction",
        "severity",
        action_map[col("severity")].alias("action"),
        "focal_price",
        target.alias("target_price"),
        price_change.alias("price_change"),
        when(available_seats >= 0, F.abs(price_change) * available_seats).alias(
            "at_stake"
        ),
    )


def route_hotspots(flags: DataFrame) -> DataFrame:
    """Rank all routes by critical flag count, with each route's share and the cumulative share."""
    counts = (
        flags.where(all_not_null("route_number"))
        .groupBy("route_number")
        .agg(*flag_counts(*_POSITION_COUNTS, "critical"))
    )
    route_counts = materialize(counts, "routes")
    total_critical = lit(route_counts.agg(F.sum("critical")).first()[0] or 0)
    ranked = add_running_totals(
        route_counts,
        [desc("critical"), "route_number"],
        {"position": lit(1), "so_far": col("critical")},
    )
    return ranked.select(
        "route_number",
        "position",
        *_POSITION_COUNTS,
        "critical",
        try_divide("critical", total_critical).alias("critical_share"),
        try_divide("so_far", total_critical).alias("cumulative_share"),
    )


def demand_mismatches(flags: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Find departures whose load factor confirms their flag, returning the largest price gap for each."""
    direction = col("direction")
    load_factor = col("load_factor")
    is_overpriced_low_load = (
        (direction == TOO_HIGH) & col("is_top_rank") & (load_factor < rules.low_load)
    )
    is_underpriced_high_load = (direction == TOO_LOW) & (load_factor > rules.high_load)
    kind = when(is_overpriced_low_load, "visible_and_empty").when(
        is_underpriced_high_load, "full_and_cheap"
    )
    mismatches = where_parsed(
        flags.withColumn("kind", kind), all_not_null("kind") & has_plausible_load()
    )
    keys = (*MARKET_KEYS, "focal_departure_time", "kind")
    output_cols = (
        "listing_id",
        "focal_price",
        "peer_median",
        "price_diff_pct",
        "load_factor",
    )
    largest_gap_first = struct(-F.abs("price_diff_pct"), "listing_id", "context_id")
    largest_gaps = first_per_group(
        mismatches.select(*keys, *output_cols, "context_id"),
        keys,
        largest_gap_first,
        *flag_counts("flag_rows"),
    )
    return largest_gaps.select(*keys, "flag_rows", *output_cols)


def price_position_rollup(flags: DataFrame) -> DataFrame:
    """Roll up flag counts and the median price gap by product, route and date. `depth` 0 is the grand total."""
    levels = ("focal_product", *MARKET_KEYS)
    base_counts = flags.groupBy(
        *levels, finite_or_null(col("price_diff_pct")).alias("pct")
    ).agg(*flag_counts(*_POSITION_COUNTS))
    exploded = (
        materialize(base_counts, "positions")
        .withColumn("depth", explode(lit(list(range(len(levels) + 1)))))
        .withColumns(
            {
                name: when(col("depth") > index, col(name))
                for index, name in enumerate(levels)
            }
        )
    )
    keys = ("depth", *levels)
    counts = exploded.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _POSITION_COUNTS]
    )
    medians = exact_quantiles(
        exploded, keys, "pct", {"median_diff_pct": 0.5}, weight="flag_rows"
    )
    return block_join(counts, medians, keys, "left")


def sample_flags_for_review(
    flags: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by direction and severity, with sampling weights.

    Rows are ordered by a seeded hash of their ids, so the result does not depend on input order.
    """
    strata = ["direction", "severity"]
    output_cols = ("listing_id", "context_id", "price_diff_pct")
    flagged = materialize(
        filter_flags(flags, flag=FLAGGED).select(*strata, *output_cols), "flagged"
    )
    hash_order = [
        xxhash64(lit(seed), "listing_id", "context_id"),
        "listing_id",
        "context_id",
    ]
    # Safe to broadcast: two directions and four severities give at most eight rows.
    stratum_sizes = flagged.groupBy(*strata).agg(count("*").alias("stratum_size"))
    sampled = top_n_rows(flagged, hash_order, per_stratum, by=strata).join(
        broadcast(stratum_sizes), strata
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled.select(
        *strata,
        col("position").alias("draw_no"),
        "stratum_size",
        weight.alias("weight"),
        *output_cols,
    )
