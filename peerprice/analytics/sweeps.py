"""Parameter sweeps and rule ablations. Each needs only one matching pass, regardless of variant count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from peerprice.config import FlagRules, MatchRules
from peerprice.functions.numeric import INFINITY
from peerprice.functions.rules import FLAGGED
from peerprice.operators.flags import apply_flag_rules
from peerprice.operators.matching import profile_pairs, profiles
from peerprice.operators.offers import materialize_focal_and_offers
from peerprice.operators.peers import add_price_deviation
from peerprice.operators.relational import all_of, single_row_df
from peerprice.operators.reports import flag_counts

Grid = Mapping[str, Sequence]


def _cross_join_grid(df: DataFrame, grid: Grid) -> DataFrame:
    """Replicate each row once per parameter combination in the grid."""
    for name, values in grid.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def _fill_missing_combinations(counts: DataFrame, grid: Grid) -> DataFrame:
    """Return counts for every grid combination, filling missing ones with zero."""
    combinations = _cross_join_grid(single_row_df(counts.sparkSession), grid)
    return combinations.join(counts, list(grid), "left").fillna(0)


def tolerance_sweep(
    listings: DataFrame,
    rules: MatchRules = MatchRules(),
    dep_windows: Sequence[int] = (60, 90, 120),
    duration_tolerances: Sequence[int] = (30, 45, 60),
    rating_windows: Sequence[float] = (0.3, 0.5),
    well_covered_threshold: int = FlagRules.high_confidence_pool,
) -> DataFrame:
    """Count matched pairs and covered listings for each combination of tolerances.

    A listing is covered if it has any priced peers, and well covered with at least `well_covered_threshold`.
    """
    grid = {
        "dep_window": dep_windows,
        "duration_tolerance": duration_tolerances,
        "rating_window": rating_windows,
    }
    widest_rules = replace(
        rules, **{name: max(values) for name, values in grid.items()}
    )
    focal, offers = materialize_focal_and_offers(listings, rules)
    pairs = _cross_join_grid(
        profile_pairs(profiles(focal), offers, widest_rules.tolerances), grid
    )
    matched_pairs = pairs.where(
        all_of(
            col(t.delta) <= col(limit_col)
            for t, limit_col in zip(widest_rules.tolerances, grid)
        )
    )
    pools = matched_pairs.groupBy(*grid, "profile_id", "snapshots").agg(
        count("*").alias("pairs"), count("comp_price").alias("priced")
    )
    counts = pools.groupBy(*grid).agg(
        F.sum(col("pairs") * col("snapshots")).alias("pair_count"),
        F.sum(when(col("priced") > 0, col("snapshots"))).alias("covered_listings"),
        F.sum(when(col("priced") >= well_covered_threshold, col("snapshots"))).alias(
            "well_covered_listings"
        ),
    )
    return _fill_missing_combinations(counts, grid)


def threshold_sweep(
    flags: DataFrame,
    rules: FlagRules = FlagRules(),
    base_pcts: Sequence[int] = (10, 15, 20, 25),
    min_gaps: Sequence[int] = (0, 50, 75, 150),
) -> DataFrame:
    """Count the flags raised by each combination of relative and absolute thresholds."""
    grid = {"base_pct": base_pcts, "min_gap": min_gaps}
    evaluated = apply_flag_rules(
        _cross_join_grid(flags, grid),
        replace(rules, **{name: col(name) for name in grid}),
    )
    return _fill_missing_combinations(
        evaluated.groupBy(*grid).agg(*flag_counts("too_high", "too_low", "critical")),
        grid,
    )


# Rule overrides for each variant of `rule_ablation`.
ABLATIONS = {
    "standard": {},
    "no_load": {"load_allowance": 0.0},
    "no_rank": {"rank_allowance": 0.0},
    "flat": {"load_allowance": 0.0, "rank_allowance": 0.0},
    "percent_only": {"min_gap": -INFINITY},
    "mean_benchmark": {},
}


def rule_ablation(flags: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Count the flags added and removed by disabling each rule component or benchmarking against the mean."""
    grid = {"variant": list(ABLATIONS)}
    variant = col("variant")
    rule_exprs = {}
    for name, overrides in ABLATIONS.items():
        for field, value in overrides.items():
            rule_exprs[field] = when(variant == name, value).otherwise(
                rule_exprs.get(field, getattr(rules, field))
            )
    benchmark = when(variant == "mean_benchmark", col("peer_mean")).otherwise(
        col("peer_median")
    )
    was_flagged = col("was_flagged")
    is_flagged = col("flag") == FLAGGED
    variants = _cross_join_grid(flags, grid).withColumns(
        {"was_flagged": is_flagged, "peer_median": benchmark}
    )
    counts = (
        apply_flag_rules(add_price_deviation(variants), replace(rules, **rule_exprs))
        .groupBy("variant")
        .agg(
            *flag_counts("too_high", "too_low"),
            count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
            count_if(was_flagged & ~is_flagged).alias("no_longer_flagged"),
        )
    )
    return _fill_missing_combinations(counts, grid)
