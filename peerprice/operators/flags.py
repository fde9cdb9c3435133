"""Flag focal prices that fall outside a threshold band around their benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from peerprice.config import FlagRules, Settings
from peerprice.functions import rules as R
from peerprice.functions.numeric import round_scaled
from peerprice.operators.context import attach_context, focal_context, mark_top_rank
from peerprice.operators.offers import focal_and_offers, materialize_separately
from peerprice.operators.peers import pool_stats, summarize
from peerprice.operators.relational import all_of, select_output
from peerprice.schemas import FLAGS
from peerprice.workspace import materialize


def apply_flag_rules(df: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Add thresholds, flag, direction, severity and confidence to summary rows joined with context."""
    diff_pct = col("price_diff_pct")
    direction = col("direction")
    upper = col("upper_pct")
    lower = col("lower_pct")
    has_peers = ~R.has_no_comparables(col("peer_median"), col("pool_size"))
    upper_expr, lower_expr = R.dynamic_thresholds(
        col("load_factor"), col("is_top_rank"), rules
    )
    breached_threshold = when(direction == R.TOO_HIGH, upper).when(
        direction == R.TOO_LOW, lower
    )
    unflagged_status = when(has_peers, R.OK).otherwise(R.NO_COMPARABLES)
    thresholds = {
        "upper_pct": when(has_peers, upper_expr),
        "lower_pct": when(has_peers, lower_expr),
    }
    flag_cols = {
        "flag": when(direction.isNotNull(), R.FLAGGED).otherwise(unflagged_status),
        "severity": R.flag_severity(diff_pct, breached_threshold, rules),
        "confidence": when(has_peers, R.pool_confidence(col("pool_size"), rules)),
    }
    return (
        df.withColumns(thresholds)
        .withColumn(
            "direction",
            R.flag_direction(diff_pct, col("price_diff"), upper, lower, rules),
        )
        .withColumns(flag_cols)
    )


def flag_prices(
    summary: DataFrame,
    focal: DataFrame,
    rules: FlagRules = FlagRules(),
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the flags table by evaluating each summary row with its departure's load factor and rank.

    `carry` lists additional context columns to keep, such as `available_seats`.
    """
    context = mark_top_rank(focal_context(focal, by), rules.top_rank_fraction, by)
    flags = apply_flag_rules(
        attach_context(summary, context, "focal_departure_time", by), rules
    )
    output = flags.withColumn("load_factor_3dp", round_scaled(col("load_factor"), 3))
    return select_output(output, (*FLAGS.names, *by, *carry))


def flag_against_offers(
    focal: DataFrame,
    offers: DataFrame,
    settings: Settings,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute flags for `focal` rows against the given offers. Both inputs are read multiple times."""
    summary = summarize(focal, pool_stats(focal, offers, settings.match, by), by)
    return flag_prices(summary, focal, settings.flag, by, carry)


def flag_listings(
    listings: DataFrame,
    settings: Settings = Settings(),
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute flags within each `by` group, reading the normalised listings once per side."""
    focal, offers = materialize_separately(
        *focal_and_offers(listings, settings.match, by)
    )
    return flag_against_offers(focal, offers, settings, by, carry)


def filter_flags(
    flags: DataFrame,
    flag: str | None = None,
    severity: str | None = None,
    direction: str | None = None,
) -> DataFrame:
    """Return the rows matching every filter that is not None."""
    filters = {"flag": flag, "severity": severity, "direction": direction}
    return flags.where(
        all_of(
            col(name) == value for name, value in filters.items() if value is not None
        )
    )
