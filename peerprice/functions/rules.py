"""Rules for flagging price gaps and assigning their severity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from peerprice.config import FlagRules

# The values of the flag, direction, severity and confidence columns.
FLAGGED = "FLAGGED"
OK = "OK"
NO_COMPARABLES = "NO COMPARABLES"
TOO_HIGH, TOO_LOW = "TOO HIGH", "TOO LOW"
CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"


def has_no_comparables(peer_median: Column, pool_size: Column) -> Column:
    """Return whether a listing has no benchmark and therefore cannot be evaluated."""
    return peer_median.isNull() | (pool_size == 0)


def pool_confidence(pool_size: Column, rules: FlagRules = FlagRules()) -> Column:
    """Map peer pool size to a confidence level, or null if empty. Confidence never suppresses a flag."""
    return (
        when(pool_size >= rules.high_confidence_pool, HIGH)
        .when(pool_size >= rules.medium_confidence_pool, MEDIUM)
        .when(pool_size > 0, LOW)
    )


def dynamic_thresholds(
    load_factor: Column, is_top_rank: Column, rules: FlagRules = FlagRules()
) -> tuple[Column, Column]:
    """Return the allowed price gaps above and below the benchmark, both as positive percentages.

    A high load factor or top search rank allows a higher price. A low load factor allows a lower one.
    """

    def get_allowance(condition: Column, pct_points: float) -> Column:
        return when(condition, pct_points).otherwise(0.0)

    upper = (
        get_allowance(load_factor > rules.high_load, rules.load_allowance)
        + rules.base_pct
    )
    lower = (
        get_allowance(load_factor < rules.low_load, rules.load_allowance)
        + rules.base_pct
    )
    return upper + get_allowance(is_top_rank, rules.rank_allowance), lower


def flag_direction(
    gap_pct: Column,
    gap: Column,
    upper: Column,
    lower: Column,
    rules: FlagRules = FlagRules(),
) -> Column:
    """Return the direction of a gap that exceeds both the percentage and absolute thresholds, else null."""
    is_high = (gap_pct > upper) & (gap > rules.min_gap)
    is_low = (-gap_pct > lower) & (-gap > rules.min_gap)
    return when(is_high, TOO_HIGH).when(is_low, TOO_LOW)


def flag_severity(
    gap_pct: Column, threshold: Column, rules: FlagRules = FlagRules()
) -> Column:
    """Assign a severity by how far the gap exceeds the breached threshold, or null if there is none."""
    excess = F.abs(gap_pct) - threshold
    return (
        when(excess > rules.critical_excess, CRITICAL)
        .when(excess > rules.high_excess, HIGH)
        .when(excess > rules.medium_excess, MEDIUM)
        .when(excess.isNotNull(), LOW)
    )


def exceeds_base_thresholds(
    gap: Column, base_price: Column, rules: FlagRules = FlagRules()
) -> Column:
    """Return whether a gap exceeds the absolute and relative base thresholds for a positive `base_price`."""
    return (
        (base_price > 0)
        & (gap > rules.min_gap)
        & (gap > base_price * (rules.base_pct / 100))
    )
