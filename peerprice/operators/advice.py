"""Recommend an action for each critical flag: adjust the price or validate the peer pool first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, when

from peerprice.config import FlagRules
from peerprice.functions.rules import CRITICAL, TOO_HIGH
from peerprice.keys import POOL_KEYS
from peerprice.operators.flags import filter_flags
from peerprice.operators.relational import block_join, all_not_null


def target_price(rules: FlagRules) -> Column:
    """Return the nearest price that would not be flagged, i.e. the breached bound of the price band."""
    median = col("peer_median")
    upper_margin, lower_margin = (
        greatest(median * col(pct_col) / 100, lit(rules.min_gap))
        for pct_col in ("upper_pct", "lower_pct")
    )
    return when(col("direction") == TOO_HIGH, median + upper_margin).otherwise(
        median - lower_margin
    )


def add_advice(
    flags: DataFrame, comparables: DataFrame, rules: FlagRules = FlagRules()
) -> DataFrame:
    """Return critical flags with their pool's `operators` count, `warning`, `advice` and `target_price`.

    High confidence never suppresses a warning, since repeated snapshots of one competitor inflate
    the pool size. A pool missing from `comparables` has null `operators` and is checked on prices only.
    """
    critical = filter_flags(flags, severity=CRITICAL)
    pairs = block_join(
        comparables.where(all_not_null("comp_price")), critical, POOL_KEYS, "left_semi"
    )
    pool_operators = pairs.select(*POOL_KEYS, "comp_operator").distinct()
    operator_counts = pool_operators.groupBy(*POOL_KEYS).agg(
        count("*").alias("operators")
    )
    warning = when(col("operators") == 1, "single operator").when(
        col("peer_min") == col("peer_max"), "flat pool"
    )
    price_action = when(col("direction") == TOO_HIGH, "reduce").otherwise("increase")
    return block_join(critical, operator_counts, POOL_KEYS, "left").withColumns(
        {
            "warning": warning,
            "advice": when(warning.isNotNull(), "validate pool").otherwise(
                price_action
            ),
            "target_price": target_price(rules),
        }
    )
