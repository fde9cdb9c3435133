"""Summary metrics for a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
)

from peerprice.config import Settings
from peerprice.functions.numeric import finite_or_null, round_scaled
from peerprice.functions.rules import (
    CRITICAL,
    FLAGGED,
    NO_COMPARABLES,
    TOO_HIGH,
    TOO_LOW,
)
from peerprice.keys import DEPARTURE_KEYS
from peerprice.operators.flags import filter_flags, flag_against_offers
from peerprice.operators.matching import profile_pairs, profiles
from peerprice.operators.offers import materialize_focal_and_offers
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import (
    first_per_group,
    all_not_null,
    union_by_name,
    where_parsed,
)
from peerprice.workspace import materialize

# Row labels for the stats table, in output order.
STAT_LABELS = {
    "flag_rows": "Total focal listings",
    "with_comparables": "Listings with comparables",
    "flagged": "Listings flagged",
    "too_high": "Flagged TOO HIGH",
    "too_low": "Flagged TOO LOW",
    "flag_rate": "Flag rate (%)",
}


def flag_counts(*names: str) -> list[Column]:
    """Return the named conditional count expressions for aggregating a flags table."""
    conditions = {
        "flag_rows": lit(True),
        "with_comparables": col("flag") != NO_COMPARABLES,
        "flagged": col("flag") == FLAGGED,
        "too_high": col("direction") == TOO_HIGH,
        "too_low": col("direction") == TOO_LOW,
        "critical": col("severity") == CRITICAL,
    }
    return [count_if(conditions[name]).alias(name) for name in names]


def flag_stats(flags: DataFrame) -> DataFrame:
    """Compute a run's six summary metrics. The flag rate is relative to listings with comparables."""
    counts = flags.agg(
        *flag_counts("flag_rows", "with_comparables", "flagged", "too_high", "too_low")
    )
    metrics = counts.withColumn(
        "flag_rate", round_scaled(try_divide("flagged", "with_comparables") * 100, 1)
    )
    labelled = metrics.select(
        *[col(name).cast("double").alias(label) for name, label in STAT_LABELS.items()]
    )
    return labelled.unpivot([], None, "metric", "value")


def flag_breakdown(flags: DataFrame) -> DataFrame:
    """Count flagged rows by direction and severity."""
    return (
        filter_flags(flags, flag=FLAGGED)
        .groupBy("direction", "severity")
        .count()
        .orderBy("direction", "severity")
    )


def headline_metrics(listings: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return one row with row and pair counts, coverage, flag rate, median deviation and critical count."""
    focal, offers = materialize_focal_and_offers(listings, settings.match)
    counts_by_deviation = materialize(
        flag_against_offers(focal, offers, settings)
        .groupBy(finite_or_null(col("price_diff_pct")).alias("pct"))
        .agg(*flag_counts("flag_rows", "with_comparables", "flagged", "critical")),
        "deviations",
    )
    partial_metrics = [
        listings.agg(
            count_if("is_focal").alias("focal_rows"), count("*").alias("rows")
        ),
        profile_pairs(profiles(focal), offers, settings.match.tolerances).agg(
            F.sum("snapshots").alias("pairs")
        ),
        exact_quantiles(
            counts_by_deviation, [], "pct", {"median": 0.5}, weight="flag_rows"
        ),
        counts_by_deviation,
    ]
    return union_by_name(partial_metrics).agg(
        F.sum("focal_rows").alias("focal_rows"),
        (F.sum("rows") - F.sum("focal_rows")).alias("competitor_rows"),
        coalesce(F.sum("pairs"), lit(0)).alias("pair_count"),
        try_divide(F.sum("with_comparables") * 100.0, F.sum("flag_rows")).alias(
            "coverage_pct"
        ),
        try_divide(F.sum("flagged") * 100.0, F.sum("with_comparables")).alias(
            "flagged_pct"
        ),
        F.max("median").alias("median_diff_pct"),
        coalesce(F.sum("critical"), lit(0)).alias("critical_count"),
    )


def modal_price(
    listings: DataFrame, keys: Sequence[str] = (*DEPARTURE_KEYS, "product")
) -> DataFrame:
    """Return the most frequent price per key (lowest on a tie), with snapshot and distinct price counts."""
    priced = where_parsed(listings, all_not_null("price"))
    price_counts = priced.groupBy(*keys, col("price").alias("modal_price")).agg(
        count("*").alias("modal_count")
    )
    return first_per_group(
        price_counts,
        keys,
        struct(-col("modal_count"), "modal_price"),
        F.sum("modal_count").alias("snapshots"),
        count("*").alias("distinct_prices"),
    )
