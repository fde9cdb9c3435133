"""Change data capture (CDC) for listings: late-arriving rows, updates and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from peerprice.config import Settings
from peerprice.functions.rules import FLAGGED
from peerprice.keys import MARKET_KEYS
from peerprice.operators.flags import flag_listings
from peerprice.operators.normalize import normalize_listings
from peerprice.operators.relational import (
    block_join,
    first_per_group,
    all_not_null,
    union_by_name,
)
from peerprice.operators.screening import bloom_filtered_join
from peerprice.workspace import materialize

_VERDICT_COLUMNS = ("flag", "direction", "severity")


def is_withdrawal() -> Column:
    """Return whether a change is a delete. All other change kinds contain the full new row."""
    return col("change_kind").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per listing by timestamp, then change id, regardless of arrival order."""
    return first_per_group(
        changes, ["listing_id"], struct("changed_at", "change_id"), last=True
    )


def _changed_ids(changes: DataFrame) -> DataFrame:
    return changes.select("listing_id").where(all_not_null("listing_id")).distinct()


def apply_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the raw listings. An update after a delete reinserts the listing."""
    unchanged = bloom_filtered_join(
        raw, _changed_ids(changes), ["listing_id"], "left_anti"
    )
    return unchanged.unionByName(
        get_latest_changes(changes).where(~is_withdrawal()).select(*raw.columns)
    )


def change_outcomes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest `change_id`, the number of `changes` and the `outcome` per changed listing."""
    deduplicated = changes.select(
        "listing_id", "change_id", "change_kind", "changed_at"
    ).distinct()
    sort_key = struct("changed_at", "change_id")
    latest_changes = first_per_group(
        deduplicated, ["listing_id"], sort_key, count("*").alias("changes"), last=True
    )
    joined = latest_changes.join(
        raw.select("listing_id", lit(True).alias("existed")), "listing_id", "left"
    )
    outcome = (
        when(is_withdrawal(), "deleted")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return joined.select("listing_id", "change_id", "changes", outcome.alias("outcome"))


def get_affected_markets(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the markets containing any version of a changed listing. Flags elsewhere are unaffected."""
    originals = bloom_filtered_join(
        raw, _changed_ids(changes), ["listing_id"], "left_semi"
    )
    return (
        originals.select(*MARKET_KEYS)
        .unionByName(changes.where(~is_withdrawal()).select(*MARKET_KEYS))
        .distinct()
    )


def flag_transitions(
    raw: DataFrame, changes: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return focal listings whose flag is added, removed, raised, cleared or regraded by the changes.

    Only affected markets are evaluated, with the before and after versions computed in one pass.
    A listing with multiple context rows uses the one with the lowest `context_id`.
    """
    before = block_join(
        raw,
        materialize(get_affected_markets(raw, changes), "markets"),
        MARKET_KEYS,
        "left_semi",
    )
    versions = union_by_name(
        normalize_listings(df, settings.focal).withColumn("is_new", lit(is_new))
        for is_new, df in ((False, before), (True, apply_changes(before, changes)))
    )
    flags = flag_listings(materialize(versions, "versions"), settings, by=["is_new"])
    comparison = flags.groupBy("listing_id").agg(
        min_by(
            struct(*_VERDICT_COLUMNS), when(~col("is_new"), col("context_id"))
        ).alias("old"),
        min_by(struct(*_VERDICT_COLUMNS), when(col("is_new"), col("context_id"))).alias(
            "new"
        ),
    )
    was_flagged = col("old.flag") == FLAGGED
    is_flagged = col("new.flag") == FLAGGED
    transition = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(was_flagged & is_flagged, "regraded")
        .when(is_flagged, "raised")
        .when(was_flagged, "cleared")
        .otherwise("coverage")
    )
    flattened_cols = [
        col(f"{version}.{name}").alias(f"{version}_{name}")
        for name in _VERDICT_COLUMNS
        for version in ("old", "new")
    ]
    changed = comparison.where(~col("old").eqNullSafe(col("new")))
    return changed.select("listing_id", transition.alias("transition"), *flattened_cols)
