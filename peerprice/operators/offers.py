"""Split listings into the focal operator's rows and deduplicated competitor offers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from peerprice.config import MatchRules
from peerprice.keys import DEPARTURE_KEYS
from peerprice.operators.relational import first_per_group, union_by_name, where_parsed
from peerprice.session import run_concurrently
from peerprice.workspace import materialize

# Offer columns required for matching, in addition to the departure keys.
OFFER_FIELDS = (
    "listing_id",
    "product",
    "search_rank",
    "dep_min",
    "duration",
    "rating",
    "reviews",
    "price",
)


def split_focal(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into focal and competitor rows. A null operator counts as a competitor."""
    return listings.where(col("is_focal")), listings.where(~col("is_focal"))


def filter_by_min_reviews(listings: DataFrame, min_reviews: float) -> DataFrame:
    """Keep rows with at least `min_reviews` reviews, so ratings are reliable. Null counts are dropped."""
    return where_parsed(listings, col("reviews") >= min_reviews)


def rank_order(rank_col: str = "search_rank") -> Column:
    """Return a sort key for best to worst rank, with nulls last and ties broken by source order."""
    return struct(
        coalesce(col(rank_col).cast("bigint"), lit(2**63 - 1)).alias("rank"),
        "listing_id",
    )


def recency_order() -> Column:
    """Return a sort key for oldest to newest snapshot, with nulls first and ties broken by source order."""
    return struct("extracted_at", "listing_id")


def dedup_best_rank(
    listings: DataFrame, keys: Sequence[str] = DEPARTURE_KEYS
) -> DataFrame:
    """Keep the best-ranked snapshot of each departure. Product is not part of the departure key."""
    return first_per_group(listings, keys, rank_order())


def select_best_offers(
    listings: DataFrame,
    rules: MatchRules = MatchRules(),
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the best-ranked snapshot with enough reviews for each departure and `by` group.

    Only the keys, `OFFER_FIELDS` and the `carry` columns are shuffled.
    """
    eligible = filter_by_min_reviews(listings, rules.min_reviews).select(
        *by, *DEPARTURE_KEYS, *OFFER_FIELDS, *carry
    )
    return dedup_best_rank(eligible, (*DEPARTURE_KEYS, *by))


def focal_and_offers(
    listings: DataFrame,
    rules: MatchRules = MatchRules(),
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return all focal snapshots, regardless of reviews, and competitor offers from `select_best_offers`."""
    focal, competitors = split_focal(listings)
    return focal, select_best_offers(competitors, rules, by, carry)


def materialize_separately(focal: DataFrame, offers: DataFrame) -> list[DataFrame]:
    """Materialize both DataFrames concurrently, so each is computed once and keeps its own schema."""
    write_tasks = partial(materialize, focal, "focal"), partial(
        materialize, offers, "offers"
    )
    return run_concurrently(focal.sparkSession, *write_tasks)


def matchable_rows(
    listings: DataFrame, rules: MatchRules = MatchRules(), carry: Sequence[str] = ()
) -> DataFrame:
    """Union the results of `focal_and_offers` into one DataFrame, distinguished by `is_focal`."""
    focal, offers = focal_and_offers(listings, rules, carry=carry)
    return union_by_name([focal, offers.withColumn("is_focal", lit(False))])


def materialize_focal_and_offers(
    listings: DataFrame,
    rules: MatchRules,
    columns: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Materialize the results of `focal_and_offers` for reuse, optionally projected to `columns`."""
    combined = matchable_rows(listings, rules, carry)
    return split_focal(
        materialize(
            combined.select("is_focal", *columns) if columns else combined, "sides"
        )
    )
