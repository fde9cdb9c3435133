"""Data quality checks for listings: invalid values, conflicting snapshots, name variants and missing pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from peerprice.config import MatchRules, Settings
from peerprice.diagnostics.keys import side_label
from peerprice.functions.dates import MINUTES_PER_DAY
from peerprice.functions.numeric import finite_or_null, load_factor
from peerprice.functions.parsing import fold_name
from peerprice.keys import DEPARTURE_KEYS, SEARCH_KEYS
from peerprice.operators.normalize import MEASURES, is_operator, parsed_fields
from peerprice.operators.offers import (
    rank_order,
    recency_order,
    filter_by_min_reviews,
    split_focal,
)
from peerprice.operators.relational import block_join, all_not_null, where_parsed

# Maps each field checked by `null_profile` to its raw source column.
WATCHED_FIELDS = {"dep_min": "departure_time", "search_rank": "srp_rank", **MEASURES}

_RANKS_PER_CHUNK = 1024


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Add a `problems` column listing the validation rules each raw listing fails, or null if all pass."""
    parsed = col("_parsed")
    rules = {
        "route": all_not_null("route_number"),
        "date": all_not_null("departure_date"),
        "operator": all_not_null("operator_name"),
        "time": parsed["dep_min"].between(0, MINUTES_PER_DAY - 1),
        "rank": parsed["rank_num"].between(1, parsed["total_listings"]),
        "price": parsed["price"] > 0,
        "rating": parsed["rating"].between(1, 5),
        "reviews": parsed["reviews"] >= 0,
        "duration": parsed["duration"] > 0,
        "seats": load_factor(parsed["total_seats"], parsed["available_seats"]).between(
            0, 1
        ),
    }
    failed_rules = concat_ws(
        ",",
        *[when(~condition.eqNullSafe(True), name) for name, condition in rules.items()],
    )
    return (
        raw_df.withColumn("_parsed", struct(*parsed_fields().values()))
        .withColumn("problems", failed_rules)
        .withColumn("problems", when(col("problems") != "", split("problems", ",")))
        .drop("_parsed")
    )


def null_profile(
    raw_df: DataFrame, focal: str = Settings.focal, by: Sequence[str] = ()
) -> DataFrame:
    """Count the values that are missing at the source or fail to parse, per side and field."""
    field_counts = [
        struct(
            lit(field).alias("field"),
            count("*").alias("row_count"),
            (count("*") - count(source_col)).alias("missing_count"),
            (count(source_col) - count(parsed_fields()[field])).alias("junk_count"),
        )
        for field, source_col in WATCHED_FIELDS.items()
    ]
    counts_df = raw_df.groupBy(*by, side_label(is_operator(focal))).agg(
        array(*field_counts).alias("tallies")
    )
    return counts_df.select(*by, "side", inline("tallies"))


def snapshot_conflicts(
    listings_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find competitor departures where deduplicating snapshots would drop a different price or product."""
    _, competitors_df = split_focal(listings_df)
    departures_df = (
        filter_by_min_reviews(competitors_df, rules.min_reviews)
        .groupBy(*DEPARTURE_KEYS)
        .agg(
            min_by("listing_id", rank_order()).alias("listing_id"),
            count("*").alias("snapshots"),
            size(collect_set("product")).cast("bigint").alias("products"),
            min_by("price", rank_order()).alias("kept_price"),
            max_by("price", recency_order()).alias("latest_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return departures_df.where(
        (col("products") > 1) | (col("min_price") < col("max_price"))
    ).drop(*DEPARTURE_KEYS)


def operator_spellings(raw_df: DataFrame, focal: str = Settings.focal) -> DataFrame:
    """Find operator names that differ only in case or whitespace, along with their most common spelling."""
    spellings_df = (
        raw_df.where(all_not_null("operator_name"))
        .groupBy("operator_name")
        .agg(count("*").alias("row_count"))
        .withColumn("folded_name", fold_name(col("operator_name")))
    )
    frequency_order = struct(-col("row_count"), "operator_name")
    names_df = spellings_df.groupBy("folded_name").agg(
        min_by("operator_name", frequency_order).alias("main_spelling"),
        count("*").alias("spellings"),
    )
    is_missed_focal = (col("folded_name") == fold_name(lit(focal))) & ~is_operator(
        focal
    )
    return block_join(
        spellings_df, names_df.where(col("spellings") > 1), ["folded_name"]
    ).select(
        "operator_name",
        "folded_name",
        "main_spelling",
        "row_count",
        is_missed_focal.alias("is_missed_focal"),
    )


def search_completeness(listings_df: DataFrame) -> DataFrame:
    """Find searches with fewer ranks than their stated total, with the first missing rank and longest gap.

    Gaps are computed between observed ranks in bounded chunks, so duplicate rows or an
    implausibly large result count do not make a search expensive to process.
    """
    rank = col("rank_num")
    total = col("stated_total")
    chunks_df = (
        where_parsed(listings_df.where(all_not_null(*SEARCH_KEYS)), rank.isNotNull())
        .groupBy(*SEARCH_KEYS, floor(rank / _RANKS_PER_CHUNK).alias("chunk"))
        .agg(
            sort_array(collect_set(rank)).alias("ranks"),
            F.max("total_listings").alias("stated_total"),
        )
    )
    search_window = Window.partitionBy(*SEARCH_KEYS)
    preceding_window = search_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def find_gap_before(current_rank, index):
        previous_rank = coalesce(get("ranks", index - 1), "last_before", lit(0))
        return when(
            current_rank - previous_rank > 1,
            struct(
                (previous_rank + 1).alias("start"),
                (current_rank - previous_rank - 1).alias("size"),
            ),
        )

    searches_df = (
        chunks_df.withColumn("stated_total", F.max(total).over(search_window))
        .withColumn("ranks", F.filter("ranks", lambda x: x.between(1, total)))
        .withColumn("last_before", F.max(array_max("ranks")).over(preceding_window))
        .withColumn("holes", transform("ranks", find_gap_before))
        .groupBy(*SEARCH_KEYS, total)
        .agg(
            F.sum(size("ranks")).alias("ranks_seen"),
            coalesce(F.max(array_max("ranks")), lit(0)).alias("last_seen"),
            F.min(array_min("holes.start")).alias("first_hole"),
            F.max(array_max("holes.size")).alias("longest_hole"),
        )
    )
    return searches_df.where(col("ranks_seen") < total).select(
        *SEARCH_KEYS,
        total,
        "ranks_seen",
        coalesce("first_hole", col("last_seen") + 1).alias("first_missing"),
        greatest("longest_hole", total - col("last_seen")).alias("longest_gap"),
    )


def reconcile_fare_tiers(
    tiers_df: DataFrame, listings_df: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compare the seat-weighted fare with the listed price for each listing that has a seat map."""
    valid_tiers_df = tiers_df.where(
        (finite_or_null(col("fare")) > 0) & (col("seat_count") > 0)
    ).distinct()
    tier_prices_df = valid_tiers_df.groupBy("listing_id").agg(
        count("*").alias("tiers"),
        F.sum("seat_count").alias("seats"),
        F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"),
        (F.sum(col("fare") * col("seat_count")) / F.sum("seat_count")).alias(
            "tier_price"
        ),
    )
    difference = F.abs(col("tier_price") - col("listed_price"))
    status = (
        when(difference.isNull(), "no_price")
        .when(difference <= tolerance, "agrees")
        .otherwise("differs")
    )
    listed_prices_df = listings_df.select(
        "listing_id", col("price").alias("listed_price")
    )
    return tier_prices_df.join(listed_prices_df, "listing_id", "left").withColumn(
        "status", status
    )
