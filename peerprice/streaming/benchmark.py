"""Incrementally update offers, flags and route prices from a stream of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from peerprice.config import Settings
from peerprice.keys import DEPARTURE_KEYS, MARKET_KEYS
from peerprice.operators.flags import flag_against_offers
from peerprice.operators.normalize import normalize_listings
from peerprice.operators.offers import (
    OFFER_FIELDS,
    rank_order,
    filter_by_min_reviews,
    split_focal,
)
from peerprice.operators.relational import first_per_group, all_not_null, where_parsed
from peerprice.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    LISTINGS,
    STRING,
    TIMESTAMP,
    schema,
)
from peerprice.session import run_concurrently
from peerprice.sources.stages import stage_table
from peerprice.sources.tables import DATE_PARTITION_COLUMNS, Table
from peerprice.streaming.feeds import Feed
from peerprice.workspace import materialize

OFFERS_SCHEMA = schema(
    listing_id=BIGINT,
    operator_name=STRING,
    route_number=BIGINT,
    departure_date=DATE,
    departure_time=STRING,
    product=STRING,
    search_rank=INT,
    price=DOUBLE,
    snapshots=BIGINT,
)
ROUTE_PRICES_SCHEMA = schema(
    route_number=BIGINT,
    window_start=TIMESTAMP,
    row_count=BIGINT,
    unpriced=BIGINT,
    focal_mean=DOUBLE,
    comp_mean=DOUBLE,
    comp_min=DOUBLE,
    window_date=DATE,
)


def read_listing_stream(
    spark: SparkSession, feed: Feed, settings: Settings
) -> DataFrame:
    """Read a feed of Parquet files as a stream of normalized listings."""
    return normalize_listings(feed.read(spark, LISTINGS), settings.focal)


def offers_table(spark: SparkSession, output: str) -> Table:
    """Return the output table of `stream_competitor_offers`."""
    return Table(
        spark, f"{output}/offers", OFFERS_SCHEMA, DEPARTURE_KEYS, DATE_PARTITION_COLUMNS
    )


def stream_competitor_offers(
    spark: SparkSession, feed: Feed, output: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Upsert the best-ranked snapshot and the snapshot count for each competitor departure."""
    _, competitors = split_focal(read_listing_stream(spark, feed, settings))
    offer_cols = [name for name in OFFER_FIELDS if name in OFFERS_SCHEMA.names]
    eligible = filter_by_min_reviews(competitors, settings.match.min_reviews).select(
        *DEPARTURE_KEYS, *offer_cols
    )
    offers = first_per_group(
        eligible, DEPARTURE_KEYS, rank_order(), count("*").alias("snapshots")
    )
    return feed.maintain(offers_table(spark, output), offers)


def route_prices_table(spark: SparkSession, output: str) -> Table:
    """Return the output table of `stream_route_prices`."""
    keys = ("route_number", "window_start")
    return Table(
        spark, f"{output}/route_prices", ROUTE_PRICES_SCHEMA, keys, ("window_date",)
    )


def stream_route_prices(
    spark: SparkSession,
    feed: Feed,
    output: str,
    settings: Settings = Settings(),
    window: str = "6 hours",
) -> StreamingQuery:
    """Upsert row counts and focal and competitor price statistics per route and extraction-time window."""
    listings = read_listing_stream(spark, feed, settings).where(
        all_not_null("route_number", "extracted_at")
    )
    price = when(col("price") > 0, col("price"))
    is_focal = col("is_focal")
    window_stats = listings.groupBy(
        "route_number", F.window("extracted_at", window)
    ).agg(
        count("*").alias("row_count"),
        count_if(price.isNull()).alias("unpriced"),
        avg(when(is_focal, price)).alias("focal_mean"),
        avg(when(~is_focal, price)).alias("comp_mean"),
        F.min(when(~is_focal, price)).alias("comp_min"),
    )
    start = col("window.start")
    route_prices = window_stats.withColumns(
        {"window_start": start, "window_date": start.cast("date")}
    )
    return feed.maintain(route_prices_table(spark, output), route_prices)


def _deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate focal rows and keep the best-ranked snapshot of each competitor departure."""
    with_focal_id = listings.withColumn(
        "focal_id", when(col("is_focal"), col("listing_id"))
    )
    # The aggregation is sort-based, so it is fastest when the first key alone distinguishes the groups.
    hashed = with_focal_id.withColumn("_hash", F.hash(*DEPARTURE_KEYS, "focal_id"))
    return first_per_group(
        hashed, ("_hash", *DEPARTURE_KEYS, "focal_id"), rank_order()
    ).drop("_hash", "focal_id")


def _prepare_for_matching(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return normalized listings eligible for matching, with non-offer columns nulled on competitor rows."""
    is_focal = col("is_focal")
    is_matchable = is_focal | (col("reviews") >= settings.match.min_reviews)
    listings = normalize_listings(raw_df, settings.focal)
    focal_only_cols = [
        name
        for name in listings.columns
        if name not in ("is_focal", *DEPARTURE_KEYS, *OFFER_FIELDS)
    ]
    masked = listings.withColumns(
        {name: when(is_focal, col(name)) for name in focal_only_cols}
    )
    return where_parsed(masked, is_matchable)


def stream_flags(
    spark: SparkSession, feed: Feed, output: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Incrementally update the `flags` table to match a full batch run over all listings received so far.

    Focal rows and each competitor departure's best offer so far are stored, partitioned by date. Markets
    affected by a micro-batch are recomputed from all of their stored rows, and their flags are replaced.
    """
    raw_df = feed.read(spark, LISTINGS)
    state_table = Table(
        spark,
        f"{output}/listings_seen",
        _prepare_for_matching(raw_df, settings).schema,
        MARKET_KEYS,
        DATE_PARTITION_COLUMNS,
    )
    flags_table = stage_table(spark, output, "flags")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_listings = _prepare_for_matching(batch_df, settings)
        markets = materialize(new_listings.select(*MARKET_KEYS).distinct(), "markets")
        merged = materialize(
            _deduplicate_listings(
                state_table.lookup(markets).unionByName(new_listings)
            ),
            "known",
        )
        run_concurrently(
            spark,
            lambda: state_table.merge(merged, markets),
            lambda: flags_table.merge(
                flag_against_offers(*split_focal(merged), settings), markets
            ),
        )

    return feed.maintain(flags_table, raw_df, process_batch, [state_table])
