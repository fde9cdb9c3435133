"""Streaming alerts for price jumps and for competitor undercuts within the same search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from peerprice.analytics.timelines import (
    along_timelines,
    price_jumps,
    filter_price_observations,
)
from peerprice.config import Settings
from peerprice.functions.rules import exceeds_base_thresholds
from peerprice.keys import DEPARTURE_KEYS, PROFILE_KEYS, SEARCH_KEYS
from peerprice.operators.matching import profile_pairs
from peerprice.operators.offers import split_focal
from peerprice.operators.relational import (
    block_join,
    first_per_group,
    all_not_null,
    salt_sides,
    where_parsed,
)
from peerprice.operators.screening import split_by_bloom_filter
from peerprice.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, schema
from peerprice.sources.tables import (
    BATCH_PARTITION_COLUMNS,
    DATE_PARTITION_COLUMNS,
    Table,
)
from peerprice.streaming.benchmark import read_listing_stream
from peerprice.streaming.feeds import Feed
from peerprice.workspace import materialize

PRICE_JUMPS_SCHEMA = schema(
    listing_id=BIGINT,
    previous_id=BIGINT,
    operator_name=STRING,
    route_number=BIGINT,
    departure_date=DATE,
    departure_time=STRING,
    extracted_at=TIMESTAMP,
    previous_price=DOUBLE,
    price=DOUBLE,
)
UNDERCUTS_SCHEMA = schema(
    listing_id=BIGINT,
    comp_listing_id=BIGINT,
    route_number=BIGINT,
    departure_date=DATE,
    extracted_at=TIMESTAMP,
    comp_operator=STRING,
    focal_price=DOUBLE,
    comp_price=DOUBLE,
)


def price_jumps_table(spark: SparkSession, output: str) -> Table:
    """Return the output table of `stream_price_jumps`."""
    return Table(
        spark,
        f"{output}/price_jumps",
        PRICE_JUMPS_SCHEMA,
        DEPARTURE_KEYS,
        DATE_PARTITION_COLUMNS,
    )


def stream_price_jumps(
    spark: SparkSession, feed: Feed, output: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Maintain an alert for each snapshot whose price differs significantly from the previous snapshot's.

    Late snapshots are placed in event-time order, which can add or retract alerts. Each departure
    is therefore recomputed, but only from its earliest timestamp in the micro-batch onward.
    """
    observations = filter_price_observations(read_listing_stream(spark, feed, settings))
    history_table = Table(
        spark,
        f"{output}/prices_seen",
        observations.schema,
        DEPARTURE_KEYS,
        DATE_PARTITION_COLUMNS + BATCH_PARTITION_COLUMNS,
    )
    alerts_table = price_jumps_table(spark, output)
    is_affected = col("extracted_at") >= col("since")

    def recompute_jumps(history: DataFrame) -> DataFrame:
        # Group a departure's unaffected observations together, since only the latest one is needed.
        grouped = history.withColumn("moment", when(is_affected, col("extracted_at")))
        # Break timestamp ties by lowest id; bitwise NOT makes it sort last.
        sort_key = struct("extracted_at", bitwise_not("listing_id"))
        deduplicated = first_per_group(
            grouped, (*DEPARTURE_KEYS, "moment"), sort_key, last=True
        )
        return price_jumps(deduplicated, settings.flag)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_observations = history_table.add_batch(batch_df, batch_id)
        departures = materialize(
            new_observations.groupBy(*DEPARTURE_KEYS).agg(
                F.min("extracted_at").alias("since")
            ),
            "departures",
        )
        candidates, _ = split_by_bloom_filter(
            history_table.read_near(departures), departures, DEPARTURE_KEYS
        )
        # Join keys are never null here, and only a plain equi-join can reuse the partitioning by departure.
        jumps = along_timelines(
            candidates,
            lambda df: recompute_jumps(df.join(departures, list(DEPARTURE_KEYS))),
        )
        alerts_table.merge(jumps, departures, is_affected)

    return feed.maintain(alerts_table, observations, process_batch, [history_table])


def undercuts_table(spark: SparkSession, output: str) -> Table:
    """Return the table that `stream_undercut_alerts` appends to."""
    return Table(
        spark,
        f"{output}/undercuts",
        UNDERCUTS_SCHEMA,
        partition_by=BATCH_PARTITION_COLUMNS,
    )


def find_new_undercuts(
    listings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Pair focal rows with significantly cheaper peers in the same search, where either row `is_new`.

    Focal rows are deduplicated before comparison, and only pairs that raise an alert are joined back.
    Both joins spread skewed searches across multiple tasks.
    """
    dedup_keys = (*PROFILE_KEYS, "extracted_at", "price", "is_new")
    focal, competitors = split_focal(listings)
    distinct_focal = focal.select(*dedup_keys).distinct()
    join_keys = (*SEARCH_KEYS, "product")
    price_diff = col("price") - col("comp_price")
    undercuts = (
        profile_pairs(
            distinct_focal,
            competitors,
            settings.match.tolerances,
            join_keys,
            identity=struct(*dedup_keys),
        )
        .where(col("is_new") | col("comp_is_new"))
        .where(exceeds_base_thresholds(price_diff, col("comp_price"), settings.flag))
    )
    salted_sides = salt_sides(
        focal, materialize(undercuts, "undercuts"), dedup_keys, "listing_id"
    )
    return block_join(*salted_sides, (*dedup_keys, "salt")).withColumnRenamed(
        "price", "focal_price"
    )


def stream_undercut_alerts(
    spark: SparkSession, feed: Feed, output: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Append an alert for each peer that is significantly cheaper than a focal bus in the same search.

    Each micro-batch is joined with the stored rows of its searches, so a pair is emitted when the
    second of its two rows arrives.
    """
    is_eligible_peer = (col("reviews") >= settings.match.min_reviews) & (
        col("price") > 0
    )
    listings = (
        read_listing_stream(spark, feed, settings)
        .where(all_not_null(*SEARCH_KEYS))
        .transform(
            where_parsed, all_not_null("price") & (col("is_focal") | is_eligible_peer)
        )
        .select(
            "listing_id",
            "is_focal",
            "operator_name",
            *PROFILE_KEYS,
            "extracted_at",
            "price",
        )
    )
    history_schema = schema(listings.schema, batch=BIGINT)
    history_table = Table(
        spark,
        f"{output}/searches_seen",
        history_schema,
        SEARCH_KEYS,
        DATE_PARTITION_COLUMNS + BATCH_PARTITION_COLUMNS,
    )
    alerts_table = undercuts_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        searches = materialize(
            history_table.add_batch(batch_df, batch_id).select(*SEARCH_KEYS).distinct(),
            "searches",
        )
        search_listings = history_table.lookup(searches).withColumn(
            "is_new", col("batch") == batch_id
        )
        alerts_table.add_batch(
            find_new_undercuts(search_listings.drop("batch"), settings), batch_id
        )

    return feed.maintain(alerts_table, listings, process_batch, [history_table])
