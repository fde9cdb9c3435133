"""Queries that run the streaming jobs over a replay of the stored tables until all input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerprice.keys import MARKET_KEYS
from peerprice.plans.corrections import ListingStore
from peerprice.queries.inputs import (
    FLAG_KEY,
    VERDICT_COLUMNS,
    changes,
    read_deliveries,
    raw_listings,
)
from peerprice.sources.stages import stage_table
from peerprice.streaming import alerts, benchmark, intake
from peerprice.streaming.feeds import Feed, replay_deliveries, replay_rows
from peerprice.workspace import create_temp_dir

REPLAY_BATCHES = 3


def _replay_listings(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[SparkSession, Feed, str], StreamingQuery],
) -> str:
    """Replay all listings through a streaming job and return its output directory."""
    output_dir = create_temp_dir(spark, "stream")
    feed = replay_rows(
        raw_listings(spark, data_dir), f"{output_dir}/feed", REPLAY_BATCHES
    )
    job(spark, feed, output_dir).awaitTermination()
    return output_dir


def stream_competitor_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor departure's best-ranked offer, updated as snapshots arrive."""
    return benchmark.offers_table(
        spark, _replay_listings(spark, data_dir, benchmark.stream_competitor_offers)
    ).read()


def stream_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's crawl volume and price levels over six-hour windows."""
    output_dir = _replay_listings(spark, data_dir, benchmark.stream_route_prices)
    return benchmark.route_prices_table(spark, output_dir).read().drop("window_date")


def stream_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags, updated as new peers and better-ranked snapshots arrive."""
    flags_table = stage_table(
        spark, _replay_listings(spark, data_dir, benchmark.stream_flags), "flags"
    )
    return flags_table.read().select(*FLAG_KEY, *MARKET_KEYS, *VERDICT_COLUMNS)


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price jumps between two snapshots of a departure."""
    jumps_table = alerts.price_jumps_table(
        spark, _replay_listings(spark, data_dir, alerts.stream_price_jumps)
    )
    return jumps_table.read().drop("departure_date", "departure_time")


def stream_undercut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for comparable competitors that are substantially cheaper within the same search."""
    return alerts.undercuts_table(
        spark, _replay_listings(spark, data_dir, alerts.stream_undercut_alerts)
    ).read()


def stream_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the stored listings, and return the outcome for each changed listing."""
    store_dir = create_temp_dir(spark, "store")
    store = ListingStore(spark, store_dir)
    store.load(raw_listings(spark, data_dir))
    feed = replay_rows(changes(spark, data_dir), f"{store_dir}/feed", REPLAY_BATCHES)
    intake.stream_listing_changes(spark, feed, store_dir).awaitTermination()
    output_cols = (
        "change_id",
        "changes",
        "outcome",
        "departure_date",
        "weighted_average_price",
    )
    return store.outcomes().select("listing_id", *output_cols)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive, deduplicating by content, and return the ingestion ledger."""
    output_dir = create_temp_dir(spark, "stream")
    feed = replay_deliveries(
        read_deliveries(spark, data_dir, "csv_exports"),
        create_temp_dir(spark, "inbox"),
        REPLAY_BATCHES,
    )
    intake.stream_ingest_exports(spark, feed, output_dir).awaitTermination()
    ledger_df = intake.ExportIngestor(spark, output_dir).ledger.read_or_empty()
    return ledger_df.drop("digest", "last_batch", "bucket")
