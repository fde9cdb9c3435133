"""Jobs that merge late-arriving rows, corrections and withdrawals into stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from peerprice import files
from peerprice.config import Settings
from peerprice.keys import MARKET_KEYS
from peerprice.operators.changes import (
    apply_changes,
    change_outcomes,
    is_withdrawal,
    get_affected_markets,
    get_latest_changes,
)
from peerprice.operators.flags import flag_prices
from peerprice.operators.matching import match_comparables
from peerprice.operators.normalize import normalize_listings
from peerprice.operators.offers import split_focal
from peerprice.operators.peers import peer_stats, summarize
from peerprice.operators.relational import union_by_name
from peerprice.operators.screening import split_by_bloom_filter, bloom_filtered_join
from peerprice.plans.stages import flag_totals
from peerprice.schemas import BIGINT, BOOLEAN, DATE, LISTING_CHANGES, schema
from peerprice.sources.listings import listing_table, read_changes, read_listings
from peerprice.sources.stages import PER_MARKET_STAGES, stage_table, write_stage
from peerprice.sources.tables import INCREMENTAL, Table, create_empty_df
from peerprice.workspace import materialize

# A listing's market before a merge, whether it `existed`, and whether that was its first merge.
_PRIOR_STATE_SCHEMA = schema(
    listing_id=BIGINT,
    route_number=BIGINT,
    departure_date=DATE,
    existed=BOOLEAN,
    is_first=BOOLEAN,
)


def _within_range(rows: DataFrame, key: str) -> Column:
    """Return a predicate bounding `key` by its min and max in `rows`, which lets a scan skip files."""
    return col(key).between(*map(lit, rows.agg(F.min(key), F.max(key)).first()))


def _former_places(spark: SparkSession, listings_path: str) -> Table:
    return Table(
        spark, f"{listings_path.rstrip('/')}_former_places", _PRIOR_STATE_SCHEMA
    )


class ListingStore:
    """A date-partitioned `listings` table that supports merges, with a log of all merged `changes`.

    The change log keeps a late-arriving older change from overwriting a newer one. A second log,
    `former`, records the previous market of each replaced row, which a refresh must recompute.
    Both logs are append-only and tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.listings = listing_table(spark, f"{root}/listings")
        self.changes = Table(spark, f"{root}/changes", LISTING_CHANGES)
        self.former = _former_places(spark, self.listings.path)

    def load(self, raw: DataFrame) -> None:
        """Overwrite the store with the given raw listings and truncate both logs."""
        self.listings.overwrite(raw)
        self.listings.mark(INCREMENTAL)
        for log_table in (self.former, self.changes):
            if files.exists(log_table.spark, log_table.path):
                log_table.overwrite(create_empty_df(log_table.spark, log_table.schema))

    def merge(self, changes: DataFrame) -> None:
        """Merge changes in any order, rewriting only affected date partitions. Replays are no-ops.

        The change log is written last, so a retry after an earlier failure repeats the same work.
        """
        self.listings.recover()
        stored = self.listings.read()
        change_log = self.changes.read_or_empty()
        logged_changes = change_log.where(_within_range(changes, "change_id"))
        new_changes = materialize(
            changes.join(logged_changes, "change_id", "left_anti").distinct(), "changes"
        )
        if new_changes.isEmpty():
            return
        in_id_range = _within_range(new_changes, "listing_id")

        def filter_to_changed(rows: DataFrame, changed: DataFrame) -> DataFrame:
            return bloom_filtered_join(
                rows.where(in_id_range), changed, ["listing_id"], "left_semi"
            )

        prior_changes = filter_to_changed(change_log, new_changes).select(
            "listing_id", "change_id", "changed_at"
        )
        candidates = union_by_name(
            [new_changes.withColumn("is_new", lit(True)), prior_changes]
        )
        latest_changes = materialize(
            get_latest_changes(candidates).where("is_new"), "winners"
        )
        existing = filter_to_changed(stored, latest_changes).select(
            "listing_id", *MARKET_KEYS, lit(True).alias("existed")
        )
        merged_ids = (
            filter_to_changed(self.former.read_or_empty(), latest_changes)
            .select("listing_id")
            .distinct()
        )
        prior_state = (
            latest_changes.select("listing_id")
            .join(existing, "listing_id", "left")
            .join(merged_ids.withColumn("is_first", lit(False)), "listing_id", "left")
        )
        prior_state = materialize(
            prior_state.fillna({"existed": False, "is_first": True}), "places"
        )
        self.former.append(prior_state)
        upserts = latest_changes.where(~is_withdrawal())
        self.listings.merge(
            upserts, union_by_name([prior_state.where("existed"), upserts])
        )
        self.changes.append(new_changes)

    def outcomes(self) -> DataFrame:
        """Return each changed listing's outcome joined to its stored row, which is null if deleted."""
        initial_state = (
            self.former.read_or_empty().where("is_first and existed").distinct()
        )
        change_log = self.changes.read_or_empty()
        candidates, _ = split_by_bloom_filter(
            self.listings.read(), change_log, ["listing_id"]
        )
        return change_outcomes(initial_state, change_log).join(
            candidates, "listing_id", "left"
        )


def load_store(spark: SparkSession, listings_path: str, store_root: str) -> None:
    """Initialize a listing store from raw listings."""
    ListingStore(spark, store_root).load(read_listings(spark, listings_path))


def merge_changes(spark: SparkSession, changes_path: str, store_root: str) -> DataFrame:
    """Merge changes into a listing store, and return the stored listings."""
    store = ListingStore(spark, store_root)
    store.merge(read_changes(spark, changes_path))
    return store.listings.read()


def refresh_flags(
    spark: SparkSession,
    listings_path: str,
    changes_path: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally refresh a stored run over `listings_path` with all later changes, and return its flags.

    Only affected markets are matched and flagged again, and only their date partitions are rewritten.
    Their rows are computed from the inputs alone, so the refresh is idempotent and safe to retry.
    The result is the same whether or not the changes have been merged into the listings.
    """
    tables = comparables, summary, flags = [
        stage_table(spark, output, name) for name in PER_MARKET_STAGES
    ]
    for table in tables:
        table.recover()
        table.require()
    raw = read_listings(spark, listings_path)
    changes = read_changes(spark, changes_path)
    prior_state = _former_places(spark, listings_path).read_or_empty().where("existed")
    affected_markets = materialize(
        get_affected_markets(union_by_name([raw, prior_state]), changes), "markets"
    )
    updated = apply_changes(
        bloom_filtered_join(raw, affected_markets, MARKET_KEYS, "left_semi"), changes
    )
    listings = materialize(normalize_listings(updated, settings.focal), "touched")
    focal, _ = split_focal(listings)

    pairs = comparables.merge(
        match_comparables(listings, settings.match), affected_markets
    )
    benchmarked = summary.merge(summarize(focal, peer_stats(pairs)), affected_markets)
    flags.merge(flag_prices(benchmarked, focal, settings.flag), affected_markets)
    refreshed = flags.read()
    write_stage(flag_totals(refreshed), output)
    return refreshed
