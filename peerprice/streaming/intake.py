"""Streaming ingestion of delivered exports and of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, crc32, lit, sha2
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from peerprice.config import Settings
from peerprice.operators.normalize import is_operator
from peerprice.operators.relational import union_by_name
from peerprice.plans.corrections import ListingStore
from peerprice.schemas import (
    BIGINT,
    EXPORT_LISTINGS,
    INT,
    LISTING_CHANGES,
    STRING,
    TIMESTAMP,
    schema,
)
from peerprice.sources.exports import (
    build_export_listings,
    parse_export_records,
    is_accepted,
    rejected_records,
)
from peerprice.sources.inbox import with_original_file_names
from peerprice.sources.tables import BATCH_PARTITION_COLUMNS, Table
from peerprice.streaming.arrivals import ArrivalLog
from peerprice.streaming.feeds import Feed
from peerprice.workspace import materialize

LEDGER_BUCKETS = 16
LEDGER_SCHEMA = schema(
    digest=STRING,
    file_id=BIGINT,
    copies=BIGINT,
    first_received=TIMESTAMP,
    accepted=BIGINT,
    rejected=BIGINT,
    focal_rows=BIGINT,
    last_batch=BIGINT,
    bucket=INT,
)
REJECTED_RECORDS_SCHEMA = schema(
    file_id=BIGINT, file_name=STRING, record_no=INT, record=STRING
)


def _merge_ledger_entries(partial_entries: list[DataFrame]) -> DataFrame:
    """Aggregate partial entries, each with a subset of the columns, into one ledger entry per digest."""
    min_cols = ("file_id", "first_received")
    sum_cols = ("copies", "accepted", "rejected", "focal_rows")
    return (
        union_by_name(partial_entries)
        .groupBy("digest")
        .agg(
            *[F.min(name).alias(name) for name in min_cols],
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols],
        )
    )


class ExportIngestor:
    """Loads micro-batches of CSV exports into the `listings`, `quarantine` and `ledger` tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        focal: str = Settings.focal,
        inbox: str | None = None,
    ) -> None:
        def make_batch_table(name: str, table_schema: StructType) -> Table:
            return Table(
                spark,
                f"{root}/{name}",
                table_schema,
                partition_by=BATCH_PARTITION_COLUMNS,
            )

        self.listings = make_batch_table("listings", EXPORT_LISTINGS)
        self.quarantine = make_batch_table("quarantine", REJECTED_RECORDS_SCHEMA)
        # High-water mark: each batch partition stores the highest listing id assigned so far.
        self.last_ids = make_batch_table("last_ids", schema(listing_id=BIGINT))
        self.ledger = Table(
            spark, f"{root}/ledger", LEDGER_SCHEMA, ("bucket", "digest"), ("bucket",)
        )
        self.focal, self.inbox = focal, inbox

    def take_in(self, deliveries: DataFrame, batch_id: int) -> None:
        """Load one file per content digest not yet in the ledger, and count every copy in the ledger.

        Idempotent: the ledger is written last and records the batch id. A replay before that commit
        rewrites the same data, and a replay after it is a no-op. Only the buckets of the batch's digests are read.
        """
        files = materialize(
            deliveries.withColumn("digest", sha2("content", 256)), "deliveries"
        )
        incoming = files.groupBy("digest").agg(
            F.min("file_id").alias("file_id"),
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
        )
        bucket = (crc32("digest") % LEDGER_BUCKETS).cast("int")
        existing = self.ledger.lookup(incoming.select("digest", bucket.alias("bucket")))
        if not existing.where(col("last_batch") == batch_id).isEmpty():
            return
        new_file_ids = incoming.join(existing, "digest", "left_anti").select("file_id")
        records = materialize(
            parse_export_records(files.join(new_file_ids, "file_id", "left_semi")),
            "records",
        )
        self._load(records, batch_id)
        record_counts = self._tallies(records).join(
            files.select("file_id", "digest"), "file_id"
        )
        entries = _merge_ledger_entries([existing, incoming, record_counts])
        last_batch = lit(batch_id).cast("bigint")
        self.ledger.upsert(
            entries.withColumns({"last_batch": last_batch, "bucket": bucket})
        )

    def _load(self, records: DataFrame, batch_id: int) -> None:
        previous_max_id = (
            self.last_ids.read_batch(batch_id - 1).first().listing_id if batch_id else 0
        )
        loaded = self.listings.add_batch(
            build_export_listings(records, previous_max_id), batch_id
        )
        max_id = coalesce(F.max("listing_id"), lit(previous_max_id)).alias("listing_id")
        self.last_ids.add_batch(loaded.agg(max_id), batch_id)
        rejected = rejected_records(records)
        if self.inbox:
            rejected = with_original_file_names(rejected, self.inbox)
        self.quarantine.add_batch(rejected, batch_id)

    def _tallies(self, records: DataFrame) -> DataFrame:
        return records.groupBy("file_id").agg(
            count_if(is_accepted()).alias("accepted"),
            count_if(~is_accepted()).alias("rejected"),
            count_if(is_accepted() & is_operator(self.focal)).alias("focal_rows"),
        )


def stream_ingest_exports(
    spark: SparkSession, feed: Feed, output: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Ingest each incoming CSV export exactly once, deduplicating files by content."""
    ingestor = ExportIngestor(spark, output, settings.focal, feed.path)
    arrival_log = ArrivalLog(spark, feed, f"{output}/_checkpoints/arrivals")
    side_tables = [ingestor.listings, ingestor.quarantine, ingestor.last_ids]
    return arrival_log.maintain(ingestor.ledger, ingestor.take_in, side_tables)


def stream_listing_changes(
    spark: SparkSession, feed: Feed, store_root: str
) -> StreamingQuery:
    """Merge the change feed into a loaded `ListingStore`, tolerating out-of-order and duplicate changes."""
    store = ListingStore(spark, store_root)
    store.listings.recover()
    store.listings.require()
    changes = feed.read(spark, LISTING_CHANGES)
    return feed.maintain(
        store.listings, changes, lambda batch_df, _: store.merge(batch_df)
    )
