"""Stream the files in an inbox, regardless of their names.

New files are recorded in small Parquet manifests, using the same directory listing as the batch jobs.
Spark streams one manifest per micro-batch, and executors fetch the files it lists.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from peerprice import files
from peerprice.sources.inbox import ENTRY_SCHEMA, Inbox, extract_file_metadata
from peerprice.sources.tables import Table
from peerprice.streaming.feeds import Feed
from peerprice.workspace import materialize, short_lived_folders, create_temp_dir

log = logging.getLogger(__name__)

_NAMES_PER_TASK = 1_000_000
# A stopped query's watcher may still be running when the restarted query begins.
_arrival_log_lock = threading.Lock()


class ArrivalLog:
    """Tracks the files that arrive in `feed` using manifests stored in `manifest_dir`."""

    def __init__(self, spark: SparkSession, feed: Feed, manifest_dir: str) -> None:
        self._spark = spark
        self._feed = feed
        self._inbox = Inbox(spark, feed.path)
        self._lists = Feed(manifest_dir, files_per_batch=1, every=feed.every)

    def note(self) -> None:
        """Append manifests for files not yet recorded. Empty files are skipped until they have content."""
        spark = self._spark
        manifest_dir = self._lists.path
        with _arrival_log_lock, short_lived_folders():
            new_files = self._inbox.entries().where(col("length") > 0)
            if has_manifests := files.exists(spark, manifest_dir):
                new_files = new_files.join(
                    spark.read.schema(ENTRY_SCHEMA).parquet(manifest_dir),
                    "name",
                    "left_anti",
                )
            new_files = materialize(new_files, "arrivals")
            if (file_count := new_files.count()) or not has_manifests:
                # Each manifest is a micro-batch, so their count must not depend on the session's partitioning.
                repartitioned = new_files.repartition(file_count // _NAMES_PER_TASK + 1)
                writer = repartitioned.sortWithinPartitions(
                    "modified", "name"
                ).write.mode("append")
                writer.option(
                    "maxRecordsPerFile", self._feed.files_per_batch or 0
                ).parquet(manifest_dir)

    def maintain(
        self,
        table: Table,
        process_batch: Callable[[DataFrame, int], None],
        side_tables: Sequence[Table],
    ) -> StreamingQuery:
        """Run `Feed.maintain` on batches of delivered files. A missing file id defaults to the file name's hash."""

        def fetch_and_process(entries: DataFrame, batch_id: int) -> None:
            metadata = extract_file_metadata(entries).withColumn(
                "file_id", coalesce("file_id", xxhash64("name"))
            )
            process_batch(self._inbox.fetch(metadata), batch_id)

        self.note()
        query = self._lists.maintain(
            table,
            self._lists.read(self._spark, ENTRY_SCHEMA),
            fetch_and_process,
            side_tables,
        )
        if self._feed.every:
            self._watch(query)
        return query

    def _watch(self, query: StreamingQuery) -> None:
        """Poll for new files at the feed's trigger interval, in a second query that stops after `query` does."""

        def poll_inbox(_: DataFrame, __: int) -> None:
            if not query.isActive:
                threading.Thread(target=watcher.stop).start()
                return
            try:
                self.note()
            except PySparkException:
                log.exception(
                    "could not list %s; trying again in %s",
                    self._feed.path,
                    self._feed.every,
                )

        rate_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        checkpoint_dir = create_temp_dir(self._spark, "watcher")
        watcher = self._feed.start(
            self._spark,
            rate_stream.writeStream.foreachBatch(poll_inbox),
            checkpoint_dir,
        )
