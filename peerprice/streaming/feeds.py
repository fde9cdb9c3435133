"""Directory-based streaming sources and helpers for starting streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from peerprice.session import apply_defaults
from peerprice.sources.inbox import restore_inbox
from peerprice.sources.tables import Table
from peerprice.workspace import short_lived_folders

# No watermark bounds the state, so keep it on disk rather than on the heap, unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_FILES_PER_REPLAYED_BATCH = 4


@dataclass(frozen=True)
class Feed:
    """A directory of incoming files, used as a streaming source.

    If `every` is set to a trigger interval such as '1 minute', the query runs until stopped. Otherwise
    it processes the available files, `files_per_batch` at a time, and terminates.
    """

    path: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(
        self, spark: SparkSession, schema: StructType | str, format: str = "parquet"
    ) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        reader = spark.readStream.format(format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start a query with this feed's trigger, resuming from any checkpoint in `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaulted_keys = apply_defaults(spark, _STATE_STORE_DEFAULTS)
        try:
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in defaulted_keys:
                spark.conf.unset(key)

    def maintain(
        self,
        table: Table,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object] | None = None,
        side_tables: Sequence[Table] = (),
    ) -> StreamingQuery:
        """Update `table` from `stream` by calling `process_batch` on each micro-batch, or upserting it by default.

        Spark may replay the last micro-batch after a restart, so `process_batch` must be idempotent. The
        checkpoint is stored in `_checkpoints` next to the table.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_folders():
                if process_batch:
                    process_batch(batch_df, batch_id)
                else:
                    table.upsert(batch_df)

        for target_table in (table, *side_tables):
            target_table.recover()
        root, _, name = table.path.rpartition("/")
        writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
        return self.start(table.spark, writer, f"{root}/_checkpoints/{name}")


def replay_rows(df: DataFrame, path: str, num_batches: int) -> Feed:
    """Write `df` as a feed of roughly `num_batches` micro-batches, to replay history through a streaming job."""
    rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_REPLAYED_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_count = df.sparkSession.read.format("binaryFile").load(path).count()
    return Feed(path, math.ceil(file_count / num_batches))


def replay_deliveries(deliveries: DataFrame, path: str, num_batches: int) -> Feed:
    """Restore archived deliveries as a feed of roughly `num_batches` micro-batches."""
    return Feed(
        restore_inbox(deliveries, path), math.ceil(deliveries.count() / num_batches)
    )
