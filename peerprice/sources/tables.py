"""Plain Parquet tables that support full and partition-level overwrites."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from peerprice import files
from peerprice.operators.screening import bloom_filtered_join
from peerprice.session import unsorted_writes
from peerprice.workspace import materialize

DATE_PARTITION_COLUMNS = ("departure_date",)
BATCH_PARTITION_COLUMNS = ("batch",)
# Marker for a table that is updated incrementally rather than written by a single run.
INCREMENTAL = "INCREMENTAL"
# A merge compacts the partitions it rewrites if their files average fewer rows than this.
COMPACT_BELOW_ROWS = 10_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(FileNotFoundError):
    """Raised when a table was never written or its write did not complete."""


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in columns]
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet folder that contains only its current rows, so any tool can read it directly.

    Rows are replaced by `keys`, and only the affected partitions are listed, read and rewritten.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        files.replace_folder(self.spark, self.path, self._writer(rows).parquet)
        return self._scan([""])

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not idempotent: retrying an interrupted job may write duplicates."""
        self._writer(rows).mode("append").parquet(self.path)

    def add_batch(self, rows: DataFrame, number: int) -> DataFrame:
        """Write rows to their `batch` partitions and return the stored rows. A replay overwrites them."""
        if self.partition_by[-1:] != BATCH_PARTITION_COLUMNS:
            raise ValueError(f"{self.path} is not partitioned by batch")
        return self._replace(
            self._writer(rows.withColumn("batch", lit(number))).parquet
        )

    def merge(
        self, rows: DataFrame, affected_keys: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Replace the existing rows that match `affected_keys` and satisfy `where` with `rows`.

        `affected_keys` must be cheap to evaluate and cover the partitions of both the old and new rows.
        Partitions left empty are deleted. Returns the rows now stored under the affected keys.

        Retained rows are written by the task that reads them. They are shuffled with the new rows
        only when small files need compaction.
        """
        partitions = self._partitions_of(affected_keys)
        if self.keys == self.partition_by:
            write = self._writer(rows).parquet
        else:
            existing_df = self._read_partitions(partitions)
            write = partial(
                self._write_merged,
                rows.select(*self.schema.names),
                existing_df,
                affected_keys,
                where,
            )
        return bloom_filtered_join(
            self._replace(write, partitions), affected_keys, self.keys, "left_semi"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. A key must always stay in the same partition."""
        rows = materialize(rows.select(*self.schema.names), "upserts")
        self.merge(rows, rows)

    def recover(self) -> None:
        """Complete an interrupted partition commit. Only the table's writer may call this."""
        self._overwrite_partitions.finish()

    def exists(self) -> bool:
        """Return whether any write to the table has completed."""
        return self._holds(files.SUCCESS_MARKER)

    def require(self) -> None:
        """Raise `MissingTableError` if the table does not exist."""
        if not self.exists():
            raise MissingTableError(f"no finished table at {self.path}")

    def mark(self, label: str) -> None:
        """Add a marker file, e.g. to record which run wrote the table. A full overwrite removes it."""
        files.touch(self.spark, f"{self.path}/_{label}")

    def is_marked(self, label: str) -> bool:
        """Return whether the table has a marker file for `label`."""
        return self._holds(f"_{label}")

    def read(self) -> DataFrame:
        """Read the current rows, raising `MissingTableError` if the table does not exist."""
        self.require()
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist yet."""
        return self._scan([""] if self.exists() else [])

    def read_batch(self, number: int) -> DataFrame:
        """Read one batch from a table that is partitioned only by batch."""
        return self._read_partitions([f"batch={number}"])

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read all rows in the partitions referenced by `lookup_df`."""
        return self._read_partitions(self._partitions_of(lookup_df))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows matching the distinct keys of `lookup_df`, scanning only the partitions it references.

        The result also includes any columns of `lookup_df` that are not in the table.
        """
        keys_df = lookup_df.drop(*{*self.schema.names} - {*self.keys})
        return bloom_filtered_join(self.read_near(lookup_df), keys_df, self.keys)

    @cached_property
    def _overwrite_partitions(self) -> files.PartitionOverwrite:
        return files.PartitionOverwrite(self.spark, self.path)

    def _replace(
        self, write: Callable[[str], None], partitions: Collection[str] | None = None
    ) -> DataFrame:
        self.mark(INCREMENTAL)
        return self._scan(self._overwrite_partitions(write, partitions))

    def _write_merged(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        affected_keys: DataFrame,
        where: Column | None,
        folder: str,
    ) -> None:
        if not (file_count := len(existing_df.inputFiles())):
            self._writer(rows).parquet(folder)
            return
        retained_df = bloom_filtered_join(
            existing_df, affected_keys, self.keys, "left_anti", where
        )
        if existing_df.count() < file_count * COMPACT_BELOW_ROWS:
            self._writer(retained_df.unionByName(rows)).parquet(folder)
            return
        merged_df = retained_df.unionByName(self._gathered(rows))
        with unsorted_writes(merged_df.sparkSession):
            files.writer_with_success_marker(merged_df).partitionBy(
                *self.partition_by
            ).parquet(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return files.writer_with_success_marker(self._gathered(rows)).partitionBy(
            *self.partition_by
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by non-batch partition columns to avoid small files."""
        rows = rows.select(*dict.fromkeys([*self.schema.names, *self.partition_by]))
        if rebalance_columns := [
            name for name in self.partition_by if name not in BATCH_PARTITION_COLUMNS
        ]:
            rows = rows.hint("rebalance", *rebalance_columns)
        return rows

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        partition_column = self.partition_by[0]
        values = rows.select(col(partition_column).cast("string")).distinct().collect()
        return [f"{partition_column}={value or _NULL_PARTITION}" for (value,) in values]

    def _read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._scan(
            [
                name
                for name in partitions
                if files.exists(self.spark, f"{self.path}/{name}")
            ]
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if self._holds(files.PENDING):
            raise MissingTableError(
                f"a write to {self.path} is half done; its job has to finish first"
            )
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *self.schema.names
        )

    def _holds(self, name: str) -> bool:
        return files.is_folder(self.spark, self.path) and files.exists(
            self.spark, f"{self.path}/{name}"
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored rows."""
    return Table(rows.sparkSession, path, rows.schema).overwrite(rows)
