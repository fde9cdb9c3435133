"""Read listings and related tables and conform them to their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64
from pyspark.sql.types import StructType

from peerprice.functions.dates import delivered_date, serial_to_date
from peerprice.functions.parsing import format_time, whole_number
from peerprice.operators.sequences import add_running_totals
from peerprice.schemas import (
    FARE_TIERS,
    LISTINGS,
    LISTING_CHANGES,
    SOURCE_COLUMNS,
    SOURCE_HEADERS,
    require_columns,
)
from peerprice.sources.tables import DATE_PARTITION_COLUMNS, INCREMENTAL, Table

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
# Matches a CSV line that ends inside a quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_DUPLICATES_PER_TASK = 100_000


def _cast_listing_column(name: str, source_type: str | None) -> Column:
    """Cast a column from its source type to the type declared in `LISTINGS`."""
    value = col(name)
    target_type = LISTINGS[name].dataType
    if source_type == target_type.simpleString():
        return value
    if source_type is None:
        value = lit(None)
    elif name == "route_number":
        value = whole_number(value)
    elif name == "departure_time":
        value = format_time(value)
    elif name == "departure_date" and not source_type.startswith("timestamp"):
        value = (
            delivered_date(value) if source_type == "string" else serial_to_date(value)
        )
    elif source_type == "boolean":
        value = value.cast("int")
    return value.try_cast(target_type).alias(name)


def conform_to_listings_schema(df: DataFrame) -> DataFrame:
    """Select and cast the `LISTINGS` columns from `df`, filling missing columns with null."""
    source_types = dict(df.dtypes)
    return df.select(
        *[_cast_listing_column(name, source_types.get(name)) for name in LISTINGS.names]
    )


def with_listing_ids(df: DataFrame) -> DataFrame:
    """Add a `listing_id` that is deterministic across runs and independent of partitioning.

    Ids are ordered by a hash of the row content, not by file order. Duplicate rows are counted and
    then exploded again in chunks, so no task has to hold a large group of them.
    """
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    numbered_df = add_running_totals(
        distinct_df, [xxhash64(*df.columns), *df.columns], {"_last": col("_copies")}
    )
    first_id = col("_last") - col("_copies") + 1
    last_id = col("_last")
    chunks = numbered_df.withColumn(
        "_start", explode(sequence(first_id, last_id, lit(_DUPLICATES_PER_TASK)))
    )
    ids = sequence("_start", least(last_id, col("_start") + _DUPLICATES_PER_TASK - 1))
    return chunks.repartition("_start").select(
        explode(ids).alias("listing_id"), *df.columns
    )


def listing_table(spark: SparkSession, path: str) -> Table:
    """Return the Parquet listings table at `path`, partitioned by date and keyed by `listing_id`."""
    return Table(
        spark, path, LISTINGS, keys=("listing_id",), partition_by=DATE_PARTITION_COLUMNS
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, using non-splittable `multiLine` mode only for those with line breaks in a field."""
    file_path = col("_metadata.file_path")
    unclosed_lines = spark.read.text(path).where(
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    multiline_paths = [
        name for (name,) in unclosed_lines.select(file_path).distinct().collect()
    ]
    single_line_df = spark.read.csv(path, **_CSV_OPTIONS)
    if not multiline_paths:
        return single_line_df
    multiline_df = spark.read.csv(
        path, single_line_df.schema, multiLine=True, **_CSV_OPTIONS
    )
    is_multiline = file_path.isin(multiline_paths)
    return single_line_df.where(~is_multiline).unionByName(
        multiline_df.where(is_multiline)
    )


def read_listings(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read raw listings from Parquet, ORC, JSON or CSV files and conform them to `LISTINGS`.

    Columns may use either the source headers or the internal names. A missing source column is an
    error, but `extracted_at` and `listing_id` are optional. Reading an incremental table (one
    maintained by merges or a stream) fails while a write to it is only partially committed.
    """
    table = listing_table(spark, path)
    if table.is_marked(INCREMENTAL):
        return table.read()
    raw_df = (
        _read_csv(spark, path) if format == "csv" else spark.read.load(path, format)
    )
    raw_df = raw_df.toDF(*[SOURCE_HEADERS.get(name, name) for name in raw_df.columns])
    require_columns(raw_df, SOURCE_COLUMNS, path)
    listings = conform_to_listings_schema(raw_df)
    return (
        listings
        if "listing_id" in raw_df.columns
        else with_listing_ids(listings.drop("listing_id"))
    )


def _read_with_schema(
    spark: SparkSession, path: str, target_schema: StructType
) -> DataFrame:
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, target_schema.names, path)
    return raw_df.to(target_schema)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed of late-arriving rows, corrections and withdrawals."""
    return _read_with_schema(spark, path, LISTING_CHANGES)


def read_fare_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the fare tiers that make up each listing's price."""
    return _read_with_schema(spark, path, FARE_TIERS)
