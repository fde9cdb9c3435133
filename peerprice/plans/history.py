"""Jobs that build history tables: daily flags and price periods per bus."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_xor,
    col,
    count,
    date_add,
    explode,
    xxhash64,
)

from peerprice.analytics.timelines import build_price_periods, with_run_date
from peerprice.config import Settings
from peerprice.functions.dates import date_literal
from peerprice.operators.flags import flag_listings
from peerprice.operators.normalize import normalize_listings
from peerprice.operators.relational import single_row_df
from peerprice.schemas import DATE, FLAGS, schema
from peerprice.sources.listings import read_listings
from peerprice.sources.tables import Table, write_table
from peerprice.workspace import materialize, short_lived_folders

log = logging.getLogger(__name__)


def flag_history(spark: SparkSession, output: str) -> Table:
    """Return the flag history table under `output`, partitioned by `run_date`."""
    partition_cols = ("run_date",)
    return Table(
        spark,
        f"{output}/flag_history",
        schema(FLAGS, run_date=DATE),
        keys=partition_cols,
        partition_by=partition_cols,
    )


def _compute_daily_digests(raw: DataFrame) -> DataFrame:
    """Return the row count and a digest of the listing IDs for each extraction date."""
    return (
        with_run_date(raw)
        .groupBy("run_date")
        .agg(
            count("*").alias("row_count"),
            bit_xor(xxhash64("listing_id")).alias("digest"),
        )
    )


def filter_by_extraction_date(raw: DataFrame, days: Sequence[str]) -> DataFrame:
    """Filter to rows extracted on `days`. The range predicate on `extracted_at` enables data skipping."""
    dates = [date_literal(day) for day in days]
    extracted_at = col("extracted_at")
    start = array_min(array(*dates))
    end = date_add(array_max(array(*dates)), 1)
    in_range = (extracted_at >= start.cast("timestamp_ntz")) & (
        extracted_at < end.cast("timestamp_ntz")
    )
    return raw.where(in_range & extracted_at.cast("date").isin(dates))


def backfill_daily_runs(
    spark: SparkSession,
    listings_path: str,
    output: str,
    settings: Settings = Settings(),
    redo: Collection[dt.date] = (),
    days_per_step: int = 60,
) -> DataFrame:
    """Backfill the flag history for extraction dates that are missing, have new rows, or are in `redo`.

    Each day is flagged using only its own snapshots. A batch processes many days in one plan, with the
    date in every key, and is committed atomically, so an interrupted backfill can resume.
    """
    raw = read_listings(spark, listings_path)
    history = flag_history(spark, output)
    history.recover()
    digests = materialize(_compute_daily_digests(raw), "days")
    processed = Table(spark, f"{output}/judged_days", digests.schema)
    pending = digests.subtract(processed.read_or_empty()).select(
        col("run_date").cast("string")
    )
    days = sorted({*(day for (day,) in pending.collect()), *map(str, redo)})
    for start in range(0, len(days), days_per_step):
        batch = days[start : start + days_per_step]
        log.info("judging %d day(s) from %s on", len(batch), batch[0])
        dates = single_row_df(spark).withColumn(
            "run_date", explode(array(*map(date_literal, batch)))
        )
        listings = with_run_date(
            normalize_listings(filter_by_extraction_date(raw, batch), settings.focal)
        )
        with short_lived_folders():
            history.merge(flag_listings(listings, settings, by=["run_date"]), dates)
        other_digests = processed.read_or_empty().join(dates, "run_date", "left_anti")
        processed.overwrite(other_digests.unionByName(digests.join(dates, "run_date")))
    return history.read_or_empty()


def build_price_history(
    spark: SparkSession, listings_path: str, output: str
) -> DataFrame:
    """Overwrite the `price_history` table under `output` and return the stored result."""
    periods = build_price_periods(
        normalize_listings(read_listings(spark, listings_path))
    )
    return write_table(periods, f"{output}/price_history")
