"""Time-series analysis of prices and flags by extraction time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from peerprice.config import FlagRules, MatchRules
from peerprice.functions.dates import epoch_seconds
from peerprice.functions.rules import (
    FLAGGED,
    TOO_HIGH,
    TOO_LOW,
    exceeds_base_thresholds,
)
from peerprice.keys import (
    BLOCK_KEYS,
    DEPARTURE_KEYS,
    MARKET_KEYS,
    POOL_KEYS,
    PROFILE_KEYS,
    SEARCH_KEYS,
)
from peerprice.operators.flags import filter_flags
from peerprice.operators.matching import profile_pairs, profiles
from peerprice.operators.normalize import has_plausible_load
from peerprice.operators.offers import filter_by_min_reviews, split_focal
from peerprice.operators.peers import size_and_median
from peerprice.operators.relational import (
    block_join,
    first_per_group,
    all_not_null,
    split_by_group_size,
    where_parsed,
)
from peerprice.operators.screening import split_by_bloom_filter
from peerprice.operators.sequences import time_bucket, with_lag_or_lead
from peerprice.workspace import materialize

SNAPSHOT_KEYS = (*DEPARTURE_KEYS, "extracted_at")

# Number of time bucket sizes used by `asof_peer_prices`, and the ratio between consecutive sizes.
_SLOT_SIZES, _SLOT_RATIO = 6, 32


def with_run_date(listings: DataFrame) -> DataFrame:
    """Add the extraction date as `run_date`, dropping rows with a null `extracted_at`."""
    return listings.where(all_not_null("extracted_at")).withColumn(
        "run_date", col("extracted_at").cast("date")
    )


def persistent_flags(history: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive daily runs that flagged a departure in the same direction."""
    keys = (*MARKET_KEYS, "focal_departure_time", "direction")
    flagged_days = (
        filter_flags(history, flag=FLAGGED)
        .groupBy(*keys, "run_date")
        .agg(F.max(F.abs("price_diff_pct")).alias("worst"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("run_date"))
    streak_id = date_sub("run_date", row_number)
    streaks = (
        flagged_days.withColumn("streak", streak_id)
        .groupBy(*keys, "streak")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            count("*").cast("int").alias("days"),
            F.max("worst").alias("worst_abs_pct"),
        )
    )
    return streaks.where(col("days") >= min_days).drop("streak")


def compute_flag_outcomes(history: DataFrame, lead_days: int = 3) -> DataFrame:
    """Aggregate departure outcomes by flag result to show whether flags are worth acting on.

    Compares each departure's latest flag result at least `lead_days` before travel with its load
    factor and price in the run on the departure date. Within a run, its last listing is used.
    """
    days_to_departure = datediff("departure_date", "run_date")
    sort_key = struct("run_date", "listing_id", "context_id")
    state = struct("flag", "direction", "severity", "focal_price", "load_factor")
    departures = (
        history.where(
            all_not_null(*POOL_KEYS) & (col("focal_price") > 0) & has_plausible_load()
        )
        .groupBy(*POOL_KEYS)
        .agg(
            max_by(state, when(days_to_departure >= lead_days, sort_key)).alias(
                "early"
            ),
            max_by(state, when(days_to_departure == 0, sort_key)).alias("final"),
        )
    )
    return (
        departures.where(all_not_null("early", "final"))
        .groupBy("early.flag", "early.direction", "early.severity")
        .agg(
            count("*").alias("departures"),
            avg("early.load_factor").alias("mean_early_load"),
            avg("final.load_factor").alias("mean_final_load"),
            avg(try_divide("final.focal_price", "early.focal_price")).alias(
                "mean_price_ratio"
            ),
        )
    )


def filter_price_observations(listings: DataFrame) -> DataFrame:
    """Keep rows with non-null departure keys, extraction time and price."""
    return where_parsed(
        listings.where(all_not_null(*SNAPSHOT_KEYS)), all_not_null("price")
    ).select(*SNAPSHOT_KEYS, "listing_id", "price")


def deduplicate_snapshots(rows: DataFrame) -> DataFrame:
    """Keep the first row, in source order, for each departure and extraction time."""
    return first_per_group(rows, SNAPSHOT_KEYS, col("listing_id"))


def along_timelines(
    rows: DataFrame, steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `steps`, whose join, grouping and window keys must all include the departure keys.

    All steps reuse a single repartition by departure. In skewed markets, each step shuffles by its
    own keys instead, so no task receives the full timeline of a frequently searched departure.
    """
    regular_df, skewed_df = split_by_group_size(rows, MARKET_KEYS)
    result = steps(regular_df.repartition(*DEPARTURE_KEYS))
    return result if skewed_df is None else result.unionByName(steps(skewed_df))


def mispriced_sales(focal: DataFrame, history: DataFrame) -> DataFrame:
    """Compute seats sold per focal departure and the revenue lost or gained while flagged.

    A drop in available seats between consecutive snapshots counts as sales at the earlier
    snapshot's price. The daily `history` supplies the flag direction and peer median.
    """
    price = col("price")
    seats = col("available_seats")
    is_valid = (price > 0) & (col("total_seats") > 0) & has_plausible_load()
    valid_df = where_parsed(focal.where(all_not_null(*SNAPSHOT_KEYS)), is_valid)
    snapshots = deduplicate_snapshots(
        valid_df.select(*SNAPSHOT_KEYS, "listing_id", price, seats)
    )
    with_next_seats = with_lag_or_lead(
        snapshots, DEPARTURE_KEYS, "extracted_at", "seats_next", seats, later=True
    )
    flags = history.select("listing_id", "context_id", "direction", "peer_median")
    flags = first_per_group(flags, ["listing_id"], col("context_id"))
    seats_sold = greatest(seats - col("seats_next"), lit(0.0))
    price_gap = price - col("peer_median")

    def sum_if_flagged(direction: str, amount: Column) -> Column:
        return F.sum(when(col("direction") == direction, amount).otherwise(0.0))

    departures = (
        with_next_seats.join(flags, "listing_id", "left")
        .groupBy(*MARKET_KEYS, "departure_time")
        .agg(
            count("*").alias("snapshots"),
            F.sum(seats_sold).alias("seats_sold"),
            F.sum(seats_sold * price).alias("revenue"),
            sum_if_flagged(TOO_LOW, seats_sold).alias("seats_too_low"),
            sum_if_flagged(TOO_LOW, seats_sold * -price_gap).alias("revenue_forgone"),
            sum_if_flagged(TOO_HIGH, seats_sold).alias("seats_too_high"),
            sum_if_flagged(TOO_HIGH, seats_sold * price_gap).alias("premium_earned"),
        )
    )
    return departures.where(col("snapshots") > 1)


def _merge_periods(periods: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Link consecutive periods per `partition_keys` group and merge adjacent ones with equal prices.

    `previous_price` or `valid_to` stays null if the adjacent period is outside the group.
    """
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    linked = periods.withColumns(
        {
            "previous_price": coalesce("previous_price", lag("price").over(window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    change_count = count_if(~col("price").eqNullSafe(col("previous_price")))
    price_runs = linked.withColumn(
        "run", change_count.over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return price_runs.groupBy(*partition_keys, "run", "price").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        min_by("previous_price", "valid_from").alias("previous_price"),
        F.sum("snapshots").alias("snapshots"),
    )


def build_price_periods(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per departure and constant-price period.

    Periods are first built within one-minute buckets. Only those open at a bucket boundary are then
    merged across buckets, so no task processes the full timeline of a frequently searched departure.
    """
    snapshots = deduplicate_snapshots(filter_price_observations(listings)).select(
        *DEPARTURE_KEYS,
        time_bucket("extracted_at").alias("slice"),
        col("extracted_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        "price",
        lit(None).cast("double").alias("previous_price"),
        lit(1).alias("snapshots"),
    )
    partition_keys = (*DEPARTURE_KEYS, "slice")
    partial_periods = _merge_periods(snapshots, partition_keys)
    is_closed = all_not_null("previous_price", "valid_to")
    periods = _merge_periods(
        partial_periods.withColumn("slice", when(is_closed, col("slice"))),
        partition_keys,
    )
    return periods.select(
        *DEPARTURE_KEYS,
        "valid_from",
        "valid_to",
        "price",
        "previous_price",
        "snapshots",
    )


def price_jumps(snapshots: DataFrame, rules: FlagRules = FlagRules()) -> DataFrame:
    """Find price changes between a departure's consecutive snapshots that exceed the base thresholds.

    Expects the output of `deduplicate_snapshots`.
    """
    with_previous = with_lag_or_lead(
        snapshots,
        DEPARTURE_KEYS,
        "extracted_at",
        "previous",
        struct("listing_id", "price"),
        later=False,
    )
    previous_price = col("previous.price")
    jumps = with_previous.where(
        exceeds_base_thresholds(
            F.abs(col("price") - previous_price), previous_price, rules
        )
    )
    return jumps.select(
        "listing_id",
        col("previous.listing_id").alias("previous_id"),
        *SNAPSHOT_KEYS,
        previous_price.alias("previous_price"),
        "price",
    )


def _time_bucket(seconds: Column, max_bucket_seconds: float) -> Column:
    """Return the bucket index of an epoch time, with the largest bucket subdivided `fineness` times."""
    return floor(seconds / max_bucket_seconds * F.pow(lit(_SLOT_RATIO), "fineness"))


def _bucket_periods(periods: DataFrame, max_bucket_seconds: float) -> DataFrame:
    """Assign each period to the one or two buckets it overlaps, at the smallest size that fits it."""
    start = epoch_seconds(col("extracted_at"))
    end = epoch_seconds(least("replaced_at", "expires_at"))
    raw_level = floor(
        log(float(_SLOT_RATIO), try_divide(lit(max_bucket_seconds), end - start))
    )
    level = greatest(least(raw_level, lit(_SLOT_SIZES - 1)), lit(0)).cast("int")
    buckets = sequence(
        _time_bucket(start, max_bucket_seconds), _time_bucket(end, max_bucket_seconds)
    )
    return periods.withColumn("fineness", level).withColumn("slot", explode(buckets))


def _bucket_snapshots(snapshots: DataFrame, max_bucket_seconds: float) -> DataFrame:
    """Assign each snapshot to one time bucket per bucket size."""
    exploded = snapshots.withColumn("fineness", explode(lit(list(range(_SLOT_SIZES)))))
    return exploded.withColumn(
        "slot", _time_bucket(epoch_seconds(col("extracted_at")), max_bucket_seconds)
    )


def asof_peer_prices(
    listings: DataFrame,
    rules: MatchRules = MatchRules(),
    max_age: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """Benchmark each focal snapshot using an as-of join to the latest competitor snapshots.

    A competitor snapshot is valid until the next one, for at most `max_age`. Each validity period is
    assigned to time buckets of about its own length, and each focal snapshot probes one bucket per
    size. This bounds the candidate snapshots per departure, however often the route is searched.
    Buckets with many distinct departures are split across tasks. Markets and blocks with no focal
    rows are pruned before the shuffle.
    """
    focal, competitors = split_focal(listings.where(all_not_null(*SEARCH_KEYS)))
    extracted_at = col("extracted_at")
    max_bucket_seconds = max(max_age.total_seconds(), 1.0)
    focal_profiles = materialize(profiles(focal, "extracted_at"), "focal")
    competitors, _ = split_by_bloom_filter(competitors, focal_profiles, MARKET_KEYS)

    def build_validity_periods(rows: DataFrame) -> DataFrame:
        return with_lag_or_lead(
            deduplicate_snapshots(rows),
            DEPARTURE_KEYS,
            "extracted_at",
            "replaced_at",
            extracted_at,
            later=True,
        )

    periods = (
        filter_by_min_reviews(competitors, rules.min_reviews)
        .select(
            *SNAPSHOT_KEYS,
            "listing_id",
            "product",
            "dep_min",
            "duration",
            "rating",
            "price",
        )
        .transform(along_timelines, build_validity_periods)
        .where(all_not_null("price"))
        .select(*PROFILE_KEYS, "extracted_at", "replaced_at", "price")
    )
    # A snapshot of any product closes the previous period, so blocks cannot be pruned earlier.
    periods, _ = split_by_bloom_filter(periods, focal_profiles, BLOCK_KEYS)
    periods = materialize(periods, "offers").withColumn(
        "expires_at", extracted_at + max_age
    )
    bucketed_sides = _bucket_snapshots(
        focal_profiles, max_bucket_seconds
    ), _bucket_periods(periods, max_bucket_seconds)

    is_fresh = extracted_at.between(col("comp_extracted_at"), col("comp_expires_at"))
    is_latest = col("comp_replaced_at").isNull() | (
        extracted_at < col("comp_replaced_at")
    )
    pools = (
        profile_pairs(
            *bucketed_sides, rules.tolerances, (*BLOCK_KEYS, "fineness", "slot"), axes=1
        )
        .where(is_fresh & is_latest)
        .groupBy(*PROFILE_KEYS, "extracted_at")
        .agg(*size_and_median())
    )
    return (
        block_join(focal, pools, (*PROFILE_KEYS, "extracted_at"), "left")
        .fillna({"pool_size": 0})
        .withColumnRenamed("price", "focal_price")
        .select("listing_id", "extracted_at", "focal_price", "pool_size", "peer_median")
    )
