"""Match listings to comparable offers on equal keys, within time, duration and rating tolerances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence

from peerprice.config import MatchRules, Tolerance
from peerprice.functions.numeric import clamp, round_scaled
from peerprice.keys import BLOCK_KEYS, PROFILE_KEYS
from peerprice.operators.offers import materialize_focal_and_offers
from peerprice.operators.relational import all_of, block_join, salt_sides
from peerprice.schemas import COMPARABLES

_SHORT_NAMES = {"search_rank": "rank", "operator_name": "operator"}

# Extreme values are clamped to the outermost cells so that a cell index always fits in a bigint.
_MAX_CELL_INDEX = 1e15


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    """Add `prefix` to every column name not in `keep`, e.g. `comp_price` or `focal_rank`."""
    return rows.toDF(
        *[
            name if name in keep else prefix + _SHORT_NAMES.get(name, name)
            for name in rows.columns
        ]
    )


def profiles(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate rows into profiles by the columns used for matching and any `extra_keys`.

    Each bus is then matched once, however many searches it appears in. `snapshots` is a profile's
    row count, and `profile_id` is its minimum listing id.
    """
    return rows.groupBy(*PROFILE_KEYS, *extra_keys).agg(
        F.min("listing_id").alias("profile_id"), count("*").alias("snapshots")
    )


def gap(own: Column, other: Column, tolerance: Tolerance) -> Column:
    """Return the absolute difference of two values, rounded to `tolerance.places` if set."""
    difference = F.abs(own.cast("double") - other)
    return (
        difference
        if tolerance.places is None
        else round_scaled(difference, tolerance.places)
    )


def add_pair_deltas(pairs: DataFrame, tolerances: Sequence[Tolerance]) -> DataFrame:
    """Add the delta between each tolerance's column and its `comp_` counterpart."""
    return pairs.withColumns(
        {t.delta: gap(col(t.column), col(f"comp_{t.column}"), t) for t in tolerances}
    )


def passes(tolerances: Sequence[Tolerance]) -> Column:
    """Return whether all deltas of a pair are within tolerance. A null delta does not pass."""
    return all_of(col(tolerance.delta) <= tolerance.max_gap for tolerance in tolerances)


def filter_within_tolerance(
    pairs: DataFrame, tolerances: Sequence[Tolerance]
) -> DataFrame:
    """Add the delta columns and keep the pairs that satisfy every tolerance."""
    return add_pair_deltas(pairs, tolerances).where(passes(tolerances))


def _delta_upper_bound(tolerance: Tolerance) -> float:
    """Return a slightly padded upper bound on the unrounded difference that can satisfy `tolerance`."""
    rounding_margin = 0.0 if tolerance.places is None else 10.0**-tolerance.places
    return (tolerance.max_gap + rounding_margin) * (1 + 1e-9)


def _cell(value: Column, tolerance: Tolerance) -> Column:
    return floor(
        clamp(
            value / (2 * _delta_upper_bound(tolerance) or 1.0),
            -_MAX_CELL_INDEX,
            _MAX_CELL_INDEX,
        )
    )


def band_join(
    rows: DataFrame,
    offers: DataFrame,
    tolerances: Sequence[Tolerance],
    keys: Sequence[str] = BLOCK_KEYS,
    axes: int = 2,
) -> DataFrame:
    """Join rows to offers on `keys`, keeping the pairs that satisfy all `tolerances`.

    The first `axes` tolerances define a grid whose cell indices are added to the join key. Each offer
    falls in one cell, and each row is exploded to the two cells per axis that its tolerance covers.
    This finds each pair exactly once, avoids comparing distant rows and spreads large blocks over
    many tasks.

    Offer columns are returned with a `comp_` prefix, followed by the deltas.
    """
    offers = prefix_columns(offers, "comp_", keys)
    cell_cols = {
        f"_{tolerance.column}_cell": tolerance for tolerance in tolerances[:axes]
    }
    for name, tolerance in cell_cols.items():
        value = col(tolerance.column)
        max_delta = _delta_upper_bound(tolerance)
        cell_range = sequence(
            _cell(value - max_delta, tolerance), _cell(value + max_delta, tolerance)
        )
        rows = rows.withColumn(name, explode(cell_range))
        offers = offers.withColumn(
            name, _cell(col(f"comp_{tolerance.column}"), tolerance)
        )
    return filter_within_tolerance(
        block_join(rows, offers, (*keys, *cell_cols)).drop(*cell_cols), tolerances
    )


def profile_pairs(
    buses: DataFrame,
    offers: DataFrame,
    tolerances: Sequence[Tolerance],
    keys: Sequence[str] = BLOCK_KEYS,
    axes: int = 2,
    identity: Column | str = "profile_id",
) -> DataFrame:
    """Run a `band_join` of `profiles` with offers, salting skewed blocks with many distinct buses.

    `identity` uniquely identifies a bus within a block. Both inputs are counted before the join, so
    they should come from materialized data.
    """
    salted_inputs = salt_sides(buses, offers, keys, identity)
    return band_join(*salted_inputs, tolerances, (*keys, "salt"), axes).drop("salt")


def salted_band_join(
    rows: DataFrame, offers: DataFrame, tolerances: Sequence[Tolerance]
) -> DataFrame:
    """Run a `band_join` on individual, materialized listings, salting skewed blocks across tasks.

    Listings are wide and numerous, so a single-axis grid is used to shuffle each row twice instead
    of four times.
    """
    rows, offers = salt_sides(rows, offers, BLOCK_KEYS, "listing_id")
    return band_join(rows, offers, tolerances, (*BLOCK_KEYS, "salt"), axes=1).drop(
        "salt"
    )


def comparable_pairs(
    focal: DataFrame, offers: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Build the comparables table, with one row per matching focal listing and competitor offer.

    All matches are kept, not only the nearest. Price is ignored, the join on route and date is
    null-safe, and time does not wrap at midnight.
    """
    pairs = salted_band_join(focal, offers, rules.tolerances)
    prefixed = prefix_columns(pairs, "focal_", keep=COMPARABLES.names).select(
        *COMPARABLES.names
    )
    return prefixed.withColumn("dep_delta", col("dep_delta").cast("int"))


def match_comparables(
    listings: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Split normalised listings into focal rows and offers, and return their `comparable_pairs`."""
    return comparable_pairs(
        *materialize_focal_and_offers(listings, rules, carry=("bus_type",)), rules
    )
