"""Parse raw listings into the typed columns used by all downstream transformations."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from peerprice.config import Settings
from peerprice.functions.numeric import load_factor
from peerprice.functions.parsing import (
    coerce_numeric,
    indicator,
    minute_of_day,
    parse_rank,
    parse_rank_total,
)
from peerprice.functions.products import product_key, seat_category

PASSTHROUGH_COLUMNS = (
    "listing_id",
    "route_number",
    "departure_date",
    "departure_time",
    "operator_name",
    "bus_type",
    "extracted_at",
)

# Maps each measure to its raw source column. `total_ratings` is a star rating, not a count.
MEASURES = {
    "price": "weighted_average_price",
    "rating": "total_ratings",
    "reviews": "number_of_reviews",
    "duration": "journey_duration_min",
    "available_seats": "available_seats",
    "total_seats": "total_seats",
}


def is_operator(name: str) -> Column:
    """Return whether `operator_name` exactly matches `name`. A null operator does not match."""
    return col("operator_name").eqNullSafe(name)


def has_plausible_load() -> Column:
    """Return whether a normalised row's load factor is between 0 and 1, inclusive."""
    return col("load_factor").between(0, 1)


@cache
def parsed_fields() -> dict[str, Column]:
    """Return the aliased expression that parses each field from a raw listing. Cached per process."""
    rank_num, total_listings = parse_rank_total(col("srp_rank"))
    category = seat_category(indicator(col("is_seater")), indicator(col("is_sleeper")))
    fields = {
        "search_rank": parse_rank(col("srp_rank")),
        "rank_num": rank_num,
        "total_listings": total_listings,
        "dep_min": minute_of_day(col("departure_time")),
        "product": product_key(indicator(col("is_ac")), category),
        **{name: coerce_numeric(col(source)) for name, source in MEASURES.items()},
    }
    return {name: expression.alias(name) for name, expression in fields.items()}


def normalize_listings(raw: DataFrame, focal: str = Settings.focal) -> DataFrame:
    """Parse raw listings, converting malformed values to null. Keeps all rows and needs no shuffle."""
    listings = raw.select(
        *PASSTHROUGH_COLUMNS,
        is_operator(focal).alias("is_focal"),
        *parsed_fields().values(),
    )
    return listings.withColumn(
        "load_factor", load_factor(col("total_seats"), col("available_seats"))
    )
