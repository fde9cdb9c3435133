"""Declared schemas for the inputs and for the intermediate tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Maps each source header to its internal column name, in source order.
SOURCE_HEADERS = {
    "Route Number": "route_number",
    "Departure Date": "departure_date",
    "Departure Time": "departure_time",
    "Operator": "operator_name",
    "Bus Type": "bus_type",
    "SRP Rank": "srp_rank",
    "Is AC": "is_ac",
    "Is Seater": "is_seater",
    "Is Sleeper": "is_sleeper",
    "Weighted Average Price": "weighted_average_price",
    "Total Ratings": "total_ratings",
    "Number of Reviews": "number_of_reviews",
    "Journey Duration (Min)": "journey_duration_min",
    "Available Seats": "available_seats",
    "Total Seats": "total_seats",
}
SOURCE_COLUMNS = tuple(SOURCE_HEADERS.values())
TEXT_COLUMNS = ("departure_time", "operator_name", "bus_type", "srp_rank")
INDICATOR_COLUMNS = ("is_ac", "is_seater", "is_sleeper")
MEASURE_COLUMNS = SOURCE_COLUMNS[SOURCE_COLUMNS.index("weighted_average_price") :]


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the named columns."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_columns(
    df: DataFrame, columns: tuple[str, ...] | list[str], source: str
) -> None:
    """Raise `SchemaError` listing any required columns that are missing from `source`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")


def _listing_fields(indicator_type: DataType, measure_type: DataType) -> StructType:
    return schema(
        route_number=BIGINT,
        departure_date=DATE,
        **dict.fromkeys(TEXT_COLUMNS, STRING),
        **dict.fromkeys(INDICATOR_COLUMNS, indicator_type),
        **dict.fromkeys(MEASURE_COLUMNS, measure_type),
    )


_RAW_FIELDS = _listing_fields(STRING, STRING)

LISTINGS = schema(schema(listing_id=BIGINT), _RAW_FIELDS, extracted_at=TIMESTAMP)
LISTING_CHANGES = schema(
    schema(
        change_id=BIGINT, listing_id=BIGINT, change_kind=STRING, changed_at=TIMESTAMP
    ),
    _RAW_FIELDS,
    extracted_at=TIMESTAMP,
)
FARE_TIERS = schema(listing_id=BIGINT, tier_name=STRING, fare=DOUBLE, seat_count=INT)

EXPORT_LISTINGS = schema(schema(listing_id=BIGINT, file_id=BIGINT), _RAW_FIELDS)
WORKBOOK_LISTINGS = schema(
    schema(file_id=BIGINT, row_no=INT, listing_id=BIGINT),
    _listing_fields(BOOLEAN, DOUBLE),
)

_FOCAL_FIELDS = schema(
    route_number=BIGINT,
    departure_date=DATE,
    focal_rank=INT,
    focal_departure_time=STRING,
    focal_product=STRING,
    focal_bus_type=STRING,
    focal_price=DOUBLE,
    focal_rating=DOUBLE,
    focal_reviews=DOUBLE,
)
_BENCHMARK_FIELDS = schema(
    pool_size=BIGINT,
    peer_median=DOUBLE,
    peer_mean=DOUBLE,
    peer_min=DOUBLE,
    peer_max=DOUBLE,
    price_diff=DOUBLE,
    price_diff_pct=DOUBLE,
)

COMPARABLES = schema(
    schema(listing_id=BIGINT, comp_listing_id=BIGINT),
    _FOCAL_FIELDS,
    comp_operator=STRING,
    comp_bus_type=STRING,
    comp_rank=INT,
    comp_departure_time=STRING,
    comp_duration=DOUBLE,
    comp_rating=DOUBLE,
    comp_reviews=DOUBLE,
    comp_price=DOUBLE,
    dep_delta=INT,
    duration_delta=DOUBLE,
    rating_delta=DOUBLE,
)
SUMMARY = schema(schema(listing_id=BIGINT), _FOCAL_FIELDS, _BENCHMARK_FIELDS)
FLAGS = schema(
    schema(listing_id=BIGINT, context_id=BIGINT),
    _FOCAL_FIELDS,
    _BENCHMARK_FIELDS,
    flag=STRING,
    direction=STRING,
    severity=STRING,
    confidence=STRING,
    upper_pct=DOUBLE,
    lower_pct=DOUBLE,
    load_factor=DOUBLE,
    load_factor_3dp=DOUBLE,
    is_top_rank=BOOLEAN,
)
STATS = schema(metric=STRING, value=DOUBLE)
BREAKDOWN = schema(direction=STRING, severity=STRING, count=BIGINT)
BRIEF = schema(
    as_of=DATE,
    critical_count=BIGINT,
    shown_count=BIGINT,
    digest=STRING,
    request=STRING,
    title=STRING,
    answer=STRING,
    brief=STRING,
)
ADVICE = schema(
    listing_id=BIGINT,
    context_id=BIGINT,
    confidence=STRING,
    operators=BIGINT,
    warning=STRING,
    advice=STRING,
    target_price=DOUBLE,
    note=STRING,
    position=INT,
    request=STRING,
)
