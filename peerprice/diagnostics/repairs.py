"""Profile unparseable values, repair the common formats and measure the impact of those repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    lpad,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    struct,
    translate,
    when,
)

from peerprice.config import Settings
from peerprice.diagnostics.quality import WATCHED_FIELDS
from peerprice.functions.parsing import fold_name
from peerprice.operators.flags import flag_listings
from peerprice.operators.normalize import normalize_listings, parsed_fields
from peerprice.operators.relational import all_not_null
from peerprice.operators.reports import flag_stats
from peerprice.schemas import INDICATOR_COLUMNS
from peerprice.workspace import materialize

_TIME_PATTERN = r"^ *([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))? *([AP]M)? *\z"
_DURATION_PATTERN = r"^([0-9]{1,3})h ([0-9]{1,2})m\z"
_THOUSANDS_PATTERN = r"^([0-9]{1,6}(?:\.[0-9]{1,3})?)k\z"
_RUPEES_PATTERN = r"^₹?[0-9]+(?:(?:,[0-9]{2,3})*,[0-9]{3})?(?:\.[0-9]+)?\z"


def unparsed_values(raw_df: DataFrame) -> DataFrame:
    """Count parse failures by field and `shape` (digit runs masked as 9), with the first `example` of each."""
    failures = [
        struct(
            lit(field).alias("field"),
            when(parsed_fields()[field].isNull(), col(source_col)).alias("text"),
        )
        for field, source_col in WATCHED_FIELDS.items()
    ]
    return (
        raw_df.select("listing_id", inline(array(*failures)))
        .where(all_not_null("text"))
        .groupBy("field", regexp_replace("text", "[0-9]+", "9").alias("shape"))
        .agg(
            count("*").alias("row_count"), min_by("text", "listing_id").alias("example")
        )
    )


def _extract_group(column: str, pattern: str, index: int) -> Column:
    return nullif(regexp_extract(column, pattern, index), lit(""))


def _normalize_time() -> Column:
    """Normalize parseable departure times to 'HH:MM:SS' so that snapshots of the same bus match."""
    hour, minute, second, am_pm = (
        _extract_group("departure_time", _TIME_PATTERN, index) for index in (1, 2, 3, 4)
    )
    hour = hour.cast("int")
    hour_24 = when(am_pm.isNull(), hour).when(
        hour.between(1, 12), hour % 12 + (am_pm == "PM").cast("int") * 12
    )
    fields = lpad(hour_24.cast("string"), 2, "0"), minute, coalesce(second, lit("00"))
    return when(hour_24.isNotNull(), concat_ws(":", *fields))


def repair_listings(raw_df: DataFrame, focal: str = Settings.focal) -> DataFrame:
    """Normalize malformed but unambiguous values in raw listings, leaving all others unchanged.

    Handles '₹1,200', '4,2' stars, '1.2k' reviews, '7h 30m', '9:55 PM', 'true' in indicator columns, and
    case or whitespace variants of the focal operator's name. The standard run does not apply these repairs.
    """
    hours, minutes = (
        _extract_group("journey_duration_min", _DURATION_PATTERN, index).cast("int")
        for index in (1, 2)
    )
    repairs = {
        "operator_name": when(
            fold_name(col("operator_name")) == fold_name(lit(focal)), focal
        ),
        "departure_time": _normalize_time(),
        "weighted_average_price": translate(
            _extract_group("weighted_average_price", _RUPEES_PATTERN, 0), "₹,", ""
        ),
        "total_ratings": translate(
            _extract_group("total_ratings", r"^[0-9],[0-9]{1,2}\z", 0), ",", "."
        ),
        "number_of_reviews": rint(
            _extract_group("number_of_reviews", _THOUSANDS_PATTERN, 1).cast("double")
            * 1000
        ).cast("int"),
        "journey_duration_min": hours * 60 + minutes,
        **{name: when(col(name) == "true", "1.0") for name in INDICATOR_COLUMNS},
    }
    return raw_df.withColumns(
        {
            name: coalesce(repaired.cast("string"), name)
            for name, repaired in repairs.items()
        }
    )


def measure_repair_impact(
    raw_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compare the six flag metrics before (`as_delivered`) and after (`repaired`) repairing the listings."""

    def compute_metrics(df: DataFrame, output_col: str) -> DataFrame:
        flags_df = flag_listings(normalize_listings(df, settings.focal), settings)
        return flag_stats(flags_df).withColumnRenamed("value", output_col)

    repaired_df = materialize(repair_listings(raw_df, settings.focal), "repaired")
    return compute_metrics(raw_df, "as_delivered").join(
        compute_metrics(repaired_df, "repaired"), "metric"
    )
