"""Join key profiling for focal and competitor rows. Start here when nothing matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    typeof,
    when,
    xxhash64,
)

from peerprice.config import Settings
from peerprice.functions.dates import coerce_date
from peerprice.functions.parsing import coerce_numeric
from peerprice.keys import BLOCK_KEYS, MARKET_KEYS
from peerprice.operators.normalize import is_operator, normalize_listings
from peerprice.operators.offers import split_focal
from peerprice.operators.relational import block_join, union_by_name, top_n_rows
from peerprice.sources.listings import conform_to_listings_schema
from peerprice.workspace import materialize

FOCAL = "focal"
COMPETITOR = "competitor"
BOTH = "both"
KEY_SETS = {
    "route": ("route_number",),
    "route_date": MARKET_KEYS,
    "route_date_product": BLOCK_KEYS,
}
CELL_KINDS = ("number", "text", "other")

# Number of raw values that `sample_join_keys` returns per column and side.
_BASE_SAMPLE_SIZES = {
    "route_number": 5,
    "departure_date": 5,
    "departure_time": 10,
    "is_ac": 5,
}
SAMPLE_SIZES = {
    FOCAL: _BASE_SAMPLE_SIZES,
    COMPETITOR: {**_BASE_SAMPLE_SIZES, "is_seater": 5, "is_sleeper": 5},
}

# Sketches retain 2 ** 14 hashes, for a standard error of about 0.8 percent. Each input partition builds
# its own sketches, which are merged per shard first so that no single task receives them all.
_SKETCH_BITS = 14
_MERGE_SHARDS = 512


def side_label(is_focal: Column) -> Column:
    """Return a `side` column labelling each row as focal or competitor."""
    return when(is_focal, FOCAL).otherwise(COMPETITOR).alias("side")


def side_counts(raw_df: DataFrame, focal: str = Settings.focal) -> DataFrame:
    """Count rows per side, omitting sides with no rows."""
    return raw_df.groupBy(side_label(is_operator(focal))).agg(
        count("*").alias("side_rows")
    )


def sample_values(df: DataFrame, sample_sizes: Mapping[str, int]) -> DataFrame:
    """Return each column's first `sample_sizes[column]` values in source order, as strings with their data type."""
    first_rows = top_n_rows(
        df.select("listing_id", *sample_sizes),
        ["listing_id"],
        max(sample_sizes.values()),
    )
    sample_structs = [
        struct(
            lit(name).alias("column_name"),
            "position",
            col(name).cast("string").alias("raw_value"),
            typeof(name).alias("column_type"),
            lit(size).alias("size"),
        )
        for name, size in sample_sizes.items()
    ]
    return (
        first_rows.select(inline(array(*sample_structs)))
        .where(col("position") <= col("size"))
        .drop("size")
    )


def sample_join_keys(raw_df: DataFrame, focal: str = Settings.focal) -> DataFrame:
    """Return each side's row count and first raw values of the columns used for matching."""
    sides = {
        FOCAL: raw_df.where(is_operator(focal)),
        COMPETITOR: raw_df.where(~is_operator(focal)),
    }
    samples = union_by_name(
        sample_values(side_df, SAMPLE_SIZES[side]).withColumn("side", lit(side))
        for side, side_df in sides.items()
    )
    return samples.join(side_counts(raw_df, focal), "side")


def count_key_types(
    df: DataFrame, keys: Sequence[str] = MARKET_KEYS, focal: str = Settings.focal
) -> DataFrame:
    """Count empty, numeric, date and unparseable values per side and key column."""
    string_keys = df.select(
        side_label(is_operator(focal)), *[col(key).cast("string") for key in keys]
    )
    text = col("text")
    inferred_type = (
        when(text.isNull() | (text == ""), "empty")
        .when(coerce_numeric(text).isNotNull(), "number")
        .when(coerce_date(text).isNotNull(), "date")
        .otherwise("junk")
    )
    classified_df = string_keys.unpivot(
        "side", list(keys), "column_name", "text"
    ).withColumn("form", inferred_type)
    counts = [
        count_if(col("form") == name).alias(f"{name}_count")
        for name in ("empty", "number", "date", "junk")
    ]
    return classified_df.groupBy("side", "column_name").agg(
        count("*").alias("row_count"), *counts
    )


def value_counts(
    df: DataFrame,
    column: str,
    n: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the `n` most frequent non-null values of `column`, with their counts in column `n`."""
    count_expr = F.sum(weight) if weight else count("*")
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(*by, column)
        .agg(count_expr.alias("n"))
    )
    return top_n_rows(counts, [desc("n"), column], n, by)


def distinct_values(
    df: DataFrame, column: str, n: int, by: Sequence[str] = (), first_seen: bool = False
) -> DataFrame:
    """Return the `n` smallest distinct values (nulls last), or the first `n` in source order if `first_seen`."""
    values = df.groupBy(*by, column).agg(F.min("listing_id").alias("listing_id"))
    return top_n_rows(
        values, ["listing_id" if first_seen else asc_nulls_last(column)], n, by
    ).drop("listing_id")


def key_overlap(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present on both sides (null-safe), each with its lowest left `listing_id`."""
    left_keys = left.groupBy(*keys).agg(F.min("listing_id").alias("listing_id"))
    return block_join(left_keys, right.select(*keys).distinct(), keys, "left_semi")


def build_key_overlap_report(listings: DataFrame) -> DataFrame:
    """Report each side's top products, first routes and first dates, and the join keys both sides share."""
    key_counts = listings.groupBy("is_focal", *BLOCK_KEYS).agg(
        F.min("listing_id").alias("listing_id"), count("*").alias("rows")
    )
    key_counts = materialize(key_counts, "keys").withColumn(
        "side", side_label(col("is_focal"))
    )
    shared_markets, shared_blocks = (
        key_overlap(*split_focal(key_counts), keys)
        for keys in (MARKET_KEYS, BLOCK_KEYS)
    )
    sections = {
        "product": value_counts(key_counts, "product", 10, ["side"], weight="rows"),
        "route": distinct_values(key_counts, "route_number", 10, ["side"]),
        "date": distinct_values(
            key_counts, "departure_date", 5, ["side"], first_seen=True
        ),
        "route_date": shared_markets.agg(count("*").alias("n")),
        "route_date_product": shared_blocks.agg(count("*").alias("n")),
        "shared_key": top_n_rows(shared_blocks, ["listing_id"], 10),
    }
    report = union_by_name(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    return report.fillna({"side": BOTH, "position": 1}).select(
        "section", "side", "position", *BLOCK_KEYS, "n"
    )


def _count_cell_kinds(cell_types: DataFrame, focal: str) -> DataFrame:
    cells = cell_types.select(side_label(is_operator(focal)), *MARKET_KEYS).unpivot(
        "side", MARKET_KEYS, "key", "kind"
    )
    cell_type = when(col("kind").isin(*CELL_KINDS), col("kind")).otherwise(
        CELL_KINDS[-1]
    )
    return cells.groupBy(
        concat(lit("type:"), "key").alias("section"),
        "side",
        array_position(lit(list(CELL_KINDS)), cell_type).cast("int").alias("position"),
        cell_type.alias("value"),
    ).agg(count("*").alias("n"))


def build_delivery_report(
    raw_df: DataFrame, cell_types: DataFrame, focal: str = Settings.focal
) -> DataFrame:
    """Combine `build_key_overlap_report`, `sample_join_keys` and cell type counts for the key columns."""
    samples = sample_join_keys(raw_df, focal).select(
        concat(lit("sample:"), "column_name").alias("section"),
        "side",
        "position",
        col("raw_value").alias("value"),
        col("side_rows").alias("n"),
    )
    overlap = build_key_overlap_report(
        normalize_listings(conform_to_listings_schema(raw_df), focal)
    )
    report = union_by_name([overlap, samples, _count_cell_kinds(cell_types, focal)])
    return report.select("section", "side", "position", *BLOCK_KEYS, "value", "n")


def _build_key_sketches(listings: DataFrame) -> DataFrame:
    """Return one row with each side's row count and a theta sketch per side and entry in `KEY_SETS`."""
    side_filters = {"focal": col("is_focal"), "comp": ~col("is_focal")}
    partial_aggs, merge_aggs = [], []
    for prefix, is_side in side_filters.items():
        partial_aggs.append(count_if(is_side).alias(f"{prefix}_rows"))
        merge_aggs.append(
            coalesce(F.sum(f"{prefix}_rows"), lit(0)).alias(f"{prefix}_rows")
        )
        for key_set, keys in KEY_SETS.items():
            name = f"{prefix}_{key_set}"
            # xxhash64 skips nulls, so also hash a null indicator for each key column.
            key_hash = xxhash64(*keys, *[col(key).isNull() for key in keys])
            partial_aggs.append(
                theta_sketch_agg(when(is_side, key_hash), _SKETCH_BITS).alias(name)
            )
            merge_aggs.append(theta_union_agg(name, _SKETCH_BITS).alias(name))
    sharded_df = listings.withColumn("shard", spark_partition_id() % _MERGE_SHARDS)
    return sharded_df.groupBy("shard").agg(*partial_aggs).agg(*merge_aggs)


def approx_key_overlap(listings: DataFrame) -> DataFrame:
    """Estimate distinct key counts for each side and their intersection in a single pass."""

    def estimate_overlap(key_set: str) -> Column:
        focal_sketch = col(f"focal_{key_set}")
        comp_sketch = col(f"comp_{key_set}")
        focal_keys = theta_sketch_estimate(focal_sketch)
        comp_keys = theta_sketch_estimate(comp_sketch)
        shared_keys = theta_sketch_estimate(
            theta_intersection(focal_sketch, comp_sketch)
        )
        return struct(
            lit(key_set).alias("key_set"),
            "focal_rows",
            "comp_rows",
            focal_keys.alias("focal_keys"),
            comp_keys.alias("comp_keys"),
            least(shared_keys, focal_keys, comp_keys).alias("shared_keys"),
        )

    return _build_key_sketches(listings).select(
        inline(array(*map(estimate_overlap, KEY_SETS)))
    )
