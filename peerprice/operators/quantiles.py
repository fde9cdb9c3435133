"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    greatest,
    lit,
    log1p,
    rint,
    signum,
    when,
)

from peerprice.operators.relational import block_join, split_by_group_size

# Values are bucketed on a logarithmic scale. A bucket's relative width is about 1 / _RESOLUTION.
_RESOLUTION = 4096


def _quantile_position(total: Column, fraction: float, interpolate: bool) -> Column:
    """Return the zero-based position of a quantile among `total` sorted values."""
    return (
        (total - 1) * fraction
        if interpolate
        else greatest(ceil(total * fraction) - 1, lit(0))
    )


def _holds(index: Column) -> Column:
    return (col("_before") <= index) & (index < col("_before") + col("_weight"))


def _value_at(position: Column) -> Column:
    lower = F.max(when(_holds(floor(position)), col("_value")))
    upper = F.max(when(_holds(ceil(position)), col("_value")))
    upper_weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def _preceding_weight(order: str, *partition_cols: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_weight").over(preceding_window), lit(0))


def _with_cumulative_weight(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add the cumulative weight of the group's preceding rows (`_before`) and its total weight (`_total`)."""
    total = F.sum("_weight").over(Window.partitionBy(*keys))
    return rows.withColumns(
        {"_before": _preceding_weight(order, *keys), "_total": total}
    )


def _with_bucketed_cumulative_weight(
    values: DataFrame, keys: Sequence[str], positions: Iterable[Column]
) -> DataFrame:
    """Return the distinct values in buckets containing any of `positions`, with group-wide cumulative weights."""
    counts = (
        values.groupBy(*keys, "_value")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_bucket",
            rint(signum("_value") * log1p(F.abs("_value")) * _RESOLUTION) + 0.0,
        )
    )
    indexes = array(
        *[round_fn(position) for position in positions for round_fn in (floor, ceil)]
    )
    buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_weight").alias("_weight"))
        .transform(_with_cumulative_weight, keys, "_bucket")
        .where(exists(indexes, _holds))
        .drop("_weight")
    )
    return block_join(counts, buckets, (*keys, "_bucket")).withColumn(
        "_before", col("_before") + _preceding_weight("_value", *keys, "_bucket")
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
    interpolate: bool = True,
    mostly_small: bool = False,
) -> DataFrame:
    """Return one row per group with a non-null `value_col`, with a quantile column for each named fraction.

    Rows are weighted by `weight`. Quantiles are interpolated linearly between adjacent values.
    Without `interpolate`, each is the smallest value with that fraction of the group at or below it.

    The built-in `percentile` holds all distinct values of a group in one task's memory. This function
    counts values in narrow buckets and sorts only the few buckets that contain a quantile.
    Bucketing does not help small groups, so with `mostly_small`, group sizes are computed first and
    small groups are fully sorted after a single shuffle. The result is the same either way.
    """
    numeric_value = col(value_col).cast("double") + 0.0
    frequency = col(weight) if weight else lit(1)
    positions = {
        name: _quantile_position(col("_total"), fraction, interpolate)
        for name, fraction in fractions.items()
    }

    def select_values(df: DataFrame) -> DataFrame:
        return df.where(numeric_value.isNotNull()).select(
            *keys, numeric_value.alias("_value"), frequency.alias("_weight")
        )

    def aggregate_quantiles(cumulative_df: DataFrame) -> DataFrame:
        return cumulative_df.groupBy(*keys).agg(
            *[_value_at(position).alias(name) for name, position in positions.items()]
        )

    def compute_bucketed_quantiles(df: DataFrame) -> DataFrame:
        return aggregate_quantiles(
            _with_bucketed_cumulative_weight(
                select_values(df), keys, positions.values()
            )
        )

    if not mostly_small:
        return compute_bucketed_quantiles(rows)
    small_groups, large_groups = split_by_group_size(rows, keys)
    small_quantiles = aggregate_quantiles(
        _with_cumulative_weight(select_values(small_groups), keys, "_value")
    )
    return (
        small_quantiles
        if large_groups is None
        else small_quantiles.unionByName(compute_bucketed_quantiles(large_groups))
    )
