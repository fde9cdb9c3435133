"""Running totals and lag/lead over sequences that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from peerprice.functions.dates import epoch_seconds
from peerprice.workspace import materialize


def add_running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total, including the current row, for each named integer amount.

    The data is range-partitioned by `order`, which must have no ties. Each partition is summed in its
    own task and offset by the preceding partitions' totals, collected as one row per shuffle partition.
    """
    partitioned = (
        df.withColumns(dict(amounts))
        .repartitionByRange(*order)
        .withColumn("_range", spark_partition_id())
    )
    partitioned = materialize(partitioned, "ranges")
    partition_sums = {
        row["_range"]: row
        for row in partitioned.groupBy("_range")
        .agg(*[F.sum(n).alias(n) for n in amounts])
        .collect()
    }
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        subtotals = [
            partition_sums[index][name] if index in partition_sums else 0
            for index in range(max(partition_sums, default=0))
        ]
        return (
            F.sum(name).over(running_window)
            + lit([0, *accumulate(subtotals)])[col("_range")]
        )

    return partitioned.withColumns(
        {name: build_running_total(name) for name in amounts}
    ).drop("_range")


def time_bucket(time_col: str) -> Column:
    """The minute of a timestamp: the piece of a timeline that one task handles."""
    return floor(epoch_seconds(col(time_col)) / 60)


def with_lag_or_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    value: Column,
    later: bool,
) -> DataFrame:
    """Add `output_col` with the lag of `value` (the lead if `later`) per key, ordered by `time_col`.

    Timestamps must be unique within a key, and values non-null. The window first runs within one-minute
    buckets. Only each bucket's first and last rows then share a task, to fill values across boundaries.
    """
    offset_fn = lead if later else lag
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    is_interior = (
        lag(time_col).over(bucket_window).isNotNull()
        & lead(time_col).over(bucket_window).isNotNull()
    )
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(time_col)
    return (
        df.withColumn("_slice", time_bucket(time_col))
        .withColumns(
            {
                output_col: offset_fn(value).over(bucket_window),
                "_inner_slice": when(is_interior, col("_slice")),
            }
        )
        .withColumn(
            output_col, coalesce(output_col, offset_fn(value).over(boundary_window))
        )
        .drop("_slice", "_inner_slice")
    )
