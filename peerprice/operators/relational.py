"""Null-safe, skew-tolerant joins and row selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from peerprice.workspace import materialize

PAIRS_PER_SALT = 2_000_000
# Groups of up to this many rows fit comfortably in a single task.
SMALL_GROUP_ROWS = 50_000


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the scan."""
    return all_of(col(name).isNotNull() for name in columns)


def where_parsed(listings: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed fields, blocking predicate pushdown so that each is parsed only once.

    A plain `where` is pushed below the parsing, which is then re-evaluated for every field reference,
    and a file scan cannot use such a filter anyway. Use a plain `where` to filter on raw columns.
    """
    return listings.withColumn(
        "_kept", explode(when(condition, array(lit(True))))
    ).drop("_kept")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores for expensive per-row work. Spark would otherwise size tasks by bytes."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return rows.repartition(num_partitions, *keys)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, as a base for exploding lists of settings."""
    return spark.range(1, numPartitions=1).drop("id")


def select_output(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that do not exist."""
    existing = set(rows.columns)
    return rows.select(*[name for name in columns if name in existing])


def block_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Adaptive query execution splits skewed partitions and broadcasts a side that is small enough.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    join_condition = all_of(
        key_conditions if condition is None else [*key_conditions, condition]
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def salt_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    pairs_per_salt: int = PAIRS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides of a join to distribute hot keys across tasks.

    Each left row gets one salt, hashed from `row_id`; each right row is replicated to all salts of its key.
    Adaptive query execution detects skew by input size, so it misses joins with a high fan-out.
    Both sides are counted first, so materialize them if they are expensive to compute.
    """
    all_keys = union_by_name(
        [left.select(*keys, lit(1).alias("_left")), right.select(*keys)]
    )
    left_count = count("_left")
    right_count = count_if(col("_left").isNull())
    required_salts = least(
        left_count, ceil(left_count / pairs_per_salt * right_count)
    ).alias("salts")
    hot_keys = materialize(
        all_keys.groupBy(*keys).agg(required_salts).where(col("salts") > 1), "hot-keys"
    )
    if hot_keys.isEmpty():
        return left.withColumn("salt", lit(0)), right.withColumn("salt", lit(0))
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            block_join(df, hot_keys, keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    return (
        add_salt(left, pmod(xxhash64(row_id), num_salts)),
        add_salt(right, explode(sequence(lit(0), num_salts - 1))),
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and of large groups (None if absent). Costs an extra scan of the keys."""
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    large_groups = materialize(
        group_sizes.where(col("_rows") > SMALL_GROUP_ROWS), "large-groups"
    )
    if large_groups.isEmpty():
        return rows, None
    large_keys = broadcast(large_groups)
    return block_join(rows, large_keys, keys, "left_anti"), block_join(
        rows, large_keys, keys, "left_semi"
    )


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    *aggregates: Column,
    last: bool = False,
) -> DataFrame:
    """Return each group's row with the minimum `order` (the maximum if `last`), plus any `aggregates`.

    This uses an aggregate rather than a window, so each task emits one row per group regardless of
    how many it reads.
    """
    row_struct = struct(*[name for name in rows.columns if name not in keys])
    selected_row = (max_by if last else min_by)(row_struct, order).alias("_chosen")
    aggregated = rows.groupBy(*keys).agg(selected_row, *aggregates)
    return aggregated.select(
        *["_chosen.*" if name == "_chosen" else name for name in aggregated.columns]
    )


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows by `order`, overall or per `by` group, numbered from 1 in `position`.

    Each task limits its rows to `n` per group before the shuffle.
    """
    candidates = rows if by else rows.orderBy(*order).limit(n)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("position", position).where(col("position") <= n)
