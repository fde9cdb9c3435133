"""Stable shard assignment with jump consistent hashing, using only native Spark expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). No hash ring or
lookup table is needed. Adding a shard to `n` existing shards moves 1 / (n + 1) of the keys, all of
them to the new shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from peerprice.files import writer_with_success_marker, replace_folder

# Approximate number of buckets used to number slots. Only one offset per bucket is broadcast.
SLOT_BUCKETS = 1 << 16
MAX_NUMBERED_SHARDS = 1 << 20

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1
# A key takes about ln(num_shards) jumps. The probability of reaching this limit is below 1e-30 for any shard count.
_MAX_JUMPS = 96


def _next_lcg_state(state: Column) -> Column:
    """Compute `state * _LCG_MULTIPLIER + 1` modulo 2**64 in 32-bit halves, since ANSI arithmetic does not wrap.

    Both halves of the multiplier are treated as signed, so no product overflows a long.
    """
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    state_high = shiftrightunsigned(state, 32)
    state_low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = state_low * multiplier_low + 1
    result_high = (
        (state_high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + (state_low * multiplier_high).bitwiseAND(_LOW_32_BITS_MASK)
        + shiftright(result_low, 32)
    )
    return shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards - 1`, exactly matching the paper's algorithm."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("shards must be a positive 32-bit integer")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        stride = float(1 << 31) / (shiftrightunsigned(acc["state"], 33) + 1)
        target = floor((acc["target"] + 1) * stride)
        next_acc = make_accumulator(
            _next_lcg_state(acc["state"]), acc["target"], target
        )
        return when(acc["target"] < num_shards, next_acc).otherwise(acc)

    zero = lit(0).cast("long")
    iterations = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        iterations, make_accumulator(_next_lcg_state(key), zero, zero), jump
    )["shard"].cast("int")


def get_shard_id(key: Column | str, num_shards: int) -> Column:
    """Return the shard id for a key of any type. Equal keys map to the same shard, as do all null keys.

    The key is hashed as a string, so widening an integer column does not change shard assignments.
    """
    key_col = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key_col.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add `shard`, determined only by `key`, and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of `row_id`, giving each shard a deterministic pseudorandom read order.
    Rows are numbered within buckets and offset by the row counts of the shard's preceding buckets, so
    no task holds a whole shard, even with a heavily skewed key such as a dominant source.

    Rows with a duplicate or null `row_id` get consecutive slots in unspecified order. Existing `shard`
    and `slot` columns are replaced and all others are preserved. Empty input produces empty output.
    """
    if num_shards > MAX_NUMBERED_SHARDS:
        raise ValueError(
            f"slots can be numbered in at most {MAX_NUMBERED_SHARDS} shards"
        )
    bucket_col, offset_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("part", "first")
    )
    shard = get_shard_id(key, num_shards)
    bucket_bits = max(1, (SLOT_BUCKETS // num_shards).bit_length() - 1)
    sort_key = xxhash64(lit("slot"), col(row_id).cast("string"))
    bucketed = df.select(
        "*",
        (
            shiftleft(shard, bucket_bits)
            + shiftrightunsigned(sort_key, 64 - bucket_bits)
        ).alias(bucket_col),
    )
    bucket_shard = shiftright(bucket_col, bucket_bits).cast("int")
    preceding_count = F.sum("count").over(
        Window.partitionBy(bucket_shard).orderBy(bucket_col)
    ) - col("count")
    offsets = (
        bucketed.groupBy(bucket_col)
        .count()
        .select(bucket_col, preceding_count.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(sort_key, row_id)
    )
    numbered = bucketed.join(broadcast(offsets), bucket_col).withColumn(
        offset_col, col(offset_col) + row_number - 1
    )
    return (
        numbered.drop("shard", "slot")
        .select("*", bucket_shard.alias("shard"), col(offset_col).alias("slot"))
        .drop(bucket_col, offset_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write rows as Parquet, partitioned by `shard` and sorted by `slot` across each shard's files.

    All rows and columns are written, including nulls and duplicates. Empty shards get no directory.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    replace_folder(
        sharded.sparkSession,
        output_dir,
        writer_with_success_marker(ordered).partitionBy("shard").parquet,
    )
