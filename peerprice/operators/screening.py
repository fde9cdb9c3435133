"""Join a large table to a key lookup, using a broadcast or Bloom filter to avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from peerprice.operators.relational import block_join

BROADCAST_KEYS = 250_000

# Maximum number of 64-bit words in the Bloom filter, stored as one row per word.
FILTER_WORDS = 1 << 20
# Bit offsets into a key's hash. Each selects one bit of the key's filter word.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches in `lookup`, without shuffling them.

    The broadcast Bloom filter has a bounded size, so a larger lookup produces more false positives.
    """
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BLOOM_BIT_OFFSETS
    ]
    bits = [call_function("shiftleft", one, position) for position in bit_positions]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def bloom_filtered_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, semi or anti `block_join` against a narrow lookup table that is cheap to read.

    A small lookup is broadcast. A large one uses a shuffle join, but only with the candidate rows
    from `split_by_bloom_filter`. The result is the same either way.
    """
    if lookup.count() <= BROADCAST_KEYS:
        return block_join(rows, broadcast(lookup), keys, how, condition)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    joined = block_join(candidates, lookup, keys, how, condition)
    return joined.unionByName(unmatched) if how == "left_anti" else joined
