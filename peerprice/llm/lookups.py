"""Joins between wide rows, such as texts, and a materialised table with a subset of their ids.

A small table is broadcast. A larger one uses a shuffle join, but only with the rows that pass a
broadcast Bloom filter of its ids. The filter has a fixed size, so more ids raise its false positive
rate but do not change the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from peerprice.llm.frames import is_broadcastable
from peerprice.operators.relational import union_by_name

# Maximum number of 64-bit words in the Bloom filter, which stores one word per row.
FILTER_WORDS = 1 << 20


def _word_and_bit(value: Column) -> tuple[Column, Column]:
    hashed = xxhash64(value)
    return pmod(shiftright(hashed, 6), lit(FILTER_WORDS)), hashed.bitwiseAND(63).cast(
        "int"
    )


def split_by_bloom_filter(
    rows: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `ids`, without shuffling `rows`."""
    word_col, mask_col = (f"{name}_{uuid.uuid4().hex}" for name in ("number", "mask"))
    word, bit = _word_and_bit(col(key).try_cast(rows.schema[key].dataType))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bloom_filter = ids.groupBy(word.alias(word_col)).agg(
        bit_or(bit_mask).alias(mask_col)
    )
    word, bit = _word_and_bit(col(key))
    probed = rows.join(broadcast(bloom_filter), word == col(word_col), "left")
    is_set = getbit(mask_col, bit).eqNullSafe(1)
    return probed.where(is_set).drop(word_col, mask_col), probed.where(~is_set).drop(
        word_col, mask_col
    )


def semi_join_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `ids`, using a null-safe left semi join."""
    key_alias = f"listed_{uuid.uuid4().hex}"
    aliased_ids = ids.select(col(key).alias(key_alias))
    join_condition = col(key).eqNullSafe(col(key_alias))
    if is_broadcastable(ids):
        return rows.join(broadcast(aliased_ids), join_condition, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, ids, key)
    return candidates.join(aliased_ids, join_condition, "left_semi")


def left_join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `rows` on `key` to a lookup table of a few numeric columns. Null keys never match."""
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, "left")
    candidates, unmatched = split_by_bloom_filter(rows, lookup, key)
    return union_by_name([candidates.join(lookup, key, "left"), unmatched])
