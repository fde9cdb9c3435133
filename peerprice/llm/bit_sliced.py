"""Exact top-k inner product search on a bit-sliced index.

Each index block stores one bitmap, or slice, for each bit of each quantised attribute, with one bit
per row. A query sums the slices using bitmap arithmetic, 64 rows per machine word, then selects the
top rows by scanning the sum from its most significant slice down. See Rinfret, O'Neil and O'Neil,
"Bit-Sliced Index Arithmetic" (SIGMOD 2001).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from peerprice.llm.arrays import ragged_from_lists

BLOCK_ROWS = 8192
BLOCK_QUERIES = 512

# Target number of bitmap words per query batch, chosen to keep the bitmaps in the CPU cache.
_WORDS_PER_BATCH = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize(
    rows: DataFrame,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `levels`, with each component quantised to `floor(scale * x)` as a long.

    Rows with a null id, a null vector or a null or non-finite component are dropped, as are all
    other columns.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < float("inf")

    valid_df = rows.where(col(id_col).isNotNull() & forall(vector_col, is_finite))
    levels = transform(
        vector_col, lambda component: floor(component.cast("double") * scale)
    )
    return valid_df.select(
        col(id_col).cast("long").alias("vec_id"), levels.alias("levels")
    )


def _to_padded_matrix(levels: pa.ChunkedArray, min_columns: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to at least `min_columns` columns."""
    vectors = ragged_from_lists(levels)
    matrix = np.zeros(
        (len(vectors), vectors.lengths.max(initial=min_columns)), np.int64
    )
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags into 64-bit words along the last axis."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _index_block(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    levels = _to_padded_matrix(rows["levels"])
    min_levels = levels.min(axis=0)
    deltas = (levels - min_levels).view(np.uint64).T
    bit_width = max(1, int(deltas.max()).bit_length())
    slices = np.stack([_pack_bitmaps(deltas >> bit & 1) for bit in range(bit_width)])
    return pa.table(
        {
            "block": pa.array(key, pa.int64()),
            "ids": [rows["vec_id"].to_numpy()],
            "floors": [min_levels],
            "slices": [slices.tobytes()],
        }
    )


def _assign_blocks(
    vectors_df: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    num_blocks = max(1, -(-vectors_df.count() // block_size))
    return (
        vectors_df.withColumn(
            block_col, pmod(xxhash64("vec_id", "levels"), lit(num_blocks))
        ),
        num_blocks,
    )


def build_index(vectors_df: DataFrame, rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Build a Parquet-compatible index with one row per block of about `rows_per_block` vectors.

    Each block stores its `ids` in ascending order, the minimum quantised level of each attribute as
    `floors`, and the `slices` of the levels relative to those minimums. Input rows are deduplicated.
    """
    assigned_df, _ = _assign_blocks(vectors_df, rows_per_block, "block")
    schema = "block long, ids array<long>, floors array<long>, slices binary"
    return assigned_df.distinct().groupBy("block").applyInArrow(_index_block, schema)


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return each query's weighted attribute sum, up to a constant, as slices from low bit to high.

    Each set bit of a weight adds the attribute's slices, shifted by that bit. A negative weight adds
    their complements, which equals subtraction up to an offset shared by all rows. Full adders reduce
    the bitmaps at each bit position three to one, and the carries propagate to the next position.
    """
    bit_width, num_attributes, num_words = slices.shape
    zero_index = 2 * num_attributes
    operands = np.concatenate(
        [slices, ~slices, np.zeros((bit_width, 1, num_words), np.uint64)], axis=1
    )
    operand_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = np.abs(weights).view(np.uint64)
    terms = defaultdict(list)
    for weight_bit in range(int(magnitudes.max()).bit_length()):
        indices = np.sort(
            np.where(magnitudes >> weight_bit & 1, operand_indices, zero_index)
        ).T
        indices = indices[indices.min(axis=1) < zero_index]
        for slice_bit in range(bit_width):
            terms[weight_bit + slice_bit].append((slice_bit, indices))

    zero = np.zeros((1, len(weights), num_words), np.uint64)
    sum_slices, carries = [], []
    while terms or carries:
        selected = [
            operands[slice_bit][indices]
            for slice_bit, indices in terms.pop(len(sum_slices), ())
        ]
        addends = np.concatenate([*selected, *carries])
        carries = []
        while len(addends) > 1:
            if len(addends) == 2:
                addends = np.concatenate([addends, zero])
            third = len(addends) // 3
            a = addends[:third]
            b = addends[third : 2 * third]
            c = addends[2 * third : 3 * third]
            carry = a & b
            a ^= b
            carry |= np.bitwise_and(a, c, out=b)
            c ^= a
            carries.append(carry)
            addends = addends[2 * third :]
        sum_slices.append(addends[0].copy() if len(addends) else zero[0])
    return sum_slices


def select_top_k_candidates(
    sum_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return per-query bitmaps of the rows confirmed in the top `k` and those tied at the cutoff."""
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bitmap in reversed(sum_slices):
        higher = tied & bitmap
        exceeds_k = np.bitwise_count(confirmed | higher).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, confirmed | higher)
        tied = np.where(exceeds_k, higher, tied & ~bitmap)
    return confirmed, tied


def _exact_scores(
    slices: np.ndarray, min_levels: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Reconstruct `rows` from the slices and return each row's inner product with its weights."""
    levels = np.tile(min_levels, (len(rows), 1))
    for bit, bitmaps in enumerate(slices.view(np.int64)):
        levels += (bitmaps[:, rows >> 6] >> (rows & 63) & 1).T << bit
    if np.abs(levels * weights.astype(float)).sum(axis=1).max(initial=0) < 2.0**62:
        return (levels * weights).sum(axis=1)
    unbounded_scores = (levels.astype(object) * weights.astype(object)).sum(axis=1)
    return unbounded_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not (block.num_rows and queries.num_rows):
        return pa.table([np.empty(0, np.int64)] * 3, column_names)
    ids = ragged_from_lists(block["ids"]).values
    min_levels = ragged_from_lists(block["floors"]).values
    num_words = -(-len(ids) // 64)
    slices = np.frombuffer(block["slices"][0].as_py(), np.uint64).reshape(
        -1, len(min_levels), num_words
    )
    query_ids = queries["vec_id"].to_numpy()
    weights = _to_padded_matrix(queries["levels"], len(min_levels))[
        :, : len(min_levels)
    ]
    batch_size = max(1, _WORDS_PER_BATCH // num_words)
    matches = []
    for start in range(0, len(query_ids), batch_size):
        sum_slices = weighted_sum(slices, weights[start : start + batch_size])
        eligible = _pack_bitmaps(ids != query_ids[start : start + batch_size, None])
        for confirmed, tied in zip(*select_top_k_candidates(sum_slices, eligible, k)):
            # Rows are sorted by id, so taking the first tied rows breaks ties by smallest id.
            matches.append(
                np.concatenate(
                    [_bitmap_to_indices(confirmed), _bitmap_to_indices(tied)[:k]]
                )[:k]
            )
    query_indices = np.repeat(np.arange(len(matches)), [len(rows) for rows in matches])
    rows = np.concatenate(matches)
    scores = _exact_scores(slices, min_levels, rows, weights[query_indices])
    return pa.table([query_ids[query_indices], ids[rows], scores], column_names)


def top_k(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    queries_per_block: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to `k` top matches per quantised query as `query_id`, `rank`, `vec_id`, `score`.

    Each pair of query block and index block (a tile) is searched independently, so neither side
    is broadcast. A query never matches its own id. Ties are broken by ascending `vec_id`.

    Shorter vectors are zero-padded, and scores are clamped to the range of a long. Identical queries
    are deduplicated, and different queries with the same id share one ranking. The result is empty
    if either input is empty.
    """
    queries_df, num_query_blocks = _assign_blocks(
        queries_df, queries_per_block, "query_block"
    )
    num_index_blocks = (index_df.agg(F.max("block")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def search_tile(block: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_block(block, queries, k)

    # Tiles are small but CPU-intensive, so fix the partition count to avoid size-based coalescing.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = ("block", "query_block")
    tiled_index_df = index_df.withColumn(
        "query_block", explode_range(num_query_blocks)
    ).repartition(num_partitions, *tile_keys)
    tiled_queries_df = (
        queries_df.distinct()
        .withColumn("block", explode_range(num_index_blocks))
        .repartition(num_partitions, *tile_keys)
    )
    tiles = tiled_index_df.groupBy(*tile_keys).cogroup(
        tiled_queries_df.groupBy(*tile_keys)
    )
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
