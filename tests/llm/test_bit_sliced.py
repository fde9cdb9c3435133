"""Test top-k search on the bit-sliced index against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from peerprice.llm import queries
from peerprice.llm.bit_sliced import build_index, quantize, top_k, weighted_sum
from peerprice.llm.definitions import NEAREST_EMBEDDINGS_SQL
from tests.llm.corpus import (
    run_duckdb_query,
    make_df,
    collect_tuples,
    with_extra_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, k, block_rows=8192, block_queries=512):
    vectors = quantize(
        with_extra_columns(
            make_df(spark, rows, VECTOR_SCHEMA), "levels", "block", "score"
        )
    )
    return sorted(
        collect_tuples(
            top_k(build_index(vectors, block_rows), vectors, k, block_queries)
        )
    )


def brute_force_top_k(rows, k):
    quantized = {
        row_id: [math.floor(256 * x) for x in vector] for row_id, vector in rows
    }
    result = []
    for query_id, weights in sorted(quantized.items()):
        neg_scores = [
            (-sum(map(int.__mul__, weights, row)), i)
            for i, row in quantized.items()
            if i != query_id
        ]
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return result


def test_weighted_sum_matches_inner_products_up_to_constant_offset():
    rng = np.random.default_rng(0)
    levels = rng.integers(0, 32, (7, 128))
    weights = rng.integers(-300, 300, (5, 7))
    slices = np.stack(
        [np.packbits(levels >> bit & 1, axis=1).view(np.uint64) for bit in range(5)]
    )
    bits = [
        np.unpackbits(bit_slice.view(np.uint8), axis=1)
        for bit_slice in weighted_sum(slices, weights)
    ]
    offsets = (
        sum(bit.astype(int) << position for position, bit in enumerate(bits))
        - weights @ levels
    )
    assert (offsets == offsets[:, :1]).all()


@pytest.mark.parametrize(
    "reach", [0.006, 1.0, 3000.0], ids=["many ties", "unit", "wide"]
)
def test_multi_block_search_matches_brute_force(spark, reach):
    rng = random.Random(1)
    rows = [
        (3 * n - 90, [rng.uniform(-reach, reach) for _ in range(4)]) for n in range(230)
    ]
    assert search(
        spark, rows, 5, block_rows=70, block_queries=100
    ) == brute_force_top_k(rows, 5)


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [0.5, -0.5]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [0.25] * 3000),
        (5, [0.5, -0.5]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    assert search(
        spark, valid_rows * 2 + invalid_rows, 9, block_rows=3
    ) == brute_force_top_k(valid_rows, 9)


def test_score_saturates_on_long_overflow(spark):
    assert search(spark, [(1, [1e30]), (2, [-1e30])], 1) == [
        (1, 1, 2, -(2**63)),
        (2, 1, 1, -(2**63)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_empty_without_candidates(spark, rows):
    assert search(spark, rows, 5) == []


def test_nearest_embeddings_match_reference_sql(spark, small_dir):
    actual = sorted(collect_tuples(queries.nearest_embeddings(spark, small_dir)))
    assert actual == run_duckdb_query(NEAREST_EMBEDDINGS_SQL, small_dir, "embeddings")
