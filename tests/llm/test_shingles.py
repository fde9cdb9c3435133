"""Tests for the batch kernels and Spark helpers shared by the corpus operators."""

from bisect import bisect_right

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from peerprice.llm.frames import (
    annotate,
    iter_chunks,
    filter_by_annotation,
    range_index,
    text_of,
)
from peerprice.llm.shingles import hash_sets, build_shingle_sets
from tests.llm.corpus import shingles, make_df, collect_tuples, with_extra_columns

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    "abcdefgh",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=3, max_size=3), st.integers(1, 5))
def test_hashed_shingle_sets_preserve_size_and_overlap(texts, width):
    hashed = build_shingle_sets(pa.array(texts)[1:], width)
    (a, b), (expected_a, expected_b) = map(set, hashed), (
        shingles(text, width) for text in texts[1:]
    )
    assert (len(a), len(b), len(a & b)) == (
        len(expected_a),
        len(expected_b),
        len(expected_a & expected_b),
    )
    assert (len(set(hash_sets(hashed))) == 1) == (expected_a == expected_b)


def test_iter_chunks_limits_size_without_splitting_texts():
    texts = pa.array(["ab", "", "cd", "too long", "e"])
    assert [chunk.to_pylist() for chunk in iter_chunks(texts, 4)] == [
        ["ab", "", "cd"],
        ["too long"],
        ["e"],
    ]


def _with_size(rows):
    return annotate(
        rows,
        text_of("text"),
        lambda texts: [[*map(len, texts.to_pylist())]],
        "size int",
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = make_df(spark, [(b"a\xffb",)], "text binary")
    assert _with_size(docs).first()["size"] == 3


def test_filter_by_annotation_evaluates_udf_once_and_preserves_columns(spark):
    docs = with_extra_columns(make_df(spark, [(1, "long"), (2, None)]), "size")
    filtered_df = filter_by_annotation(docs, _with_size, col("size") > 0)
    assert (filtered_df.columns, collect_tuples(filtered_df)) == (
        docs.columns,
        collect_tuples(docs)[:1],
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_range_index_matches_bisect_right(spark):
    boundaries = [-(2**63), -3, 0, 4, 2**62 + 1]
    values = [-4, -3, 1, 4, 2**62, 2**63 - 1]
    df = make_df(spark, [(value,) for value in [None, *values]], "value long")
    actual = [
        index for (index,) in df.select(range_index(col("value"), boundaries)).collect()
    ]
    assert actual == [0, *(bisect_right(boundaries, value) for value in values)]
