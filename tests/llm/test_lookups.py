"""Tests that ID lookup joins return the same rows with the broadcast and Bloom filter strategies."""

from collections import Counter

import pytest

from peerprice.llm import frames, lookups
from tests.llm.corpus import make_df


@pytest.mark.parametrize(("broadcast_rows", "words"), [(1000, 64), (-1, 64), (-1, 1)])
def test_all_join_strategies_match_reference_join(
    spark, monkeypatch, broadcast_rows, words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    rows = [(n, f"text {n}") for n in [*range(-200, 200), 7, 8, None]]
    value_by_id = {n: 2 * n for n in range(-210, 210, 7)}
    docs = make_df(spark, rows)
    ids = make_df(spark, [*value_by_id.items(), (None, 1)], "doc_id int, mark int")
    expected_semi_join = Counter(
        row for row in rows if row[0] is None or row[0] in value_by_id
    )
    assert (
        Counter(
            map(tuple, lookups.semi_join_ids(docs, ids.union(ids), "doc_id").collect())
        )
        == expected_semi_join
    )
    expected_left_join = Counter((*row, value_by_id.get(row[0])) for row in rows)
    assert (
        Counter(map(tuple, lookups.left_join_lookup(docs, ids, "doc_id").collect()))
        == expected_left_join
    )
    assert lookups.left_join_lookup(docs, ids.limit(0), "doc_id").count() == len(rows)


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates, unmatched = lookups.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    )
    assert 10_000 <= candidates.count() == 100_000 - unmatched.count() < 10_100
