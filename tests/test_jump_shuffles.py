"""Tests that price jump detection shuffles observations only once, except in skewed markets."""

import datetime as dt

import pytest

from peerprice.operators import relational
from peerprice.streaming import alerts
from peerprice.streaming.feeds import Feed
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    run_reference_query,
    listing,
    write_rows,
)
from tests.write_plans import extract_shuffle_keys, watched_writes


@pytest.mark.parametrize("is_crowded", [False, True])
def test_only_skewed_markets_are_shuffled_by_time_bucket(
    spark, tmp_path, monkeypatch, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(relational, "SMALL_GROUP_ROWS", 15)
    rows = [
        listing(n, price=300 + n * n % 7 * 60, route_number=1 + (n < 10))
        | {"extracted_at": BASE_TIMESTAMP + dt.timedelta(seconds=n * 7 % 23 * 15)}
        for n in range(40)
    ]
    write_rows(tmp_path / "feed/1.parquet", rows)
    with watched_writes() as plans:
        alerts.stream_price_jumps(
            spark, Feed(str(tmp_path / "feed")), str(tmp_path)
        ).awaitTermination()
    shuffle_keys = " ".join(extract_shuffle_keys("\n".join(plans)))
    assert ("_slice" in shuffle_keys, "moment" in shuffle_keys) == (
        is_crowded,
        is_crowded,
    )
    expected = run_reference_query("stream_price_jumps", listings=rows)
    assert_same_rows(
        alerts.price_jumps_table(spark, str(tmp_path)).read().select(*expected[0]),
        expected,
    )
