"""Tests that the as-of benchmark links snapshots in one shuffle, except in skewed markets."""

import datetime as dt

import pytest

from peerprice.analytics.timelines import asof_peer_prices
from peerprice.operators import relational
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    run_reference_query,
    listing,
    make_normalized_df,
)
from tests.write_plans import extract_shuffle_keys, watched_writes


@pytest.mark.parametrize(("is_crowded", "shuffles"), [(False, 1), (True, 4)])
def test_shuffle_count_when_linking_snapshots_across_products(
    spark, monkeypatch, is_crowded, shuffles
):
    if is_crowded:
        monkeypatch.setattr(relational, "SMALL_GROUP_ROWS", 15)
    rows = [
        listing(
            n,
            "Rival" if n % 3 else "Focal",
            300 + n,
            route_number=1 + (n < 15) + (n == 1),
        )
        | {
            "extracted_at": BASE_TIMESTAMP + dt.timedelta(hours=n // 2),
            "is_ac": None if n % 6 == 5 else "1.0",
        }
        for n in range(60)
    ]
    with watched_writes() as plans:
        actual_df = asof_peer_prices(make_normalized_df(spark, rows))
    assert (
        sum("operator_name" in keys for keys in extract_shuffle_keys("\n".join(plans)))
        == shuffles
    )
    assert_same_rows(actual_df, run_reference_query("asof_peer_prices", listings=rows))
