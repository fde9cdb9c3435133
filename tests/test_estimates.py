"""Tests that sketch-based estimates stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from peerprice.diagnostics.keys import approx_key_overlap
from peerprice.queries import analysis, diagnosis
from tests.support import collect_by_id, run_reference_query, collect_dicts


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir"])
def test_market_price_quantiles_are_within_one_percent_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    prices = defaultdict(list)
    for row in run_reference_query("normalize_listings", data_dir):
        if (
            not row["is_focal"]
            and row["route_number"] is not None
            and (row["price"] or 0) > 0
            and (row["reviews"] or 0) >= 50
        ):
            for route in (row["route_number"], None):
                prices[row["product"], route].append(row["price"])
    estimates = collect_dicts(analysis.approx_market_prices(spark, data_dir))
    assert len(estimates) == len(prices)
    for row in estimates:
        group_prices = np.array(prices[row["product"], row["route_number"]])
        assert (row["price_count"], row["min_price"], row["max_price"]) == (
            len(group_prices),
            group_prices.min(),
            group_prices.max(),
        )
        for name, probability in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert (
                np.mean(group_prices <= row[name]) >= probability - 0.01
                and np.mean(group_prices < row[name]) <= probability + 0.01
            )


def test_low_cardinality_key_counts_are_exact_and_include_nulls(spark, messy_dir):
    listings = run_reference_query("normalize_listings", messy_dir)
    estimates = collect_by_id(diagnosis.approx_key_overlap(spark, messy_dir), "key_set")
    for key_length, key_set in enumerate(
        ["route", "route_date", "route_date_product"], 1
    ):
        focal_keys, comp_keys = (
            [
                (row["route_number"], row["departure_date"], row["product"])[
                    :key_length
                ]
                for row in listings
                if row["is_focal"] == is_focal
            ]
            for is_focal in (True, False)
        )
        expected = [
            len(focal_keys),
            len(comp_keys),
            len(set(focal_keys)),
            len(set(comp_keys)),
            len(set(focal_keys) & set(comp_keys)),
        ]
        assert list(estimates[key_set].values())[1:] == expected


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    listings_df = spark.range(500_000).selectExpr(
        "id < 200000 AS is_focal",
        "IF(id < 200000, id, id - 50000) AS route_number",
        "CAST(NULL AS DATE) AS departure_date",
        "'AC_Seater' AS product",
    )
    estimates, estimates_with_duplicates = (
        approx_key_overlap(df)
        .select("focal_keys", "comp_keys", "shared_keys")
        .collect()
        for df in (listings_df, listings_df.union(listings_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert all(
        tuple(row) == pytest.approx((200_000, 300_000, 50_000), rel=0.05)
        for row in estimates
    )
