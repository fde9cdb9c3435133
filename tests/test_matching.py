"""Tests for matching, peer pools and demand context using handwritten cases."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerprice.config import MatchRules
from peerprice.operators.context import demand_context
from peerprice.operators.flags import flag_listings
from peerprice.operators.matching import band_join, match_comparables
from peerprice.operators.normalize import normalize_listings
from peerprice.operators.offers import select_best_offers
from peerprice.operators.peers import peer_stats
from tests.messy import make_messy_listings
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_df,
    listing,
    make_normalized_df,
    collect_dicts,
)

# Each case is (focal row overrides, competitor row overrides, whether a match is expected).
MATCH_CASES = {
    "90 minutes apart": ({}, {"departure_time": "22:30"}, True),
    "91 minutes apart": ({}, {"departure_time": "19:29"}, False),
    "45 minutes longer": ({}, {"journey_duration_min": "495"}, True),
    "46 minutes shorter": ({}, {"journey_duration_min": "404"}, False),
    "half a star apart": ({}, {"total_ratings": "3.9"}, True),
    "just over half a star apart": ({}, {"total_ratings": "3.89"}, False),
    "across midnight": (
        {"departure_time": "23:30"},
        {"departure_time": "00:15"},
        False,
    ),
    "no time": ({"departure_time": None}, {"departure_time": None}, False),
    "no duration": ({"journey_duration_min": None}, {}, False),
    "no rating": ({}, {"total_ratings": "New"}, False),
    "50 reviews": ({}, {"number_of_reviews": "50"}, True),
    "49 reviews": ({}, {"number_of_reviews": "49"}, False),
    "focal without reviews": ({"number_of_reviews": "0"}, {}, True),
    "unnamed operator": ({}, {"operator_name": None}, True),
    "misspelt focal operator": ({}, {"operator_name": "focal"}, True),
    "other product": ({}, {"is_ac": None}, False),
    "both of unknown product": ({"is_sleeper": None}, {"is_sleeper": None}, True),
    "other date": ({}, {"departure_date": dt.date(2025, 9, 6)}, False),
    "both without a date": ({"departure_date": None}, {"departure_date": None}, True),
    "no prices": (
        {"weighted_average_price": None},
        {"weighted_average_price": "Sold out"},
        True,
    ),
}


def test_match_thresholds_are_inclusive_and_null_gaps_do_not_match(spark):
    rows = []
    for route, (focal_overrides, competitor_overrides, _) in enumerate(
        MATCH_CASES.values()
    ):
        rows += [
            listing(route, "Focal", route_number=route, **focal_overrides),
            listing(100 + route, route_number=route, **competitor_overrides),
        ]
    matched = collect_by_id(match_comparables(make_normalized_df(spark, rows)))
    assert {name: route in matched for route, name in enumerate(MATCH_CASES)} == {
        name: case[2] for name, case in MATCH_CASES.items()
    }


def test_review_count_filter_runs_before_snapshot_deduplication(spark):
    rows = [
        listing(1, srp_rank="1/9", number_of_reviews="10"),
        listing(2, srp_rank="Promoted"),
        listing(4, srp_rank="2/9"),
        listing(3, srp_rank="2/9"),
    ]
    assert list(collect_by_id(select_best_offers(make_normalized_df(spark, rows)))) == [
        3
    ]


def test_offers_for_same_departure_are_deduplicated_across_products(spark):
    seater = {"is_seater": "1.0", "is_sleeper": None}
    rows = [
        listing(1, "Focal", **seater),
        listing(2, srp_rank="1/9"),
        listing(3, srp_rank="2/9", **seater),
    ]
    assert match_comparables(make_normalized_df(spark, rows)).isEmpty()


def test_select_best_offers_is_idempotent(spark):
    offers_df = select_best_offers(make_normalized_df(spark, make_messy_listings(300)))
    assert_same_rows(select_best_offers(offers_df), collect_dicts(offers_df))


def test_focal_operator_is_configurable(spark):
    listings_df = normalize_listings(
        make_df(spark, [listing(1, "Focal"), listing(2, "Alder")]), focal="Alder"
    )
    assert match_comparables(listings_df).select(
        "listing_id", "comp_operator"
    ).collect() == [(2, "Focal")]


def test_focal_snapshots_increase_shared_but_not_per_listing_pool_size(spark):
    rows = [listing(n, "Focal") for n in (1, 2, 3)] + [
        listing(4, "A", 400),
        listing(5, "B", 600),
        listing(6, "C", None),
    ]
    pairs_df = match_comparables(make_normalized_df(spark, rows))
    assert pairs_df.count() == 9
    assert peer_stats(pairs_df).select(
        "pool_size", "peer_median", "peer_min", "peer_max"
    ).collect() == [(6, 500, 400, 600)]
    assert [
        row["pool_size"] for row in collect_dicts(peer_stats(pairs_df, ["listing_id"]))
    ] == [2, 2, 2]


def test_listing_with_null_route_has_matches_but_no_peer_pool(spark):
    listings_df = make_normalized_df(
        spark, [listing(1, "Focal", route_number=None), listing(2, route_number=None)]
    )
    assert match_comparables(listings_df).count() == 1
    assert flag_listings(listings_df).select("pool_size", "flag").collect() == [
        (0, "NO COMPARABLES")
    ]


def test_zero_peer_price_gives_infinite_price_diff_pct(spark):
    flags_df = flag_listings(
        make_normalized_df(spark, [listing(1, "Focal", 100), listing(2, price=0)])
    )
    assert flags_df.select("price_diff_pct", "direction", "severity").collect() == [
        (math.inf, "TOO HIGH", "CRITICAL")
    ]


def test_departures_in_same_minute_share_demand_context(spark):
    rows = [
        listing(1, "Focal", departure_time="09:55:00"),
        listing(2, "Focal", departure_time="09:55:30"),
    ]
    context_df = demand_context(make_normalized_df(spark, rows)).select(
        "listing_id", "context_id"
    )
    assert sorted(context_df.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_rank_cutoff_uses_first_ranked_listing_in_market(spark):
    ranks = {1: "Promoted", 2: "20/100", 3: "21/100", 4: "30/200"}
    rows = [
        listing(n, "Focal", departure_time=f"0{n}:00", srp_rank=rank)
        for n, rank in ranks.items()
    ]
    context = collect_by_id(demand_context(make_normalized_df(spark, rows)))
    assert {row["rank_cutoff"] for row in context.values()} == {20}
    assert [n for n in ranks if context[n]["is_top_rank"]] == [2]


def test_negative_tolerance_is_rejected():
    with pytest.raises(ValueError, match="duration"):
        MatchRules(duration_tolerance=-1)


points = st.lists(
    st.tuples(
        st.sampled_from([1, None]),
        st.integers(-4, 8).map(lambda step: step * 45)
        | st.sampled_from([None, 91, -(2**31), 2**31 - 1]),
        st.integers(-3, 6).map(lambda step: step * 22.5)
        | st.sampled_from([None, 0.1, 45.1, 1e300, -1e308]),
        st.sampled_from([3.9, 3.895, 4.1, 4.4, None]),
    ),
    min_size=20,
    max_size=40,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    points,
    st.sampled_from([0, 45, 90]),
    st.sampled_from([0, 22.5, 45]),
    st.integers(1, 3),
)
def test_band_join_matches_brute_force(
    spark, rows, departure_tolerance, duration_tolerance, num_axes
):
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "n int, key int, dep_min int, duration double, rating double",
    )
    result_df = band_join(
        df,
        df,
        MatchRules(departure_tolerance, duration_tolerance).tolerances,
        ["key"],
        num_axes,
    ).select("n", "comp_n")
    expected = [
        (i, j)
        for i, a in enumerate(rows)
        for j, b in enumerate(rows)
        if a[0] == b[0] and None not in a[1:] + b[1:]
        if abs(a[1] - b[1]) <= departure_tolerance
        and abs(a[2] - b[2]) <= duration_tolerance
        and np.round(abs(a[3] - b[3]), 2) <= 0.5
    ]
    assert sorted(result_df.collect()) == expected
