"""Check queries on small sets of listings against hand-calculated results."""

import datetime as dt

import pytest

from peerprice.queries.catalog import QUERIES
from tests.support import (
    DEPARTURE_DATE,
    BASE_TIMESTAMP,
    assert_same_rows,
    listing,
    write_tables,
)

PRODUCT, NINE = "AC_Sleeper", "21:00:00"
ONE_DAY = dt.timedelta(days=1)
ONE_HOUR = dt.timedelta(hours=1)

# Route 1 is 80% overpriced and route 2 is 60% underpriced. Route 3 (+22%) is unflagged only because of
# the load allowance, and route 4 (+30%) only because of the minimum gap. Route 5 has no competitor.
FIVE_ROUTE_LISTINGS = [
    listing(1, "Focal", 900, srp_rank="5/100", available_seats="32"),
    listing(2, "Alder", 400),
    listing(3, "Birch", 500, departure_time="22:30"),
    listing(4, "Cedar", 900, journey_duration_min="490", total_ratings="4.0"),
    listing(5, "Focal", 400, route_number=2, available_seats="4"),
    listing(6, "Alder", 1000, route_number=2),
    listing(7, "Birch", 1000, route_number=2),
    listing(8, "Focal", 610, route_number=3, available_seats="4"),
    listing(9, "Alder", 500, route_number=3),
    listing(10, "Focal", 260, route_number=4),
    listing(11, "Alder", 200, route_number=4),
    listing(12, "Birch", 300, route_number=4, departure_time="23:00"),
    listing(13, "Focal", 500, route_number=5),
]

# Maps each query name to a filter condition and the rows expected after filtering.
FIVE_ROUTE_CASES = {
    "headline_metrics": ("true", [(5, 8, 7, 80.0, 50.0, 26.0, 2)]),
    "price_actions": (
        "true",
        [
            (
                1,
                1,
                "TOO HIGH",
                "CRITICAL",
                "Immediate review",
                900.0,
                600.0,
                -300.0,
                9600.0,
            ),
            (
                5,
                5,
                "TOO LOW",
                "CRITICAL",
                "Immediate review",
                400.0,
                850.0,
                450.0,
                1800.0,
            ),
        ],
    ),
    "route_hotspots": (
        "route_number IN (1, 2, 5)",
        [
            (1, 1, 1, 1, 1, 0, 1, 0.5, 0.5),
            (2, 2, 1, 1, 0, 1, 1, 0.5, 1.0),
            (5, 5, 1, 0, 0, 0, 0, 0.0, 1.0),
        ],
    ),
    "demand_mismatches": (
        "true",
        [
            (
                1,
                DEPARTURE_DATE,
                NINE,
                "visible_and_empty",
                1,
                1,
                900.0,
                500.0,
                80.0,
                0.2,
            ),
            (
                2,
                DEPARTURE_DATE,
                NINE,
                "full_and_cheap",
                1,
                5,
                400.0,
                1000.0,
                -60.0,
                0.9,
            ),
        ],
    ),
    "price_position_rollup": (
        "depth < 2 OR route_number = 5",
        [
            (0, None, None, None, 5, 4, 1, 1, 26.0),
            (1, PRODUCT, None, None, 5, 4, 1, 1, 26.0),
            (2, PRODUCT, 5, None, 1, 0, 0, 0, None),
            (3, PRODUCT, 5, DEPARTURE_DATE, 1, 0, 0, 0, None),
        ],
    ),
    "tolerance_sweep": (
        "duration_tolerance = 45 OR (dep_window = 90 AND rating_window = 0.5)",
        [
            (60, 45, 0.3, 5, 4, 0),
            (60, 45, 0.5, 6, 4, 0),
            (90, 30, 0.5, 6, 4, 0),
            (90, 45, 0.3, 6, 4, 0),
            (90, 45, 0.5, 7, 4, 0),
            (90, 60, 0.5, 7, 4, 0),
            (120, 45, 0.3, 7, 4, 0),
            (120, 45, 0.5, 8, 4, 0),
        ],
    ),
    "threshold_sweep": (
        "base_pct < 20 AND min_gap > 0",
        [
            (10, 50, 3, 1, 2),
            (10, 75, 2, 1, 2),
            (10, 150, 1, 1, 2),
            (15, 50, 2, 1, 2),
            (15, 75, 1, 1, 2),
            (15, 150, 1, 1, 2),
        ],
    ),
    "rule_ablation": (
        "true",
        [
            ("standard", 1, 1, 0, 0),
            ("no_load", 2, 1, 1, 0),
            ("no_rank", 1, 1, 0, 0),
            ("flat", 2, 1, 1, 0),
            ("percent_only", 2, 1, 1, 0),
            ("mean_benchmark", 1, 1, 0, 0),
        ],
    ),
    "thin_pool_audit": (
        "true",
        [(5, 5, 2, "TOO LOW", "CRITICAL", "LOW", 2, 2, 2, False, True)],
    ),
    "rival_scorecard": (
        "true",
        [
            ("Alder", 4, 4, 4, 0.75, (200 / 260 + 500 / 610) / 2, 4),
            ("Birch", 2, 2, 2, 0.5, (500 / 900 + 2.5) / 2, 1),
            ("Cedar", 1, 1, 1, 0.0, 1.0, 0),
        ],
    ),
    "route_match_funnel": (
        "route_number IN (1, 4, 5)",
        [(1, 1, 3, 3, 3, 3, 3), (4, 1, 2, 2, 1, 1, 1), (5, 1, 0, 0, 0, 0, 0)],
    ),
    "approx_gap_quantiles": (
        "route_number = 1",
        [
            (1, "dep_min", 3, 0.0, 0.0, 90.0),
            (1, "duration", 3, 0.0, 0.0, 40.0),
            (1, "rating", 3, 0.0, 0.0, 0.4),
        ],
    ),
    "all_operator_benchmark": (
        "listing_id IN (2, 10, 12)",
        [
            (2, "Alder", 1, DEPARTURE_DATE, PRODUCT, 400.0, 3, 900.0, 4 / 9),
            (10, "Focal", 4, DEPARTURE_DATE, PRODUCT, 260.0, 1, 200.0, 1.3),
            (12, "Birch", 4, DEPARTURE_DATE, PRODUCT, 300.0, 0, None, None),
        ],
    ),
    # The three price ratios for route 1 are 4/9, 5/9 and 1.8.
    "route_price_bands": (
        "true",
        [(1, 3, 4.2 / 9, 5 / 9, 0.2 * 5 / 9 + 0.8 * 1.8, 1.0)],
    ),
    "side_counts": ("true", [("focal", 5), ("competitor", 8)]),
    "key_overlap": (
        "true",
        [(route, DEPARTURE_DATE, PRODUCT) for route in (1, 2, 3, 4)],
    ),
    "diagnose_join_keys": (
        "side = 'competitor' AND position IN (5, 8, 9)",
        [
            ("competitor", "route_number", 5, "2", "bigint", 8),
            ("competitor", "departure_date", 5, "2025-09-05", "date", 8),
            ("competitor", "departure_time", 5, NINE, "string", 8),
            ("competitor", "departure_time", 8, "23:00", "string", 8),
            ("competitor", "is_ac", 5, "1.0", "string", 8),
            ("competitor", "is_seater", 5, None, "string", 8),
            ("competitor", "is_sleeper", 5, "1.0", "string", 8),
        ],
    ),
    "diagnose_key_overlap": (
        "n IS NOT NULL OR position >= 4",
        [
            ("product", "focal", 1, None, None, PRODUCT, 5),
            ("product", "competitor", 1, None, None, PRODUCT, 8),
            ("route", "focal", 4, 4, None, None, None),
            ("route", "focal", 5, 5, None, None, None),
            ("route", "competitor", 4, 4, None, None, None),
            ("route_date", "both", 1, None, None, None, 4),
            ("route_date_product", "both", 1, None, None, None, 4),
            ("shared_key", "both", 4, 4, DEPARTURE_DATE, PRODUCT, None),
        ],
    ),
}


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name, listings, expected, where="true", **tables):
        result_df = QUERIES[name](
            spark, write_tables(tmp_path, listings=listings, **tables)
        )
        assert_same_rows(
            result_df.where(where),
            [dict(zip(result_df.columns, row)) for row in expected],
        )

    return assert_query_result


@pytest.mark.parametrize("name", FIVE_ROUTE_CASES)
def test_query_on_five_route_example(check, name):
    where, expected = FIVE_ROUTE_CASES[name]
    check(name, FIVE_ROUTE_LISTINGS, expected, where)


def test_repeated_snapshots_inflate_reported_pool_size(check):
    rows = [
        *(listing(n, "Focal") for n in (1, 2, 3)),
        listing(4, None, 400),
        listing(5, "Alder"),
    ]
    check("listing_pools", rows, [(n, 2, 2, 450.0, "LOW", 6, True) for n in (1, 2, 3)])


def test_budget_operator_lowers_benchmark(check):
    prices = {"Focal": 900, "Alder": 300, "Birch": 600, "Cedar": 700}
    rows = [listing(n, *offer) for n, offer in enumerate(prices.items())]
    check("budget_peer_audit", rows, [(0, 900.0, 3, 1, 600.0, 650.0)])


def make_longer_journey_listings(*extra_minutes):
    """Return a focal listing (id 0) and one competitor per duration offset, priced at 100 times its id."""
    competitors = enumerate(extra_minutes, 1)
    return [
        listing(0, "Focal"),
        *(
            listing(n, str(n), 100 * n, journey_duration_min=str(450 + offset))
            for n, offset in competitors
        ),
    ]


def test_nearest_peers_are_found_at_any_distance(check):
    expected = [(2, 1.0), (3, 1.0), (4, 10.0), (5, 100.0), (6, 1000.0)]
    check(
        "nearest_peers",
        make_longer_journey_listings(90_000, 45, -45, 450, 4500, 45_000),
        [
            (0, rank, n, distance, 100.0 * n)
            for rank, (n, distance) in enumerate(expected, 1)
        ],
    )


def test_widening_stops_at_first_factor_with_three_peers(check):
    check(
        "widen_until_confident",
        make_longer_journey_listings(45, 60, 90, 91),
        [(0, 2.0, 3, True, 200.0)],
    )


def test_matches_departures_across_midnight(check):
    rows = [
        listing(1, "Focal", 900, departure_time="23:30"),
        listing(2, departure_date=DEPARTURE_DATE + ONE_DAY, departure_time="00:15"),
        listing(3, departure_date=DEPARTURE_DATE + ONE_DAY, departure_time="01:01"),
        listing(4, departure_time="23:45"),
    ]
    check(
        "overnight_matches",
        rows,
        [(1, 2, 1, DEPARTURE_DATE, DEPARTURE_DATE + ONE_DAY, 45, 900.0, 500.0)],
    )


def test_seat_share_uses_latest_snapshot_per_bus(check):
    rows = [
        listing(
            1, "Focal", available_seats="10", extracted_at=BASE_TIMESTAMP + ONE_HOUR
        ),
        listing(2, "Focal", available_seats="30"),
        listing(3, total_seats="60", available_seats="50", number_of_reviews="0"),
        listing(4, "Birch", available_seats="41"),
    ]
    check(
        "market_seat_share",
        rows,
        [(1, DEPARTURE_DATE, PRODUCT, 2, 1, 100.0, 40.0, 0.4, 0.75)],
    )


def test_booking_curve_groups_by_days_to_departure(check):
    rows = [
        listing(1, price=400, available_seats="36"),
        listing(2, price=500, available_seats="28"),
        listing(
            3, price=800, available_seats="4", extracted_at=BASE_TIMESTAMP + 4 * ONE_DAY
        ),
        listing(4, extracted_at=BASE_TIMESTAMP + 5 * ONE_DAY),
    ]
    expected = [
        (1, False, 4, 2, 450.0, 0.2, 0.0, 0.5),
        (1, False, 0, 1, 800.0, 0.9, 1.0, 0.0),
    ]
    check("booking_curve", rows, expected)


def test_price_that_doubles_at_half_load_quadruples_at_full_load(check):
    snapshots = [
        ("A", 100, 40),
        ("A", 200, 20),
        ("B", 700, 20),
        ("B", 1400, 0),
        ("C", 9, 5),
        ("C", 99, 5),
    ]
    rows = [
        listing(n, *offer, available_seats=str(available))
        for n, (*offer, available) in enumerate(snapshots)
    ]
    check("load_price_slopes", rows, [(1, 2, 4, 4.0)])


def test_reports_each_no_comparables_reason(check):
    cases = {
        "missing_key": ({"route_number": None}, 0),
        "unparsed": ({"total_ratings": "New"}, 1),
        "no_market": ({"route_number": 2}, 0),
        "product": ({"is_ac": None}, 0),
        "time": ({"departure_time": "22:31"}, 1),
        "duration": ({"journey_duration_min": "496"}, 1),
        "rating": ({"total_ratings": "3.8"}, 1),
        "no_price": ({}, 1),
    }
    rows, expected = [listing(99, price=None)], []
    for n, (reason, (fields, candidate_count)) in enumerate(cases.items()):
        rows.append(listing(n, "Focal", **fields))
        expected.append(
            (n, fields.get("route_number", 1), DEPARTURE_DATE, reason, candidate_count)
        )
    check("no_comparables_reasons", rows, expected)


@pytest.mark.parametrize(
    ("name", "where", "wanted"),
    [
        ("review_gate_count", "true", [(4, 2)]),
        ("null_profile", "field = 'price'", [("competitor", "price", 4, 1, 2)]),
        (
            "daily_null_profile",
            "field = 'price'",
            [
                (BASE_TIMESTAMP.date(), "competitor", "price", 3, 1, 1),
                (None, "competitor", "price", 1, 0, 1),
            ],
        ),
        (
            "unparsed_values",
            "true",
            [("price", "9,9", 2, "1,200"), ("reviews", "9.9k", 1, "1.2k")],
        ),
    ],
)
def test_distinguishes_missing_from_unparseable_values(check, name, where, wanted):
    rows = [
        listing(1, price="1,200", number_of_reviews="50"),
        listing(2, price="10,500", number_of_reviews="49", extracted_at=None),
        listing(3, price=None, number_of_reviews="1.2k"),
        listing(4),
    ]
    check(name, rows, wanted, where)


def test_finds_conflicting_snapshots_of_same_departure(check):
    rows = [
        listing(1, price=700, extracted_at=BASE_TIMESTAMP + ONE_HOUR),
        listing(2, price=600, srp_rank="3/100"),
        listing(3, price=400, is_ac=None),
        listing(4, "Birch"),
        listing(5, "Birch"),
    ]
    check("snapshot_conflicts", rows, [(2, 3, 2, 600.0, 700.0, 400.0, 700.0)])


def test_finds_operator_name_variants(check):
    names = ["Focal", "Focal", "FOCAL\xa0", "Café", "Cafe"]
    expected = [
        ("Focal", "focal", "Focal", 2, False),
        ("FOCAL\xa0", "focal", "Focal", 1, True),
    ]
    check(
        "operator_spellings", [listing(*entry) for entry in enumerate(names)], expected
    )


def test_finds_searches_with_missing_ranks(check):
    ranks = ["1/9", "2/10", "2/10", "5/10", "12/10"]
    rows = [listing(n, srp_rank=rank) for n, rank in enumerate(ranks)]
    rows.append(listing(9, route_number=2, srp_rank="1/1"))
    check(
        "search_completeness", rows, [(1, DEPARTURE_DATE, BASE_TIMESTAMP, 10, 3, 3, 5)]
    )


def test_reconciles_fare_tiers_with_listed_price(check):
    tiers = [
        (1, 400.0, 3),
        (1, 400.0, 3),
        (1, 804.0, 1),
        (1, 9.0, 0),
        (2, 502.0, 5),
        (3, 70.0, 2),
    ]
    expected = [
        (1, 2, 4, 400.0, 804.0, 501.0, 500.0, "agrees"),
        (2, 1, 5, 502.0, 502.0, 502.0, 500.0, "differs"),
        (3, 1, 2, 70.0, 70.0, 70.0, None, "no_price"),
    ]
    tiers = [dict(zip(("listing_id", "fare", "seat_count"), tier)) for tier in tiers]
    check("reconcile_fare_tiers", [listing(1), listing(2)], expected, fare_tiers=tiers)


def test_counts_seats_sold_while_flagged(check):
    snapshots = [(300, 30), (500, 20), (900, 22), (500, 18)]
    rows = [
        listing(
            n,
            "Focal",
            price,
            available_seats=str(available),
            extracted_at=BASE_TIMESTAMP + n * ONE_HOUR,
        )
        for n, (price, available) in enumerate(snapshots)
    ]
    expected = [(1, DEPARTURE_DATE, NINE, 4, 14.0, 6600.0, 10.0, 2000.0, 4.0, 1600.0)]
    check("mispriced_sales", [*rows, listing(8, "Focal", 1), listing(9)], expected)
