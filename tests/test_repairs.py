"""Tests for repairing malformed values, using synthetic data."""

from peerprice.diagnostics.repairs import measure_repair_impact, repair_listings
from tests.support import collect_by_id, make_df, listing

REPAIR_CASES = {
    "operator_name": {" FOCAL\u00a0": "Focal", "Focal Tours": "Focal Tours"},
    "departure_time": {
        "9:55 PM": "21:55:00",
        "12:10 AM": "00:10:00",
        "12:10 PM": "12:10:00",
        " 9:05 ": "09:05:00",
        "21:45:30": "21:45:30",
        "13:10 PM": "13:10 PM",
        "n/a": "n/a",
    },
    "weighted_average_price": {
        "₹850": "850",
        "1,200.5": "1200.5",
        "1,20,000": "120000",
        "12,5": "12,5",
        None: None,
    },
    "total_ratings": {"4,2": "4.2", "New": "New"},
    "number_of_reviews": {"1.2k": "1200", "k": "k"},
    "journey_duration_min": {"7h 30m": "450", "1d": "1d"},
    "is_ac": {"true": "1.0", "2": "2"},
}


def test_repairs_only_unambiguous_values(spark):
    cases = [
        (column, *pair)
        for column, pairs in REPAIR_CASES.items()
        for pair in pairs.items()
    ]
    rows = [listing(n, **{column: raw}) for n, (column, raw, _) in enumerate(cases)]
    expected = {
        n: listing(n, **{column: repaired})
        for n, (column, _, repaired) in enumerate(cases)
    }
    assert collect_by_id(repair_listings(make_df(spark, rows))) == expected


def test_repairs_recover_listings_and_peers(spark):
    rows = [
        listing(1, "Focal", 900),
        listing(2, "focal", 900, departure_time="9:30 PM"),
        listing(3, price="₹500"),
    ]
    impact = {
        row.metric: (row.as_delivered, row.repaired)
        for row in measure_repair_impact(make_df(spark, rows)).collect()
    }
    assert impact["Total focal listings"] == (1, 2)
    assert impact["Flagged TOO HIGH"] == (0, 2)
