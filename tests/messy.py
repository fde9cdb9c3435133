"""Generators for dense, dirty tables that cover each rule's edge cases. All names and values are synthetic."""

import datetime as dt
import random

from tests.support import make_change, listing, read_rows

_START = dt.datetime(2025, 9, 2, 23, 58)

# Column name -> (typical values, edge-case values).
_VALUE_POOLS = {
    "route_number": ([9001, 9001, 9002], [None, 0, -4, 2**40]),
    "departure_date": (
        [dt.date(2025, 9, 5), dt.date(2025, 9, 6)],
        [None, dt.date.min, dt.date(1970, 1, 1), dt.date(2025, 9, 23)],
    ),
    "departure_time": (
        [
            "00:15",
            "01:45:00",
            "09:55:00",
            "11:25",
            "11:26:00",
            "14:00",
            "20:30",
            "22:00:00",
            "23:30",
        ],
        [
            None,
            "",
            "09:55",
            "09:55:30",
            "9:55:00",
            " 09 : 55 ",
            "25:10",
            "-1:30",
            "9:55 PM",
            "n/a",
            "99999999:00",
        ],
    ),
    "operator_name": (
        [
            "Focal",
            "Focal",
            "Focal",
            "Alder",
            "Birch",
            "Cedar",
            "Elm Tours",
            "Fir",
            "Gum",
            "Hazel",
        ],
        [
            None,
            "",
            "focal",
            "Focal ",
            "FOCAL\u00a0",
            "elm  tours",
            "Élan",
            "élan",
            'The "Night", Bus',
        ],
    ),
    "bus_type": (
        ["AC Sleeper", "Seater (2+2)"],
        [None, "", " padded ", 'a,"b"\r\nc\rd\n', "\\", "बस 🚌", "x" * 3000],
    ),
    "srp_rank": (
        [f"{rank}/{total}" for rank in (1, 2, 4, 5, 9, 20) for total in (20, 25)],
        [
            None,
            "",
            "#3/9",
            "5/",
            "0/7",
            "30/20",
            "Promoted",
            "7/ 2/2500",
            "1030/2500",
            "99999999999/20",
            "3/99999999999",
        ],
    ),
    "is_ac": (["1.0"], [None, "1", " 1.00 ", "true", "0", "2", "1d"]),
    "is_seater": ([None], ["1.0", "1e0", "0.0"]),
    "is_sleeper": (["1.0"], [None, "+1", "yes"]),
    "weighted_average_price": (
        [
            "300",
            "425",
            "500.0",
            "500",
            "518.5",
            "575",
            "575.01",
            "649.995",
            "800",
            "1200.25",
        ],
        [
            None,
            "",
            "0",
            "0.0",
            "-90",
            "1,200",
            "₹850",
            "nan",
            "inf",
            "1e999",
            "1e3",
            " 850 ",
            ".5",
            "5.",
            "0x10",
        ],
    ),
    "total_ratings": (
        ["3.9", "4.1", "4.4", "4.4", "4.7"],
        [None, "New", "4,2", "0", "3.89", "3.895", "5.5", "90"],
    ),
    "number_of_reviews": (
        ["50", "120", "900"],
        [None, "49", "50.0", "1.2k", "-1", "0"],
    ),
    "journey_duration_min": (
        ["405", "450", "450", "495", "496"],
        [None, "7h 30m", "1d", "-60", "540.5", "700", "1e15"],
    ),
    "available_seats": (
        ["0", "7", "8", "20", "28", "29", "40"],
        [None, "Few left", "55", "-3"],
    ),
    "total_seats": (["40"], [None, "0", "n/a", "-40"]),
    "extracted_at": (
        [
            _START + dt.timedelta(days=day, seconds=second)
            for day in range(4)
            for second in (0, 1, 7, 30, 60, 120, 125)
        ],
        [
            None,
            dt.datetime.min,
            _START + dt.timedelta(days=1, microseconds=1),
            _START + dt.timedelta(hours=6, minutes=2),
        ],
    ),
}


def make_messy_listing(rng, listing_id):
    fields = {
        name: rng.choice(edge_cases if rng.random() < 0.1 else typical_values)
        for name, (typical_values, edge_cases) in _VALUE_POOLS.items()
    }
    return {"listing_id": listing_id, **fields}


def make_messy_listings(count=1500, seed=1):
    """Generate random listings, a third of which are snapshots of the same two buses."""
    rng = random.Random(seed)
    rows = [
        make_messy_listing(rng, listing_id)
        for listing_id in rng.sample(range(-count, 5 * count), count)
    ]
    for row in rows[::3]:
        row.update(
            operator_name=rng.choice(["Focal", "Alder"]),
            route_number=9001,
            departure_date=dt.date(2025, 9, 5),
            departure_time="22:00:00",
            weighted_average_price=rng.choice(["500", "500", "500", "700"]),
            extracted_at=_START + dt.timedelta(seconds=rng.randrange(600)),
        )
    return rows


def make_messy_changes(rows, count=150, seed=2):
    """Generate CDC events with timestamp ties, duplicates, reinserts after deletes and late arrivals."""
    rng = random.Random(seed)
    listing_ids = [row["listing_id"] for row in rng.sample(rows, count // 3)] + list(
        range(10**6, 10**6 + count // 10)
    )
    changes = []
    for change_id in range(count):
        change_kind = rng.choice(["insert", "update", "update", "delete", "Delete"])
        listing_id = rng.choice(listing_ids)
        row = (
            {"listing_id": listing_id}
            if change_kind == "delete"
            else make_messy_listing(rng, listing_id)
        )
        changes.append(make_change(change_id, change_kind, rng.randrange(3), row))
    return changes + rng.sample(changes, count // 10)


def make_messy_tables(sample_dir):
    """Return the sample listings, changes and fare tiers, each with dirty rows appended."""
    rows = make_messy_listings()
    zero_price_peer_rows = [
        listing(10**7, "Focal", 100, route_number=9003),
        listing(10**7 + 1, price=0, route_number=9003),
    ]
    rng = random.Random(3)
    tiers = [
        {
            "listing_id": rng.choice([row["listing_id"], 10**8]),
            "tier_name": rng.choice(["saver", "window", None]),
            "fare": rng.choice(
                [499.0, 500.0, 501.0, 800.0, 0.0, None, float("nan"), float("inf")]
            ),
            "seat_count": rng.choice([10, 10, 30, 0, -1, None]),
        }
        for row in rows[:100] * 3
    ]
    extra_rows_by_table = {
        "listings": rows + zero_price_peer_rows,
        "listing_changes": make_messy_changes(rows),
        "fare_tiers": tiers,
    }
    return {
        name: read_rows(sample_dir, name) + extra_rows
        for name, extra_rows in extra_rows_by_table.items()
    }
