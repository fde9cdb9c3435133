"""Data skew tests using one market searched 60,000 times within a few hours.

A naive join of its focal and competitor snapshots would produce about 7 billion rows.
"""

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from peerprice.analytics import market
from peerprice.analytics.neighbours import competitive_sets
from peerprice.analytics.timelines import asof_peer_prices, build_price_periods
from peerprice.diagnostics import funnel
from peerprice.operators import matching, relational
from peerprice.operators.flags import flag_listings
from peerprice.operators.matching import match_comparables
from peerprice.operators.normalize import normalize_listings
from peerprice.queries.catalog import QUERIES
from peerprice.streaming.alerts import find_new_undercuts
from peerprice.workspace import materialize
from tests.support import (
    assert_same_rows,
    collect_by_id,
    run_reference_query,
    make_df,
    listing,
    write_tables,
)

SEARCHES = 60_000
SEARCHES_PER_PRICE = 1_000
QUERIES_ON_PROFILE_PAIRS = (
    "peer_stats",
    "flag_breakdown",
    "headline_metrics",
    "listing_pools",
    "thin_pool_audit",
    "budget_peer_audit",
    "rival_scorecard",
    "tolerance_sweep",
    "nearest_peers",
    "widen_until_confident",
    "competitive_sets",
    "diagnose_match_funnel",
    "route_match_funnel",
    "no_comparables_reasons",
    "asof_peer_prices",
    "stream_undercut_alerts",
)


@pytest.fixture(scope="module")
def listings(spark):
    """Return snapshots of three buses searched four times per second, with prices rising in one-rupee steps."""
    buses = [
        listing(0, "Focal", 900, departure_time="21:00"),
        listing(1, "Alder", 400, departure_time="21:30"),
        listing(2, "Birch", 600, departure_time="22:00"),
    ]
    search_index = col("search")
    price = col("weighted_average_price").cast("int") + floor(
        search_index / SEARCHES_PER_PRICE
    )
    raw_df = (
        make_df(spark, buses)
        .withColumn("search", explode(sequence(lit(0), lit(SEARCHES - 1))))
        .withColumn("listing_id", search_index * len(buses) + col("listing_id"))
        .withColumn(
            "extracted_at",
            col("extracted_at") + make_dt_interval(secs=search_index / 4),
        )
        .withColumn("weighted_average_price", price.cast("string"))
    )
    return normalize_listings(materialize(raw_df, "searches"))


def count_by(df, *columns):
    return df.groupBy(*columns).count().collect()


def test_every_focal_snapshot_is_matched_and_flagged(listings):
    pair_counts = count_by(match_comparables(listings), "comp_listing_id")
    assert sorted(pair_counts) == [(1, SEARCHES), (2, SEARCHES)]
    flag_counts = count_by(
        flag_listings(listings), "pool_size", "peer_median", "severity"
    )
    assert flag_counts == [(2 * SEARCHES, 500, "CRITICAL", SEARCHES)]


def test_candidate_pair_stats_are_computed_without_materializing_pairs(listings):
    profile_counts = funnel.count_strict_profiles(listings)
    assert (
        funnel.compute_strict_funnel(profile_counts).first().after_rating
        == 2 * SEARCHES**2
    )
    departure_gap_stats = collect_by_id(funnel.gap_distribution(profile_counts), "gap")[
        "dep_min"
    ]
    assert departure_gap_stats["pair_count"] == 2 * SEARCHES**2
    assert [departure_gap_stats[name] for name in ("p25", "p50", "p75", "mean")] == [
        30,
        45,
        60,
        45,
    ]


def test_asof_join_uses_peer_prices_from_same_search(listings):
    price_gap = col("focal_price") - col("peer_median")
    assert count_by(asof_peer_prices(listings), "pool_size", price_gap) == [
        (2, 400, SEARCHES)
    ]


def test_price_periods_span_multiple_minutes(listings):
    period_counts = count_by(build_price_periods(listings), "snapshots")
    assert period_counts == [(SEARCHES_PER_PRICE, 3 * SEARCHES // SEARCHES_PER_PRICE)]


def test_all_snapshots_form_one_competitive_set(listings):
    set_counts = count_by(
        competitive_sets(listings), "set_id", "focal_members", "comp_members"
    )
    assert set_counts == [(0, SEARCHES, 2, SEARCHES + 2)]


def test_searches_with_same_timestamp_alert_only_on_undercutting_row(listings):
    same_timestamp_df = listings.withColumns(
        {
            "extracted_at": lit("2025-09-01").cast("timestamp_ntz"),
            "price": when(col("listing_id") == 1, 400.0).otherwise(900.0),
            "is_new": lit(True),
        }
    )
    assert count_by(find_new_undercuts(same_timestamp_df), "comp_listing_id") == [
        (1, SEARCHES)
    ]


def track_pairs_per_salt(monkeypatch, module):
    """Patch the module's salt_sides to target 2,000 pairs per salt bucket.

    Return a list that each call to the patched function extends with its per-bucket pair counts.
    """
    pair_counts = []

    def salt_sides_spy(left, right, keys, row_id):
        salted_sides = relational.salt_sides(
            left, right, keys, row_id, pairs_per_salt=2_000
        )
        joined_df = relational.block_join(
            *(df.select(*keys, "salt") for df in salted_sides), (*keys, "salt")
        )
        pair_counts.extend(row["count"] for row in count_by(joined_df, *keys, "salt"))
        return salted_sides

    monkeypatch.setattr(module, "salt_sides", salt_sides_spy)
    return pair_counts


def make_distinct_bus_listings():
    return [
        listing(
            n,
            f"Rival {n}" if n % 2 else "Focal",
            300 + n,
            journey_duration_min=str(450 + n / 16),
        )
        | {
            "departure_time": f"{12 + n // 60}:{n % 60:02}",
            "route_number": 1 + (n > 690),
        }
        for n in range(700)
    ]


@pytest.mark.parametrize(
    ("name", "module"),
    [("all_operator_benchmark", market), ("gap_distribution", funnel)]
    + [(name, matching) for name in QUERIES_ON_PROFILE_PAIRS],
)
def test_join_block_with_many_distinct_buses_is_salted(
    spark, tmp_path, monkeypatch, name, module
):
    pair_counts = track_pairs_per_salt(monkeypatch, module)
    data_dir = write_tables(tmp_path, listings=make_distinct_bus_listings())
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
    )
    assert sum(pair_counts) > 100_000 and max(pair_counts) < 10_000


def test_salted_join_reports_failed_match_rule_for_each_unmatched_bus(
    spark, tmp_path, monkeypatch
):
    pair_counts = track_pairs_per_salt(monkeypatch, matching)
    mismatches = {
        0: {"departure_time": "3:00"},
        2: {"journey_duration_min": "900"},
        4: {"total_ratings": "2"},
    }
    rows = [
        row | mismatches.get(row["listing_id"] % 6, {})
        for row in make_distinct_bus_listings()
    ]
    data_dir = write_tables(tmp_path, listings=rows)
    reasons_df = materialize(
        QUERIES["no_comparables_reasons"](spark, data_dir), "reasons"
    )
    assert_same_rows(
        reasons_df, run_reference_query("no_comparables_reasons", data_dir)
    )
    assert dict(count_by(reasons_df, "reason")) == {
        "time": 117,
        "duration": 117,
        "rating": 116,
    }
    assert sum(pair_counts) > 200_000 and max(pair_counts) < 10_000
