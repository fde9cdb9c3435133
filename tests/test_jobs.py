"""Tests for batch job outputs, failure recovery and idempotency."""

import datetime as dt
from collections import defaultdict
from functools import partial
from itertools import chain, pairwise
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from peerprice.config import FlagRules, Settings
from peerprice.plans import corrections, history, ingest, releases
from peerprice.plans.daily import count_output_rows, run_daily
from peerprice.plans.reports import diagnose_match_funnel
from peerprice.queries import analysis, intake
from peerprice.schemas import SchemaError
from peerprice.sources.stages import PER_MARKET_STAGES, read_stage
from tests.messy import make_messy_listings
from tests.support import (
    DEPARTURE_DATE,
    BASE_TIMESTAMP,
    Stopped,
    assert_same_rows,
    collect_by_id,
    make_change,
    list_data_files,
    run_reference_query,
    make_df,
    listing,
    read_rows,
    stop_at_move,
    stop_at_write,
    write_rows,
)

AS_OF = dt.date(2025, 9, 29)
STAGE_REFERENCE_QUERIES = {
    "comparables": "match_comparables",
    "summary": "similarity_stage",
    "flags": "flagging_stage",
    "stats": "flag_stats",
    "breakdown": "flag_breakdown",
}


def assert_stored_run(spark, output_dir, rows):
    for table, query_name in STAGE_REFERENCE_QUERIES.items():
        assert_same_rows(
            read_stage(spark, output_dir, table),
            run_reference_query(query_name, listings=rows),
        )


def test_daily_run_resumes_after_failure_and_reruns_when_inputs_change(spark, tmp_path):
    rows = make_messy_listings(300)
    output_dir = str(tmp_path / "out")
    source = write_rows(tmp_path / "listings.parquet", rows)
    with stop_at_write("breakdown"), pytest.raises(Stopped):
        run_daily(spark, source, output_dir, AS_OF)
    assert run_daily(spark, source, output_dir, AS_OF) == ["flagging", "brief"]
    assert run_daily(spark, source, output_dir, AS_OF) == []
    assert_stored_run(spark, output_dir, rows)
    assert run_daily(spark, source, output_dir, AS_OF, write=str.upper) == ["brief"]
    (brief_path,) = (tmp_path / "out/brief_text").rglob("*.txt")
    assert "written by builtins:str.upper" in brief_path.read_text("utf-8")
    for answer in ("first answer", "second answer"):
        assert run_daily(
            spark, source, output_dir, AS_OF, write=partial(str.format, answer)
        ) == ["brief"]
        (brief_path,) = (tmp_path / "out/brief_text").rglob("*.txt")
        assert answer in brief_path.read_text("utf-8")
    assert run_daily(spark, source, output_dir, AS_OF) == ["brief"]

    write_rows(tmp_path / "listings.parquet", [listing(1, "Focal"), listing(2)])
    assert run_daily(spark, source, output_dir, AS_OF) == [
        "matching",
        "flagging",
        "brief",
    ]
    expected_counts = {
        "comparables": 1,
        "summary": 1,
        "flags": 1,
        "stats": 6,
        "breakdown": 0,
        "brief": 0,
    }
    assert dict(count_output_rows(spark, output_dir).collect()) == expected_counts
    assert not any((tmp_path / "out/brief_text").rglob("*.txt"))
    assert run_daily(
        spark,
        source,
        output_dir,
        AS_OF,
        Settings(flag=FlagRules(min_gap=5)),
        until="matching",
    ) == ["matching"]


def test_daily_run_validates_input_schema_before_writing(spark, tmp_path):
    make_df(spark, [listing(1)]).drop("total_seats").write.parquet(
        str(tmp_path / "short")
    )
    with pytest.raises(SchemaError, match="total_seats"):
        run_daily(spark, str(tmp_path / "short"), str(tmp_path / "out"), AS_OF)
    assert not (tmp_path / "out").exists()


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy_dir, tmp_path):
    clean_df, quarantined_df = ingest.validate_listings(
        spark, f"{messy_dir}/listings.parquet", str(tmp_path)
    )
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop("problems")), read_rows(messy_dir)
    )
    assert set(collect_by_id(quarantined_df)) == {
        row["listing_id"] for row in run_reference_query("validate_listings", messy_dir)
    }


def test_match_funnel_job_writes_gap_distribution(spark, small_dir, tmp_path):
    diagnose_match_funnel(spark, f"{small_dir}/listings.parquet", str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gap_distribution")),
        run_reference_query("gap_distribution", small_dir),
    )


def test_merge_recovers_from_failure_and_ignores_stale_changes(spark, tmp_path):
    def read_prices():
        return dict(
            store.listings.read()
            .select("listing_id", "weighted_average_price")
            .collect()
        )

    def merge(*changes):
        store.merge(make_df(spark, changes, "listing_changes"))

    store = corrections.ListingStore(spark, str(tmp_path))
    store.load(make_df(spark, [listing(n, price=100) for n in (1, 2, 3)]))
    latest_changes = [
        make_change(10, "update", 5, listing(1, price=200)),
        make_change(11, "delete", 5, {"listing_id": 2}),
    ]
    with stop_at_write("listings"), pytest.raises(Stopped):
        merge(*latest_changes)
    assert read_prices() == {1: "100", 2: "100", 3: "100"}
    merge(*latest_changes)
    merge(
        make_change(12, "update", 4, listing(1, price=300)),
        make_change(9, "update", 5, listing(2, price=300)),
        *latest_changes[:1],
    )
    assert read_prices() == {1: "200", 3: "100"}
    files_before = list_data_files(tmp_path / "listings")
    merge(*latest_changes)
    assert (list_data_files(tmp_path / "listings"), store.changes.read().count()) == (
        files_before,
        4,
    )


@pytest.mark.parametrize(
    "stop", [partial(stop_at_move, "listings", 1), partial(stop_at_write, "changes")]
)
def test_restarted_merge_moves_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path, stop
):
    days = [DEPARTURE_DATE + dt.timedelta(n) for n in range(4)]
    rows = [
        listing(n, departure_date=day) for n, day in enumerate([*days[:3], days[0]])
    ]
    changes = [
        make_change(1, "update", 0, listing(1, departure_date=days[0])),
        make_change(2, "update", 0, listing(3, departure_date=None)),
        make_change(3, "insert", 0, listing(9, departure_date=days[3])),
    ]
    feed = write_rows(tmp_path / "feed.parquet", changes, "listing_changes")
    corrections.load_store(
        spark, write_rows(tmp_path / "source.parquet", rows), str(tmp_path)
    )
    files_before = list_data_files(tmp_path / "listings")
    with stop(), pytest.raises(Stopped):
        corrections.merge_changes(spark, feed, str(tmp_path))
    corrections.merge_changes(spark, feed, str(tmp_path))

    tables = {"listings": rows, "listing_changes": changes}
    files_after = list_data_files(tmp_path / "listings")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/listings"),
        run_reference_query("apply_listing_changes", **tables),
    )
    assert [
        name for name in files_before if files_before[name] == files_after.get(name)
    ] == [f"departure_date={days[2]}"]
    assert f"departure_date={days[1]}" not in files_after
    outcomes_df = corrections.ListingStore(spark, str(tmp_path)).outcomes()
    assert_same_rows(
        outcomes_df.select("listing_id", "changes", "outcome"),
        run_reference_query("stream_listing_changes", **tables),
    )


def test_publish_writes_current_plain_parquet_and_keeps_previous_release_on_failure(
    spark, tmp_path
):
    def read_published(table_name):
        return pq.read_table(release_dir / table_name).to_pylist()

    def publish():
        releases.publish_tables(spark, f"{root}/listings", root, str(release_dir))

    root = str(tmp_path / "run")
    release_dir = tmp_path / "release"
    rows = [listing(1, "Focal", 900), listing(2)]
    changes = [make_change(1, "delete", 0, listing(2))]
    feed = write_rows(tmp_path / "changes.parquet", changes, "listing_changes")
    corrections.load_store(spark, write_rows(tmp_path / "listings.parquet", rows), root)
    run_daily(spark, f"{root}/listings", root, AS_OF, until="flagging")
    publish()
    corrections.merge_changes(spark, feed, root)
    corrections.refresh_flags(spark, f"{root}/listings", feed, root)

    with stop_at_write("flags"), pytest.raises(Stopped):
        publish()
    assert (read_published("listings"), read_published("flags")[0]["flag"]) == (
        rows,
        "FLAGGED",
    )
    publish()
    assert read_published("listings") == rows[:1]
    for table, query_name in STAGE_REFERENCE_QUERIES.items():
        assert_same_rows(
            spark.read.parquet(str(release_dir / table)),
            run_reference_query(query_name, listings=rows[:1]),
        )
    (release_dir / "flags/notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish()


def test_refresh_rewrites_only_affected_markets_and_is_safe_to_retry(
    spark, tmp_path, monkeypatch
):
    next_day, unchanged_day, emptied_day = (
        DEPARTURE_DATE + dt.timedelta(days) for days in (1, 2, 3)
    )
    rows = [
        listing(10 * n + offset, name, price, route_number=route, departure_date=day)
        for n, (route, day) in enumerate(
            zip(
                [1, 2, 3, None, 1, 1],
                [*[DEPARTURE_DATE] * 4, unchanged_day, emptied_day],
            )
        )
        for offset, (name, price) in enumerate([("Focal", 900), ("Rival", 500)])
    ]
    changes = [
        make_change(1, "delete", 0, {"listing_id": 0}),
        make_change(
            2, "update", 0, listing(11, route_number=2, departure_date=next_day)
        ),
        make_change(3, "update", 0, listing(31, price=800, route_number=None)),
        make_change(4, "delete", 0, {"listing_id": 50}),
    ]
    source = write_rows(tmp_path / "listings.parquet", rows)
    output_dir = str(tmp_path / "out")
    feed = write_rows(tmp_path / "changes.parquet", changes, "listing_changes")
    run_daily(spark, source, output_dir, AS_OF, until="flagging")
    files_by_stage = {
        stage: list_data_files(tmp_path / "out" / stage) for stage in PER_MARKET_STAGES
    }
    with stop_at_write("flags"), pytest.raises(Stopped):
        corrections.refresh_flags(spark, source, feed, output_dir)
    with stop_at_move("summary"), pytest.raises(Stopped):
        corrections.refresh_flags(spark, source, feed, output_dir)
    recomputed_markets = set()
    original_summarize = corrections.summarize

    def summarize_spy(focal, stats):
        recomputed_markets.update(
            focal.select("route_number", "departure_date").collect()
        )
        return original_summarize(focal, stats)

    monkeypatch.setattr(corrections, "summarize", summarize_spy)
    corrections.refresh_flags(spark, source, feed, output_dir)
    assert recomputed_markets == {(2, DEPARTURE_DATE), (None, DEPARTURE_DATE)}
    current_rows = run_reference_query(
        "apply_listing_changes", listings=rows, listing_changes=changes
    )
    assert_stored_run(spark, output_dir, current_rows)
    for stage, files_before in files_by_stage.items():
        expected = run_reference_query(
            STAGE_REFERENCE_QUERIES[stage], listings=current_rows
        )
        assert_same_rows(spark.read.parquet(f"{output_dir}/{stage}"), expected)
        files_after = list_data_files(tmp_path / "out" / stage)
        assert files_after.keys() == {
            f"departure_date={day}" for day in (DEPARTURE_DATE, unchanged_day)
        }
        assert [
            day for day in files_after if files_after[day] == files_before[day]
        ] == [f"departure_date={unchanged_day}"]


def test_refresh_recomputes_previous_market_of_already_merged_change(spark, tmp_path):
    rows = [listing(1, "Focal", 900), listing(2)]
    changes = [make_change(1, "update", 0, listing(2, route_number=5))]
    feed = write_rows(tmp_path / "changes.parquet", changes, "listing_changes")
    store = corrections.ListingStore(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "out")
    store.load(make_df(spark, rows))
    run_daily(spark, store.listings.path, output_dir, AS_OF, until="flagging")
    store.merge(make_df(spark, changes, "listing_changes"))
    refreshed_df = corrections.refresh_flags(
        spark, store.listings.path, feed, output_dir
    )
    assert refreshed_df.select("listing_id", "flag").collect() == [
        (1, "NO COMPARABLES")
    ]


@pytest.fixture(scope="module")
def changed_flags(messy_dir):
    return run_reference_query(
        "flagging_stage",
        listings=run_reference_query("apply_listing_changes", messy_dir),
    )


def test_incremental_refresh_matches_full_recompute(spark, messy_dir, changed_flags):
    assert_same_rows(intake.refresh_flags(spark, messy_dir), changed_flags)


def test_flag_transitions_match_diff_of_two_full_runs(spark, messy_dir, changed_flags):
    flag_fields = ("flag", "direction", "severity")
    before, after = (
        {
            row["listing_id"]: [row[field] for field in flag_fields]
            for row in sorted(run, key=lambda row: -row["context_id"])
        }
        for run in (run_reference_query("flagging_stage", messy_dir), changed_flags)
    )
    transition_names = {
        (False, True): "raised",
        (True, False): "cleared",
        (True, True): "regraded",
        (False, False): "coverage",
    }
    expected = []
    for listing_id in {*before, *after}:
        old = before.get(listing_id, [None] * 3)
        new = after.get(listing_id, [None] * 3)
        if old != new:
            transition = (
                "added"
                if not old[0]
                else (
                    "removed"
                    if not new[0]
                    else transition_names[old[0] == "FLAGGED", new[0] == "FLAGGED"]
                )
            )
            columns = [
                f"{prefix}_{field}"
                for prefix in ("old", "new")
                for field in flag_fields
            ]
            expected.append(
                {
                    "listing_id": listing_id,
                    "transition": transition,
                    **dict(zip(columns, old + new)),
                }
            )
    assert_same_rows(intake.flag_transitions(spark, messy_dir), expected)


@pytest.fixture(scope="module")
def daily_flags(messy_dir):
    rows_by_day = defaultdict(list)
    for row in read_rows(messy_dir):
        if row["extracted_at"]:
            rows_by_day[row["extracted_at"].date()].append(row)
    return [
        {**flag, "run_date": day}
        for day, rows in rows_by_day.items()
        for flag in run_reference_query("flagging_stage", listings=rows)
    ]


def test_backfill_matches_individual_daily_runs(spark, messy_dir, daily_flags):
    assert_same_rows(intake.backfill_daily_runs(spark, messy_dir), daily_flags)


def test_mispriced_sales_are_consistent_with_daily_runs(spark, messy_dir, daily_flags):
    keys = ("route_number", "departure_date", "departure_time")
    snapshots_by_departure = defaultdict(dict)
    flags_by_id = {
        row["listing_id"]: row
        for row in sorted(daily_flags, key=lambda r: -r["context_id"])
    }
    for row in sorted(
        run_reference_query("normalize_listings", messy_dir),
        key=lambda r: -r["listing_id"],
    ):
        required_values = [
            row[name] for name in (*keys, "extracted_at", "price", "load_factor")
        ]
        if (
            row["is_focal"]
            and None not in required_values
            and 0 <= row["load_factor"] <= 1
        ):
            if row["price"] > 0 and row["total_seats"] > 0:
                snapshots_by_departure[tuple(required_values[:3])][
                    row["extracted_at"]
                ] = row
    result_df = analysis.mispriced_sales(spark, messy_dir)
    expected = []
    for departure, snapshots in snapshots_by_departure.items():
        totals = {None: [0.0, 0.0], "TOO LOW": [0.0, 0.0], "TOO HIGH": [0.0, 0.0]}
        for row, next_row in pairwise(
            snapshots[timestamp] for timestamp in sorted(snapshots)
        ):
            seats_sold = max(row["available_seats"] - next_row["available_seats"], 0)
            flag = flags_by_id[row["listing_id"]]
            for direction, base_price in {
                flag["direction"]: flag["peer_median"],
                None: 0,
            }.items():
                totals[direction][0] += seats_sold
                totals[direction][1] += seats_sold * abs(row["price"] - base_price)
        if len(snapshots) > 1:
            expected.append(
                dict(
                    zip(
                        result_df.columns,
                        chain(departure, [len(snapshots)], *totals.values()),
                    )
                )
            )
    assert_same_rows(result_df, expected)


def test_persistent_flags_are_consistent_with_daily_runs(spark, messy_dir, daily_flags):
    keys = ("route_number", "departure_date", "focal_departure_time", "direction")
    one_day = dt.timedelta(days=1)
    price_gaps = defaultdict(lambda: defaultdict(list))
    for flag in daily_flags:
        if flag["direction"]:
            price_gaps[tuple(flag[key] for key in keys)][flag["run_date"]].append(
                abs(flag["price_diff_pct"])
            )
    expected = []
    for departure, gaps_by_day in price_gaps.items():
        for start in [
            day
            for day in gaps_by_day
            if day - one_day not in gaps_by_day and day + one_day in gaps_by_day
        ]:
            streak = [start]
            while streak[-1] + one_day in gaps_by_day:
                streak.append(streak[-1] + one_day)
            streak_fields = {
                "first_run": start,
                "last_run": streak[-1],
                "days": len(streak),
            }
            expected.append(
                {
                    **dict(zip(keys, departure)),
                    **streak_fields,
                    "worst_abs_pct": max(max(gaps_by_day[day]) for day in streak),
                }
            )
    assert expected
    assert_same_rows(analysis.persistent_flags(spark, messy_dir), expected)


def test_flag_outcomes_compare_latest_early_flag_with_departure_day(
    spark, messy_dir, daily_flags
):
    keys = ("route_number", "departure_date", "focal_departure_time", "focal_product")
    flag_fields = ("flag", "direction", "severity")
    early_flags, final_flags = {}, {}
    for flag in sorted(
        daily_flags,
        key=lambda row: (row["run_date"], row["listing_id"], row["context_id"]),
    ):
        departure = tuple(flag[key] for key in keys)
        if None in (*departure, flag["focal_price"], flag["load_factor"]):
            continue
        lead_days = (flag["departure_date"] - flag["run_date"]).days
        if (
            flag["focal_price"] > 0
            and 0 <= flag["load_factor"] <= 1
            and (lead_days >= 3 or lead_days == 0)
        ):
            (early_flags if lead_days else final_flags)[departure] = flag
    groups = defaultdict(list)
    for departure in early_flags.keys() & final_flags.keys():
        before, after = early_flags[departure], final_flags[departure]
        outcome = (
            before["load_factor"],
            after["load_factor"],
            after["focal_price"] / before["focal_price"],
        )
        groups[tuple(before[field] for field in flag_fields)].append(outcome)
    result_df = analysis.flag_outcomes(spark, messy_dir)
    assert len(groups) > 1
    assert_same_rows(
        result_df,
        [
            dict(zip(result_df.columns, (*group, len(rows), *map(fmean, zip(*rows)))))
            for group, rows in groups.items()
        ],
    )


def test_backfill_resumes_missing_days_and_reprocesses_only_requested_days(
    spark, tmp_path
):
    def backfill(price, days, **options):
        rows = [
            listing(
                day,
                "Focal",
                price,
                extracted_at=BASE_TIMESTAMP + dt.timedelta(days=day),
            )
            for day in days
        ]
        source = write_rows(tmp_path / f"{price}.parquet", rows)
        history_df = history.backfill_daily_runs(
            spark, source, str(tmp_path / "out"), **options
        )
        return dict(history_df.select("listing_id", "focal_price").collect())

    with stop_at_write("flag_history", skip=1), pytest.raises(Stopped):
        backfill(100, [0, 1, 2], days_per_step=2)
    assert backfill(200, [0, 1, 2]) == {0: 100, 1: 100, 2: 200}
    assert backfill(300, [1, 2], redo=[dt.date(2025, 9, 1), dt.date(2025, 9, 2)]) == {
        1: 300,
        2: 200,
    }


def test_backfill_reprocesses_day_with_late_arriving_rows(spark, tmp_path):
    rows = [
        listing(1, "Focal", 900),
        listing(2, "Focal", extracted_at=BASE_TIMESTAMP + dt.timedelta(days=1)),
    ]
    files_by_run = []
    for listings in (rows, [*rows, listing(3)], [*rows, listing(3)]):
        source = write_rows(tmp_path / "listings.parquet", listings)
        history_df = history.backfill_daily_runs(spark, source, str(tmp_path))
        files_by_run.append(list_data_files(tmp_path / "flag_history"))
    assert dict(history_df.select("listing_id", "flag").collect()) == {
        1: "FLAGGED",
        2: "NO COMPARABLES",
    }
    first, second, third = files_by_run
    assert [day for day in first if first[day] != second[day]] == [
        "run_date=2025-09-01"
    ] and second == third
