"""Streaming jobs get rows out of order, are killed within a batch, and must still end up right."""

import datetime as dt
import re
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from peerprice.plans.corrections import ListingStore
from peerprice.sources.listings import read_listings
from peerprice.sources.stages import stage_table
from peerprice.sources.tables import Table
from peerprice.streaming import alerts, benchmark, intake
from peerprice.streaming.arrivals import ArrivalLog
from peerprice.streaming.feeds import Feed
from tests.export_files import HEADER, make_csv_export, make_record
from tests.messy import make_messy_changes, make_messy_listings
from tests.support import (
    DEPARTURE_DATE,
    BASE_TIMESTAMP,
    assert_same_rows,
    configured,
    list_data_files,
    run_reference_query,
    make_df,
    listing,
    stop_at_move,
    stop_at_write,
    write_rows,
)

# Each job on listings, and the table that it keeps.
JOBS = {
    benchmark.stream_competitor_offers: benchmark.offers_table,
    benchmark.stream_route_prices: benchmark.route_prices_table,
    benchmark.stream_flags: lambda spark, output: stage_table(spark, output, "flags"),
    alerts.stream_price_jumps: alerts.price_jumps_table,
    alerts.stream_undercut_alerts: alerts.undercuts_table,
}


def kill_and_resume(start, table, skip=0):
    """Kill a job in its write to `table`, and again while it moves that in. Then run it to its end."""
    name = table.path.rpartition("/")[2]
    for stop in (stop_at_write(name, skip), stop_at_move(name)):
        with stop, pytest.raises(StreamingQueryException, match="Stopped"):
            start().awaitTermination()
    start().awaitTermination()


@pytest.mark.parametrize("job", JOBS)
def test_a_stream_equals_the_batch_result_over_all_rows_seen(spark, tmp_path, job):
    def start():
        return job(spark, Feed(str(tmp_path / "feed")), str(tmp_path / "out"))

    def assert_stored(seen):
        wanted = run_reference_query(job.__name__, listings=seen)
        assert_same_rows(spark.read.parquet(table.path).select(*wanted[0]), wanted)

    rows = make_messy_listings(900)
    table = JOBS[job](spark, str(tmp_path / "out"))
    write_rows(tmp_path / "feed/1.parquet", rows[:700])
    start().awaitTermination()
    assert_stored(rows[:700])

    write_rows(tmp_path / "feed/2.parquet", rows[700:])
    kill_and_resume(start, table)
    assert_stored(rows)


@pytest.fixture
def reads(monkeypatch):
    """For each look at stored partitions: the table's name, the partition of each file, the row count."""
    seen, read = [], Table._read_partitions

    def watched(table, partitions):
        rows = read(table, partitions)
        found = [re.search(r"\w+=[^/]+", path)[0] for path in rows.inputFiles()]
        seen.append((table.path.rpartition("/")[2], found, rows.count()))
        return rows

    monkeypatch.setattr(Table, "_read_partitions", watched)
    return seen


def test_a_batch_reads_and_rewrites_only_the_alerts_of_its_own_dates(
    spark, tmp_path, reads
):
    def deliver(hour, days):
        place = {
            "extracted_at": BASE_TIMESTAMP + dt.timedelta(hours=hour),
            "price": 500 * hour,
        }
        rows = [
            listing(
                10 * hour + n, departure_date=DEPARTURE_DATE + dt.timedelta(n), **place
            )
            for n in days
        ]
        write_rows(tmp_path / f"feed/{hour}.parquet", rows)

    def run():
        alerts.stream_price_jumps(
            spark, Feed(str(tmp_path / "feed")), str(tmp_path)
        ).awaitTermination()
        return list_data_files(tmp_path / "price_jumps")

    deliver(1, range(3))
    deliver(2, range(3))
    before = run()
    reads.clear()
    deliver(3, [0])
    after = run()
    own = f"departure_date={DEPARTURE_DATE}"
    assert {name: set(found) for name, found, _ in reads} == {
        "prices_seen": {own},
        "price_jumps": {own},
    }
    assert len(after) == 3 and [
        name for name in after if after[name] != before[name]
    ] == [own]


def test_a_batch_reads_few_parts_however_many_batches_came_before(
    spark, tmp_path, reads
):
    rows = [listing(0, "Focal", 900)]
    rows += [
        listing(n, price=100 * n, srp_rank=f"{abs(n - 3) + 1}/99") for n in range(1, 9)
    ]
    for row in rows:
        write_rows(tmp_path / f"feed/{row['listing_id']}.parquet", [row])
    feed = Feed(str(tmp_path / "feed"), files_per_batch=1)
    benchmark.stream_flags(spark, feed, str(tmp_path)).awaitTermination()
    assert (
        max(len(found) for _, found, _ in reads) == 1
        and max(count for *_, count in reads) == 2
    )
    assert not (tmp_path / "_replaced").exists()
    assert_same_rows(
        stage_table(spark, str(tmp_path), "flags").read(),
        run_reference_query("flagging_stage", listings=rows),
    )
    assert (tmp_path / "_checkpoints/flags/commits").is_dir()


def test_the_change_stream_ends_where_one_merge_would(spark, tmp_path):
    rows = make_messy_listings(300)
    changes = make_messy_changes(rows)[::-1]
    store = ListingStore(spark, str(tmp_path / "store"))
    store.load(make_df(spark, rows))
    for part in range(3):
        write_rows(
            tmp_path / f"feed/{part}.parquet", changes[part::3], "listing_changes"
        )
    feed = Feed(str(tmp_path / "feed"), files_per_batch=1)
    start = partial(intake.stream_listing_changes, spark, feed, str(tmp_path / "store"))
    kill_and_resume(start, store.listings, skip=1)
    assert_same_rows(
        store.listings.read(),
        run_reference_query(
            "apply_listing_changes", listings=rows, listing_changes=changes
        ),
    )
    outcomes = store.outcomes().select("listing_id", "change_id", "changes", "outcome")
    assert_same_rows(
        outcomes,
        run_reference_query(
            "stream_listing_changes", listings=rows, listing_changes=changes
        ),
    )


def test_an_export_is_loaded_once_however_late_its_copy_comes(spark, tmp_path):
    def start():
        return intake.stream_ingest_exports(
            spark, Feed(str(inbox)), str(tmp_path / "out")
        )

    inbox = tmp_path / "inbox"
    tables = intake.ExportIngestor(spark, str(tmp_path / "out"))
    inbox.mkdir()
    content = make_csv_export(
        HEADER, make_record("1"), make_record("2", operator="Focal"), ["cut", "off"]
    ).encode()
    (inbox / "5@2025-09-02T10_00_00@first.csv").write_bytes(content)
    start().awaitTermination()
    (inbox / "3@2025-09-03T10_00_00@copy.csv").write_bytes(content)
    (inbox / "4@2025-09-03T11_00_00@other.csv").write_bytes(
        make_csv_export(HEADER, make_record("3")).encode()
    )
    kill_and_resume(start, tables.ledger)

    loaded = read_listings(spark, tables.listings.path).orderBy("listing_id").collect()
    assert [row.route_number for row in loaded] == [1, 2, 3]
    assert len({row.listing_id for row in loaded}) == 3
    assert tables.quarantine.read().select("file_name", "record").collect() == [
        ("first.csv", "cut,off")
    ]
    ledger = tables.ledger.read().selectExpr(
        "file_id", "copies", "day(first_received)", "accepted", "rejected", "focal_rows"
    )
    assert sorted(ledger.collect()) == [(3, 2, 2, 2, 1, 1), (4, 1, 3, 1, 0, 0)]


def test_a_name_never_hides_an_export_and_a_batch_reads_one_bucket_for_it(
    spark, tmp_path, reads
):
    def routes_after(names):
        for route, name in names.items():
            (inbox / name).write_text(make_csv_export(HEADER, make_record(str(route))))
        intake.stream_ingest_exports(
            spark, Feed(str(inbox)), str(tmp_path / "out")
        ).awaitTermination()
        return sorted(
            row.route_number
            for row in spark.read.parquet(f"{tmp_path}/out/listings").collect()
        )

    (inbox := tmp_path / "inbox").mkdir()
    names = {
        1: "a.csv",
        2: "_b.csv",
        3: "c 100% [ü].csv",
        4: "d=1.csv",
        5: "e",
        6: ".unfinished",
    }
    assert routes_after(names) == [1, 2, 3, 4, 5]
    reads.clear()
    assert routes_after({1: "_copy.csv"}) == [1, 2, 3, 4, 5]
    assert (
        len({part for name, found, _ in reads if name == "ledger" for part in found})
        == 1
    )
    ledger = spark.read.parquet(f"{tmp_path}/out/ledger")
    assert (
        sorted(row.copies for row in ledger.collect()) == [1, 1, 1, 1, 2]
        and len(ledger.inputFiles()) > 1
    )


def test_the_number_of_export_batches_does_not_follow_the_partitioning(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    for number in range(30):
        (inbox / f"{number}.csv").write_text("x")
    unmerged = {
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, unmerged):
        for _ in range(2):
            ArrivalLog(
                spark, Feed(str(inbox), files_per_batch=12), str(tmp_path / "lists")
            ).note()
    assert len(spark.read.parquet(str(tmp_path / "lists")).inputFiles()) == 3


def test_a_watched_inbox_takes_in_later_files_and_leaves_no_query_behind(
    spark, tmp_path
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    (inbox := tmp_path / "inbox").mkdir()
    job = intake.stream_ingest_exports(
        spark, Feed(str(inbox), every="1 second"), str(tmp_path / "out")
    )
    try:
        (inbox / ".upload").write_text(make_csv_export(HEADER, make_record("7")))
        (inbox / ".upload").rename(inbox / "_late.csv")
        wait_until(lambda: list_data_files(tmp_path / "out/ledger"))
        job.processAllAvailable()
    finally:
        job.stop()
    wait_until(lambda: not spark.streams.active)
    assert [
        row.route_number
        for row in read_listings(spark, f"{tmp_path}/out/listings").collect()
    ] == [7]
