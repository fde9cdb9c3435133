"""Tests for CSV ingestion, checked against Python's csv module. The malformed records are synthetic."""

import csv
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from peerprice.plans.ingest import ingest_csv_exports
from peerprice.queries import diagnosis, intake, streams
from peerprice.schemas import EXPORT_LISTINGS, SOURCE_COLUMNS
from peerprice.sources.exports import parse_export_records
from peerprice.sources.inbox import restore_inbox
from tests.export_files import HEADER, make_csv_export, parse, make_record
from tests.support import (
    DEPARTURE_DATE,
    assert_same_rows,
    make_delivery,
    make_df,
    read_rows,
    collect_dicts,
    write_tables,
)

FILES = {
    1: "\ufeff"
    + make_csv_export(
        HEADER,
        make_record(bus='two\r\nlines, "quoted"'),
        make_record("7.0", "45905"),
        quoting=csv.QUOTE_ALL,
    ),
    2: make_csv_export(
        HEADER,
        [],
        make_record()[:14],
        HEADER,
        make_record() + [""],
        make_record("R-7", "2025-09-31", "Focal"),
        lineterminator="\n",
    ),
    3: make_csv_export(
        make_record("", "05 Sep 2025", bus="\\"),
        make_record("#7", "2025-09-05 00:00:00"),
    ).rstrip(),
    4: "",
    5: None,
}


def test_ingest_casts_types_assigns_ids_and_quarantines_malformed_records(
    spark, tmp_path
):
    files_df = make_df(
        spark, [make_delivery(*file) for file in FILES.items()], "csv_exports"
    )
    inbox = restore_inbox(files_df, str(tmp_path / "inbox"))
    first_run_rows = collect_dicts(
        ingest_csv_exports(spark, inbox, str(tmp_path / "out"))
    )
    rerun_df = ingest_csv_exports(spark, inbox, str(tmp_path / "out"))
    assert rerun_df.schema == EXPORT_LISTINGS
    assert_same_rows(rerun_df, first_run_rows)
    assert len({row["listing_id"] for row in first_run_rows}) == 5
    assert rerun_df.orderBy("listing_id").select(
        "file_id", "route_number", "departure_date", "bus_type"
    ).collect() == [
        (1, 7, DEPARTURE_DATE, 'two\r\nlines, "quoted"'),
        (1, 7, DEPARTURE_DATE, "AC"),
        (2, None, None, "AC"),
        (3, None, DEPARTURE_DATE, "\\"),
        (3, None, DEPARTURE_DATE, "AC"),
    ]
    assert rerun_df.select(
        "departure_time", "is_seater", "total_seats"
    ).distinct().collect() == [(" 21:45 ", None, "40")]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "file_id", "record_no", "record"
    )
    assert sorted(quarantined_df.collect()) == [
        (2, 3, ",".join(make_record()[:14])),
        (2, 5, ",".join(make_record()) + ","),
    ]


fields = st.text(" ,\"\r\n\\#'a₹🚌\t", max_size=5)
files = st.lists(
    st.lists(fields, min_size=14, max_size=16) | st.lists(fields, max_size=2),
    min_size=5,
    max_size=12,
)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(files, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_well_formed_csv_round_trips(spark, rows, quoting):
    actual = parse_export_records(
        make_df(
            spark,
            [make_delivery(1, make_csv_export(*rows, quoting=quoting))],
            "csv_exports",
        )
    )
    actual = [
        None if row["malformed"] else [row[name] or "" for name in SOURCE_COLUMNS]
        for row in collect_dicts(actual)
    ]
    assert actual == [row if len(row) == 15 else None for row in rows if row]


def test_long_field_is_not_truncated(spark):
    long_text = 'a "b",\n' * 100_000
    actual_df = parse_export_records(
        make_df(
            spark,
            [make_delivery(1, make_csv_export(make_record(bus=long_text)))],
            "csv_exports",
        )
    )
    assert actual_df.first().bus_type == long_text


def test_ingest_preserves_raw_text_of_sample_exports(spark, medium_dir):
    expected = [
        {
            "file_id": file["file_id"],
            **{name: value or None for name, value in zip(SOURCE_COLUMNS, row)},
        }
        for file in read_rows(medium_dir, "csv_exports")
        for row in parse(file["content"])
        if len(row) == 15
    ]
    assert_same_rows(
        intake.ingest_csv_exports(spark, medium_dir).select(
            "file_id", *SOURCE_COLUMNS[2:]
        ),
        expected,
    )


def test_parse_profile_counts_each_key_in_exactly_one_category(spark, tmp_path):
    profile_df = diagnosis.key_parse_profile(
        spark,
        write_tables(tmp_path, csv_exports=[make_delivery(*f) for f in FILES.items()]),
    )
    assert sorted(profile_df.collect()) == [
        ("competitor", "departure_date", 4, 0, 1, 3, 0),
        ("competitor", "route_number", 4, 1, 2, 0, 1),
        ("focal", "departure_date", 1, 0, 0, 0, 1),
        ("focal", "route_number", 1, 0, 0, 0, 1),
    ]


def test_ingest_ledger_deduplicates_files_by_content(spark, medium_dir, tmp_path):
    edge_case_files = [
        make_delivery(n, content, hour=-n)
        for n, content in enumerate(
            [*FILES.values(), *FILES.values(), make_csv_export(HEADER)]
        )
    ]
    deliveries = read_rows(medium_dir, "csv_exports") + edge_case_files
    expected = []
    for content, copies in Counter(
        file["content"] for file in deliveries if file["content"]
    ).items():
        matching_files = [file for file in deliveries if file["content"] == content]
        accepted = [row for row in parse(content) if len(row) == 15]
        expected.append(
            {
                "file_id": min(file["file_id"] for file in matching_files),
                "copies": copies,
                "first_received": min(file["received_at"] for file in matching_files),
                "accepted": len(accepted),
                "rejected": len(parse(content)) - len(accepted),
                "focal_rows": sum(row[3] == "Focal" for row in accepted),
            }
        )
    assert_same_rows(
        streams.stream_ingest_exports(
            spark, write_tables(tmp_path, csv_exports=deliveries)
        ),
        expected,
    )
