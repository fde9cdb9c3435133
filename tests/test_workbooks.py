"""Tests for workbook ingestion. The corrupt files are synthetic."""

import datetime as dt

import pytest

from peerprice.plans.ingest import ingest_workbooks
from peerprice.plans.reports import diagnose_workbooks
from peerprice.queries import intake
from peerprice.schemas import SOURCE_COLUMNS, SOURCE_HEADERS, WORKBOOK_LISTINGS
from peerprice.sources.inbox import read_inbox, restore_inbox
from peerprice.sources.workbooks import (
    audit_workbooks,
    decode_workbooks,
    extract_workbook_listings,
)
from tests.messy import make_messy_listings
from tests.support import (
    DEPARTURE_DATE,
    assert_same_rows,
    collect_by_id,
    make_delivery,
    run_reference_query,
    make_df,
    collect_dicts,
    write_tables,
)
from tests.workbook_files import ERROR_CELL, RawCell, make_workbook

HEADER = list(SOURCE_HEADERS)
NUMERIC_ROW = [
    7,
    45905.75,
    0.90625,
    "Alder",
    " A/C\r\nबस ",
    "3/9",
    1,
    None,
    True,
    518.5,
    4.4,
    120,
    450,
    8,
    40,
]
TEXT_ROW = [
    "7.0",
    "05 Sep 2025",
    "21:45:00",
    *NUMERIC_ROW[3:6],
    "1.0",
    "true",
    "1",
    " 518.5",
    *map(str, NUMERIC_ROW[10:]),
]
TYPED_ROW = [
    7,
    DEPARTURE_DATE,
    "21:45:00",
    *NUMERIC_ROW[3:6],
    True,
    False,
    True,
    *NUMERIC_ROW[9:],
]
RICH_TEXT_CELL = RawCell(
    't="inlineStr"><is><r><t>Al</t></r><r><t>der</t></r><rPh><t>sound</t></rPh></is>'
)
MALFORMED_ROW = [
    7.5,
    "soon",
    "9:55 PM",
    RICH_TEXT_CELL,
    "",
    ERROR_CELL,
    2,
    False,
    ERROR_CELL,
    "1,200",
    True,
    ERROR_CELL,
    "1d",
    None,
    None,
]

VALID_WORKBOOK = make_workbook(
    {"Listings": [HEADER, NUMERIC_ROW, [], [ERROR_CELL, ""], MALFORMED_ROW]}
)
FILES = {
    -(2**62): VALID_WORKBOOK,
    2: make_workbook(
        {
            "Notes": [["hello"]],
            "Listings": [["Extra", *HEADER[::-1]], ["x"], ["x", *TEXT_ROW[::-1]]],
        },
        inline=True,
    ),
    3: make_workbook({"Export": [HEADER, TEXT_ROW], "Notes": [["hello"]]}),
    4: make_workbook({"Sheet1": [HEADER]}),
    5: make_workbook({"Listings": [["route number", *HEADER[1:-1]], NUMERIC_ROW]}),
    6: VALID_WORKBOOK[:200],
    7: b"export failed",
    8: b"",
    9: None,
    10: make_workbook(
        {"Listings": [HEADER, *[NUMERIC_ROW] * 200, [RawCell("><v>1</broken>")]]}
    ),
    2**62: VALID_WORKBOOK,
}


@pytest.fixture(scope="module")
def deliveries(spark):
    return make_df(
        spark,
        [
            make_delivery(file_id, content, "desk: 1/ü%20.xlsx")
            for file_id, content in FILES.items()
        ],
        "workbooks",
    )


def test_all_encodings_yield_same_row_and_invalid_files_are_quarantined(
    spark, deliveries, tmp_path
):
    inbox = restore_inbox(deliveries, str(tmp_path / "in box"))
    listings_df = ingest_workbooks(spark, inbox, str(tmp_path / "out"))
    assert listings_df.schema == WORKBOOK_LISTINGS
    parsed_malformed_row = [
        None,
        None,
        "9:55 PM",
        "Alder",
        None,
        None,
        False,
        False,
        False,
        *[None] * 6,
    ]
    rows = collect_dicts(listings_df.orderBy("listing_id"))
    assert len({row["listing_id"] for row in rows}) == len(rows)
    assert [
        (row["file_id"], row["row_no"], [row[name] for name in SOURCE_COLUMNS])
        for row in rows
    ] == [
        (-(2**62), 2, TYPED_ROW),
        (-(2**62), 5, parsed_malformed_row),
        (2, 3, TYPED_ROW),
        (3, 2, TYPED_ROW),
        (2**62, 2, TYPED_ROW),
        (2**62, 5, parsed_malformed_row),
    ]
    quarantine = collect_by_id(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "file_id"
    )
    assert sorted(quarantine) == [5, 6, 7, 8, 9, 10]
    assert quarantine[5]["reason"] == "lacks the header(s) Route Number|Total Seats"
    assert all(row["reason"] for row in quarantine.values())
    assert {row["file_name"] for row in quarantine.values()} == {"desk: 1/ü%20.xlsx"}


def test_diagnostics_report_join_key_types_and_values(spark, deliveries, tmp_path):
    inbox = restore_inbox(deliveries, str(tmp_path / "inbox"))
    report = {
        row[:3]: row[-2:]
        for row in diagnose_workbooks(spark, inbox, str(tmp_path), "Alder").collect()
    }
    assert [report["type:route_number", "focal", n] for n in (1, 2)] == [
        ("number", 4),
        ("text", 2),
    ]
    assert [report["type:departure_date", "focal", n] for n in (1, 2)] == [
        ("number", 2),
        ("text", 4),
    ]
    assert [report["sample:is_ac", "focal", n] for n in (1, 2)] == [
        ("true", 6),
        ("false", 6),
    ]
    assert [report["product", "focal", n] for n in (1, 2)] == [(None, 4), (None, 2)]
    assert report["route_date", "both", 1] == (None, 0)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 6


def test_ingests_files_without_ids_and_rerun_overwrites_table(spark, tmp_path):
    for name in ("monday 100%.xlsx", "tuesday.xlsx"):
        (tmp_path / name).write_bytes(VALID_WORKBOOK)
    assert (
        ingest_workbooks(spark, f"{tmp_path}/*.xlsx", str(tmp_path / "out")).count()
        == 4
    )
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).isEmpty()
    assert (
        ingest_workbooks(
            spark, f"{tmp_path}/tuesday.xlsx", str(tmp_path / "out")
        ).count()
        == 2
    )


def test_file_ids_follow_name_order_regardless_of_inbox_path(spark, tmp_path):
    contents = {
        "_x.xlsx": VALID_WORKBOOK,
        "a.xlsx": VALID_WORKBOOK,
        "b ü.xlsx": b"",
        "c.xlsx": b"junk",
    }
    for inbox in (tmp_path / "here/in", tmp_path / "moved 100%/in"):
        inbox.mkdir(parents=True)
        for name, content in {
            **contents,
            ".upload": VALID_WORKBOOK,
            "d._COPYING_": VALID_WORKBOOK,
            "_SUCCESS": b"",
        }.items():
            (inbox / name).write_bytes(content)
        files_df = read_inbox(spark, str(inbox)).select(
            "file_id", "file_name", "content"
        )
        assert sorted(files_df.collect()) == [
            (n, name, content or None)
            for n, (name, content) in enumerate(contents.items(), 1)
        ]
    matched_files = (
        read_inbox(spark, f"{tmp_path}/h*/in/{{a,b}}*").orderBy("file_id").collect()
    )
    assert [file.file_name for file in matched_files] == [
        "here/in/a.xlsx",
        "here/in/b ü.xlsx",
    ]


def test_read_inbox_recurses_into_partition_dirs_and_rejects_unmatched_glob(
    spark, tmp_path
):
    for name in ("day=1/desk=a/x.xlsx", "done/y.xlsx"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(VALID_WORKBOOK)
    assert [file.file_name for file in read_inbox(spark, str(tmp_path)).collect()] == [
        "day=1/desk=a/x.xlsx"
    ]
    with pytest.raises(FileNotFoundError):
        read_inbox(spark, f"{tmp_path}/*.csv")


@pytest.mark.parametrize(
    "addressed",
    [lambda _: True, lambda _: False, lambda n: n % 7 < 3],
    ids=["all", "none", "mixed"],
)
def test_row_numbers_are_correct_with_or_without_cell_references(spark, addressed):
    rows = [HEADER, *[[n, *TEXT_ROW[1:]] if n % 50 else [] for n in range(1000)]]
    corrupt_rows = [*rows[:500], [RawCell("><v>1</broken>")], *rows[500:]]
    workbooks = [
        make_workbook({"Listings": sheet}, addressed=addressed)
        for sheet in (rows, corrupt_rows)
    ]
    files_df = make_df(
        spark, [make_delivery(*entry) for entry in enumerate(workbooks)], "workbooks"
    )
    listings_df = extract_workbook_listings(decode_workbooks(files_df)).select(
        "file_id", "row_no", "route_number"
    )
    assert sorted(listings_df.collect()) == [
        (0, n + 2, n) for n in range(1000) if n % 50
    ]


def test_audit_reports_every_file(deliveries):
    unreadable = ("unreadable", None, None, 0, None)
    assert {row[0]: row[1:] for row in audit_workbooks(deliveries).collect()} == {
        -(2**62): ("ok", "Listings", "", 2, None),
        2: ("ok", "Listings", "", 1, None),
        3: ("ok", "Export", "", 1, None),
        4: ("empty", "Sheet1", "", 0, None),
        5: ("missing_headers", "Listings", "Route Number|Total Seats", 0, None),
        **dict.fromkeys([6, 7, 8, 9, 10], unreadable),
        2**62: ("ok", "Listings", "", 2, -(2**62)),
    }


def test_audit_row_counts_match_ingested_rows(spark, medium_dir):
    audit_df = (
        intake.audit_workbooks(spark, medium_dir)
        .where("status = 'ok'")
        .select("file_id", "row_count")
    )
    assert dict(audit_df.collect()) == dict(
        intake.ingest_workbooks(spark, medium_dir).groupBy("file_id").count().collect()
    )


def test_workbook_round_trip_preserves_flags(spark, tmp_path):
    rows = [
        {**{name: row[name] or None for name in SOURCE_COLUMNS}, "listing_id": n}
        for n, row in enumerate(make_messy_listings(300))
    ]

    def to_cells(row):
        return [
            str(row[name]) if isinstance(row[name], dt.date) else row[name]
            for name in SOURCE_COLUMNS
        ]

    workbooks = [
        make_workbook(
            {"Listings": [HEADER, *map(to_cells, rows[100 * n :][:100])]}, inline=n == 1
        )
        for n in range(3)
    ]
    result_df = intake.workbook_run(
        spark,
        write_tables(
            tmp_path,
            workbooks=[make_delivery(*entry) for entry in enumerate(workbooks)],
        ),
    )
    expected = run_reference_query("flagging_stage", listings=rows)
    for row in expected:
        for prefix, listing_id in (
            ("", row["listing_id"]),
            ("context_", row["context_id"]),
        ):
            row[f"{prefix}file_id"], row[f"{prefix}row_no"] = (
                listing_id // 100,
                listing_id % 100 + 2,
            )
    assert any(row["flag"] == "FLAGGED" for row in expected)
    assert_same_rows(result_df, expected)
