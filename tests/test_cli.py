"""Tests for the command-line interface."""

import pytest

from peerprice.cli import JOBS, main
from peerprice.sources.handoff import read_csv
from peerprice.sources.stages import read_stage
from peerprice.streaming.benchmark import offers_table
from tests.support import make_change, listing, write_rows

ROWS = [listing(1, "Alder", 900), listing(2, "Birch", 500, departure_time="23:00")]


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert f"peerprice {job}" in capsys.readouterr().out


def test_daily_job_applies_options_and_flags_can_be_exported(spark, tmp_path):
    source_path = write_rows(tmp_path / "listings.parquet", ROWS)
    output_dir = str(tmp_path / "out")
    options = [
        "--focal",
        "Alder",
        "--dep-window",
        "120",
        "--base-pct",
        "20",
        "--writer",
        "builtins:str.upper",
    ]
    main(
        [
            "daily",
            "--listings",
            source_path,
            "--output",
            output_dir,
            "--as-of",
            "2025-10-01",
            *options,
        ]
    )
    (brief_path,) = (tmp_path / "out/brief_text/as_of=2025-10-01").glob("*.txt")
    assert brief_path.read_text("utf-8").startswith(
        "ALDER DAILY PRICING BRIEF — 01 Oct 2025\n"
    )
    assert "ALDER WAP: ₹900" in brief_path.read_text("utf-8")

    for _ in range(2):
        main(["export", "--flags", output_dir, "--output", output_dir])
    assert read_csv(spark, output_dir, "flags").select(
        "upper_pct", "severity"
    ).collect() == [(20, "CRITICAL")]
    assert read_csv(spark, output_dir, "breakdown").collect() == [
        ("TOO HIGH", "CRITICAL", 1)
    ]
    assert read_csv(spark, output_dir, "stats").count() == 6


def test_daily_job_reads_changes_merged_into_listing_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    source_path = write_rows(tmp_path / "listings.parquet", [listing(1, "Focal", 500)])
    price_update = make_change(1, "update", 0, listing(1, "Focal", 650))
    changes_path = write_rows(
        tmp_path / "changes.parquet", [price_update], "listing_changes"
    )

    def run_and_get_focal_price():
        path_args = ["--listings", f"{store_dir}/listings", "--output", output_dir]
        main(["daily", *path_args, "--as-of", "2025-10-01", "--until", "matching"])
        return read_stage(spark, output_dir, "summary").first().focal_price

    main(["load-store", "--listings", source_path, "--store", store_dir])
    assert run_and_get_focal_price() == 500
    main(["merge-changes", "--changes", changes_path, "--store", store_dir])
    assert run_and_get_focal_price() == 650


def test_streaming_job_processes_available_files_and_stops(spark, tmp_path):
    write_rows(tmp_path / "feed/1.parquet", ROWS)
    main(
        [
            "stream-offers",
            "--feed",
            str(tmp_path / "feed"),
            "--output",
            str(tmp_path),
            "--focal",
            "Alder",
            "--files-per-batch",
            "1",
        ]
    )
    offers_df = offers_table(spark, str(tmp_path)).read()
    assert [row.operator_name for row in offers_df.collect()] == ["Birch"]
    assert spark.read.parquet(str(tmp_path / "offers")).count() == 1


def test_query_output_is_written_under_query_name(spark, tmp_path):
    write_rows(tmp_path / "listings.parquet", ROWS)
    main(
        [
            "query",
            "--name",
            "modal_price",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "modal_price")).count() == 2


def test_key_diagnostics_accept_any_listings_path(spark, tmp_path):
    path_args = [
        "--listings",
        write_rows(tmp_path / "ingested", ROWS),
        "--output",
        str(tmp_path),
    ]
    for job in ("diagnose-join-keys", "diagnose-key-overlap"):
        main([job, *path_args, "--focal", "Alder"])
    assert spark.read.parquet(str(tmp_path / "join_keys")).count() == 10
    overlap_df = spark.read.parquet(str(tmp_path / "key_overlap")).where(
        "section = 'route_date'"
    )
    assert overlap_df.first().n == 1
