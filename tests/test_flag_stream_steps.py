"""Tests for the query plans executed by one micro-batch of the flag stream."""

from peerprice.sources.stages import read_stage
from peerprice.streaming.benchmark import stream_flags
from peerprice.streaming.feeds import Feed
from tests.support import assert_same_rows, run_reference_query, listing, write_rows
from tests.write_plans import extract_shuffle_keys, watched_writes


def test_micro_batch_is_aggregated_only_once(spark, tmp_path):
    rows = [listing(1, "Focal", 900), listing(2), listing(3, price=400, srp_rank="1/9")]
    write_rows(tmp_path / "feed/1.parquet", rows)
    with watched_writes() as plans:
        stream_flags(
            spark, Feed(str(tmp_path / "feed")), str(tmp_path)
        ).awaitTermination()
    assert (
        sum("focal_id" in keys for keys in extract_shuffle_keys("\n".join(plans))) == 1
    )
    assert_same_rows(
        read_stage(spark, str(tmp_path), "flags"),
        run_reference_query("flagging_stage", listings=rows),
    )
