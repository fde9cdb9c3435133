"""Tests for a listing store that is much larger than its change batches."""

import re

from peerprice.operators import screening
from peerprice.plans.corrections import ListingStore
from peerprice.sources import tables
from tests.messy import make_messy_changes, make_messy_listings
from tests.support import assert_same_rows, configured, run_reference_query, make_df
from tests.write_plans import plan_of, watched_writes


def test_stored_listings_are_bloom_filtered_before_joining_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(screening, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(tables, "COMPACT_BELOW_ROWS", 1)
    rows = make_messy_listings(300)
    changes = make_messy_changes(rows)[::-1]
    input_tables = {"listings": rows, "listing_changes": changes}
    store = ListingStore(spark, str(tmp_path))
    store.load(make_df(spark, rows))
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watched_writes() as plans:
        for batch_index in range(2):
            store.merge(make_df(spark, changes[batch_index::2], "listing_changes"))
        plans.append(plan_of(store.outcomes()))
    listing_scan_plans = [
        plan
        for plan in plans
        if re.search(r"FileScan parquet \[\S*departure_date#\d+\]", plan)
    ]
    assert len(listing_scan_plans) == 5 and all(
        "bit_or" in plan for plan in listing_scan_plans
    )
    assert_same_rows(
        store.listings.read(),
        run_reference_query("apply_listing_changes", **input_tables),
    )
    expected = run_reference_query("stream_listing_changes", **input_tables)
    assert_same_rows(store.outcomes().select(*expected[0]), expected)
