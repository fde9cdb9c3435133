"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import expr

from peerprice.operators.flags import flag_listings
from peerprice.plans.history import filter_by_extraction_date
from peerprice.queries import inputs
from peerprice.queries.catalog import QUERIES
from tests.support import configured, listing, make_normalized_df

SINGLE_PLAN_QUERIES = [
    "match_comparables",
    "peer_stats",
    "demand_context",
    "price_actions",
    "modal_price",
    "asof_peer_prices",
    "overnight_matches",
    "persistent_flags",
    "search_completeness",
    "snapshot_conflicts",
]


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, explain, name
):
    plan = explain(QUERIES[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_normalization_does_not_shuffle(spark, small_dir, explain):
    assert "Exchange" not in explain(inputs.listings(spark, small_dir))


def test_demand_context_pushes_down_focal_filter_and_prunes_columns(
    spark, small_dir, explain
):
    plan = explain(QUERIES["demand_context"](spark, small_dir))
    assert (
        plan.count("EqualNullSafe(operator_name,Focal)") == plan.count("ReadSchema") > 0
    )
    assert not any(
        "bus_type" in schema or "price" in schema
        for schema in re.findall("ReadSchema: .*", plan)
    )


def test_backfill_pushes_down_date_range_filter(spark, small_dir, explain):
    plan = explain(
        filter_by_extraction_date(
            inputs.raw_listings(spark, small_dir), ["2025-09-03", "2025-09-01"]
        )
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert "GreaterThanOrEqual(extracted_at,2025-09-01" in pushed_filters
    assert "LessThan(extracted_at,2025-09-04" in pushed_filters


@pytest.mark.parametrize("name", ["match_comparables", "overnight_matches"])
def test_pair_joins_read_materialized_inputs_without_rescanning_listings(
    spark, small_dir, name
):
    assert not any(
        "listings.parquet" in path
        for path in QUERIES[name](spark, small_dir).inputFiles()
    )


def test_snapshots_are_partially_aggregated_before_single_shuffle(
    spark, small_dir, explain
):
    plan = explain(QUERIES["competitor_offers"](spark, small_dir))
    assert "partial_min_by" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_hot_key_triggers_skew_handling_in_both_flagging_joins(spark, explain):
    replicated_df = make_normalized_df(
        spark, [listing(1, "Focal"), listing(2)]
    ).withColumn("n", expr("explode(sequence(1, 60000))"))
    skewed_df = replicated_df.repartition(8).withColumns(
        {
            "listing_id": expr("xxhash64(n, listing_id)"),
            "route_number": expr("IF(n <= 30000, 0, n % 500)"),
        }
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with configured(spark, skew_join_conf):
        flags_df = flag_listings(skewed_df)
        assert flags_df.toArrow().num_rows == 60_000
        assert len(re.findall(r"\) SortMergeJoin\(skew=true\)", explain(flags_df))) == 2
