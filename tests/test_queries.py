"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from peerprice.queries.catalog import QUERIES
from peerprice.queries.definitions import STATEMENTS
from tests.support import assert_same_rows, configured, run_reference_query

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in STATEMENTS]
NON_EMPTY_QUERIES = [
    "flag_stats",
    "headline_metrics",
    "diagnose_key_overlap",
    "diagnose_match_funnel",
    "gap_distribution",
    "tolerance_sweep",
    "threshold_sweep",
    "rule_ablation",
    "daily_run",
]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, messy_dir, name):
    result_df = QUERIES[name](spark, messy_dir)
    expected = run_reference_query(name, messy_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", NON_EMPTY_QUERIES)
def test_report_returns_rows_for_empty_input(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_reference_query(name, empty_dir)
    )


@pytest.mark.parametrize("name", ["normalize_listings", "price_actions"])
def test_result_does_not_depend_on_session_settings(spark, messy_dir, name):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
    }
    with configured(spark, settings):
        assert_same_rows(
            QUERIES[name](spark, messy_dir), run_reference_query(name, messy_dir)
        )
