"""Tests for flag rule boundary conditions, flag reports and review sampling."""

import math
from collections import Counter

from peerprice.analytics.actions import sample_flags_for_review
from peerprice.config import FlagRules
from peerprice.operators.flags import apply_flag_rules
from peerprice.operators.reports import flag_breakdown, flag_stats
from peerprice.queries import analysis
from tests.support import run_reference_query, collect_dicts

# Input: (price_diff_pct, price_diff in rupees, load_factor, is_top_rank, pool_size).
# Expected: (upper_pct, lower_pct, flag, direction, severity, confidence).
VERDICT_CASES = {
    (15.0, 150.0, 0.5, False, 5): (15, 15, "OK", None, None, "HIGH"),
    (15.1, 75.0, 0.5, False, 4): (15, 15, "OK", None, None, "MEDIUM"),
    (20.0, 200.0, 0.5, False, 3): (15, 15, "FLAGGED", "TOO HIGH", "LOW", "MEDIUM"),
    (30.0, 300.0, 0.80, False, 2): (15, 15, "FLAGGED", "TOO HIGH", "MEDIUM", "LOW"),
    (45.0, 450.0, None, False, 1): (15, 15, "FLAGGED", "TOO HIGH", "HIGH", "LOW"),
    (45.1, 451.0, 0.5, False, 5): (15, 15, "FLAGGED", "TOO HIGH", "CRITICAL", "HIGH"),
    (30.0, 300.0, 0.81, True, 5): (30, 15, "OK", None, None, "HIGH"),
    (282.8, 1459.0, 0.0, True, 12): (20, 25, "FLAGGED", "TOO HIGH", "CRITICAL", "HIGH"),
    (-25.0, -250.0, 0.29, False, 5): (15, 25, "OK", None, None, "HIGH"),
    (-25.0, -250.0, 0.30, True, 5): (20, 15, "FLAGGED", "TOO LOW", "MEDIUM", "HIGH"),
    (-55.1, -551.0, 0.10, False, 5): (15, 25, "FLAGGED", "TOO LOW", "CRITICAL", "HIGH"),
    (-50.0, -75.0, 0.5, False, 5): (15, 15, "OK", None, None, "HIGH"),
    (-20.0, -200.0, -math.inf, False, 5): (15, 25, "OK", None, None, "HIGH"),
    (None, None, 0.5, False, 5): (15, 15, "OK", None, None, "HIGH"),
    (None, None, 0.5, False, 0): (None, None, "NO COMPARABLES", None, None, None),
}


def judge_cases(spark, cases, rules=FlagRules()):
    schema = "price_diff_pct double, price_diff double, load_factor double, is_top_rank boolean, pool_size long"
    rows = [(*case, 1000.0 if case[-1] else None) for case in cases]
    return apply_flag_rules(
        spark.createDataFrame(rows, f"{schema}, peer_median double"), rules
    )


def test_flag_rules_at_boundary_values(spark):
    flags_df = judge_cases(spark, VERDICT_CASES).select(
        "upper_pct", "lower_pct", "flag", "direction", "severity", "confidence"
    )
    assert dict(zip(VERDICT_CASES, map(tuple, flags_df.collect()))) == VERDICT_CASES


def test_flag_rules_are_configurable(spark):
    rules = FlagRules(base_pct=5, min_gap=10, critical_excess=1, high_confidence_pool=2)
    actual = judge_cases(spark, [(6.5, 11.0, 0.5, False, 2)], rules).first()
    assert (actual.severity, actual.confidence) == ("CRITICAL", "HIGH")


def test_flag_rate_excludes_listings_without_comparables(spark):
    cases = (
        [(50.0, 500.0, 0.5, False, 5)] * 4
        + [(0.0, 0.0, 0.5, False, 5)] * 4
        + [(None, None, 0.5, False, 0)] * 2
    )
    assert [row.value for row in flag_stats(judge_cases(spark, cases)).collect()] == [
        10,
        8,
        4,
        4,
        0,
        50,
    ]


def test_reports_when_no_listing_has_comparables(spark):
    flags_df = judge_cases(spark, [(None, None, 0.5, False, 0)])
    assert [row.value for row in flag_stats(flags_df).collect()] == [
        1,
        0,
        0,
        0,
        0,
        None,
    ]
    assert flag_breakdown(flags_df).isEmpty()


def test_review_sample_covers_all_strata_and_weights_sum_to_flagged_count(
    spark, small_dir
):
    def get_row_key(row):
        return tuple(
            row[name]
            for name in (
                "direction",
                "severity",
                "listing_id",
                "context_id",
                "price_diff_pct",
            )
        )

    flagged_keys = {
        get_row_key(row)
        for row in run_reference_query("flagging_stage", small_dir)
        if row["flag"] == "FLAGGED"
    }
    sample = collect_dicts(analysis.flag_review_sample(spark, small_dir))
    assert len(set(map(get_row_key, sample)) & flagged_keys) == len(sample)
    assert math.isclose(sum(row["weight"] for row in sample), len(flagged_keys))
    for stratum, size in Counter(key[:2] for key in flagged_keys).items():
        draws = sorted(
            (row["draw_no"], row["stratum_size"])
            for row in sample
            if get_row_key(row)[:2] == stratum
        )
        assert draws == [(index + 1, size) for index in range(min(size, 25))]


def test_review_sample_is_deterministic_and_uniform(spark):
    flags_df = spark.range(4000).selectExpr(
        "id listing_id",
        "id context_id",
        "50d price_diff_pct",
        "'FLAGGED' flag",
        "'TOO HIGH' direction",
        "'LOW' severity",
    )
    sample, repartitioned_sample = (
        sorted(sample_flags_for_review(df, 400).collect())
        for df in (flags_df, flags_df.repartition(7))
    )
    assert sample == repartitioned_sample
    assert all(
        70 <= count <= 130
        for count in Counter(row.listing_id // 1000 for row in sample).values()
    )
