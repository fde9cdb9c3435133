"""Tests comparing the generic operators with naive reference implementations."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lag, lit

from peerprice.operators import relational
from peerprice.operators.components import connected_components
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.sequences import add_running_totals, with_lag_or_lead
from tests.support import BASE_TIMESTAMP, assert_same_rows, configured, collect_dicts

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_weighted_quantiles_match_numpy_on_expanded_values(spark, interpolate, method):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(500)],
        "one bucket": [1 + rng.random() * 1e-9 for _ in range(200)],
        "extremes": [-1e300, -1e-300, -0.0, 0.0, 1e-300, 1e300],
        "single": [7.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [
        (name, value, rng.randint(1, 4))
        for name, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(
        [*rows, ("spread", None, 9), ("no values", None, 1)],
        "name string, value double, n long",
    )
    probabilities = {
        f"q{n}": probability
        for n, probability in enumerate([0.0, 0.125, 0.25, 0.5, 0.75, 1.0])
    }
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(
            df, ["name"], "value", probabilities, "n", interpolate
        ).collect()
    }
    assert set(actual) == set(groups)
    for name in groups:
        expanded = [
            value
            for group, value, weight in rows
            if group == name
            for _ in range(weight)
        ]
        assert actual[name] == pytest.approx(
            np.quantile(expanded, list(probabilities.values()), method=method), 1e-13, 0
        )


def test_running_totals_accumulate_across_range_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        totals_df = add_running_totals(
            spark.range(1000), [desc("id")], {"position": lit(1), "total": col("id")}
        )
        assert sorted(totals_df.collect()) == [
            (n, 1000 - n, sum(range(n, 1000))) for n in range(1000)
        ]


@pytest.mark.parametrize("later", [False, True])
def test_lag_and_lead_cross_time_bucket_boundaries(spark, later):
    rng = random.Random(0)
    seconds_by_key = {
        "dense": rng.sample(range(400), 200),
        "sparse": rng.sample(range(9000), 80),
        None: [59, 60],
        "alone": [0],
    }
    rows = [
        (key, BASE_TIMESTAMP + dt.timedelta(seconds=second), second)
        for key in seconds_by_key
        for second in seconds_by_key[key]
    ]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, value int")
    expected_col = lag("value", -1 if later else 1).over(
        Window.partitionBy("key").orderBy("at")
    )
    actual_df = with_lag_or_lead(df, ["key"], "at", "other", col("value"), later)
    assert_same_rows(actual_df, collect_dicts(df.withColumn("other", expected_col)))


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(500, 600)],
        (700, 701),
        (701, 702),
        (702, 700),
        (701, 700),
    ]
    actual_df = connected_components(
        spark.createDataFrame([*edges, (800, 800)], "a long, b long"), "a", "b"
    )
    members = {-100: chain, 500: [999, *range(500, 600)], 700: [700, 701, 702]}
    assert sorted(actual_df.collect()) == sorted(
        (node, component_id)
        for component_id in members
        for node in members[component_id]
    )


def test_salting_distributes_hot_keys_and_preserves_join_result(spark):
    left_df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 400 THEN NULL WHEN id < 700 THEN 1 ELSE id END AS key"
    )
    right_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (1, "c"), (800, "d")], "key long, name string"
    )
    salted_sides = relational.salt_sides(
        left_df, right_df, ["key"], "id", pairs_per_salt=100
    )
    joined_df = relational.block_join(*salted_sides, ["key", "salt"])
    assert joined_df.where("key IS NULL").select("salt").distinct().count() == 8
    assert_same_rows(
        joined_df.drop("salt"),
        collect_dicts(relational.block_join(left_df, right_df, ["key"])),
    )


def test_salts_small_left_side_with_high_join_fanout(spark):
    left_df, right_df = (spark.range(n).withColumn("key", lit(1)) for n in (200, 5000))
    salted_df, _ = relational.salt_sides(
        left_df, right_df, ["key"], "id", pairs_per_salt=100_000
    )
    assert salted_df.select("salt").distinct().count() == 10
