"""Tests that large-table join and merge optimizations match the unoptimized results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from peerprice.operators import relational, screening
from peerprice.operators.quantiles import exact_quantiles
from peerprice.sources.tables import Table
from tests.support import assert_same_rows, collect_dicts


def test_upsert_shuffles_unchanged_rows_only_to_compact_small_files(spark, tmp_path):
    def make_range_df(start, end, value):
        return spark.range(start, end).withColumns({"day": lit(1), "value": lit(value)})

    def count_rows_per_file():
        return sorted(
            pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        )

    initial_df = make_range_df(0, 15_000, "old")
    table = Table(spark, str(tmp_path / "table"), initial_df.schema, ("id",), ("day",))
    table.overwrite(initial_df)
    table.upsert(make_range_df(0, 2, "new"))
    assert count_rows_per_file() == [2, 14_998]
    table.upsert(make_range_df(1, 3, "new"))
    assert count_rows_per_file() == [15_000]
    assert sorted(row.id for row in table.read().where("value = 'new'").collect()) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_bloom_filtered_join_is_exact_with_duplicates_nulls_and_false_positives(
    spark, monkeypatch, how
):
    monkeypatch.setattr(screening, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(screening, "FILTER_WORDS", 4)
    left_df = spark.range(3000).selectExpr(
        "id", "nullif(id % 700, 0) as a", "string(nullif(id % 2, 0)) as b"
    )
    right_df = spark.range(150).selectExpr(
        "int(nullif(id % 100, 0)) as a", "string(nullif(id % 2, 0)) as b"
    )
    join_args = left_df, right_df, ["a", "b"], how, col("id") > 50
    assert_same_rows(
        screening.bloom_filtered_join(*join_args),
        collect_dicts(relational.block_join(*join_args)),
    )
    assert 500 < screening.split_by_bloom_filter(*join_args[:3])[0].count() < 3000


@pytest.mark.parametrize("interpolate", [True, False])
def test_small_group_optimization_preserves_quantiles(spark, monkeypatch, interpolate):
    monkeypatch.setattr(relational, "SMALL_GROUP_ROWS", 20)
    df = spark.range(400).selectExpr(
        "nullif(int(sqrt(id)), 3) as key", "nullif(id * id % 13, 0) / 7 as value"
    )
    args = (
        df,
        ["key"],
        "value",
        {"low": 0.0, "third": 0.33, "median": 0.5, "high": 1.0},
        None,
        interpolate,
    )
    assert_same_rows(
        exact_quantiles(*args, mostly_small=True), collect_dicts(exact_quantiles(*args))
    )
