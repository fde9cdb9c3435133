"""Tests for jump consistent hashing and slot numbering within shards."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from peerprice.llm import queries
from peerprice.llm.sharding import assign_shards, jump_hash, get_shard_id, write_shards
from tests.llm.corpus import make_df, collect_tuples, with_extra_columns


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    df = make_df(spark, [(key,) for key in keys], "key long")
    actual = df.select(*(jump_hash(col("key"), count) for count in shard_counts))
    assert collect_tuples(actual) == [
        tuple(reference_jump_hash(key, count) for count in shard_counts) for key in keys
    ]


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    transitions = collect_tuples(
        spark.range(50_000)
        .groupBy(get_shard_id("id", 24), get_shard_id("id", 25))
        .count()
    )
    assert {after for before, after, _ in transitions if before != after} == {24}
    assert sum(n for _, after, n in transitions if after == 24) == pytest.approx(
        2000, rel=0.1
    )
    assert all(
        n == pytest.approx(2000, rel=0.1)
        for before, after, n in transitions
        if before == after
    )


def test_hot_key_maps_to_one_shard_and_slots_are_independent_of_partitioning(spark):
    source = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(3000).withColumn("source", source)
    baseline, repartitioned = (
        sorted(assign_shards(input_df, 7, "source", "id").collect())
        for input_df in (df, df.repartition(3))
    )
    assert (
        baseline == repartitioned
        and len({row.shard for row in baseline if row.source == "hot"}) == 1
    )
    assert_contiguous_slots(baseline)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(900), 3, "id", "id"), f"{tmp_path}/shards")
    slots_by_shard = [
        pq.read_table(f"{tmp_path}/shards/shard={n}")["slot"].to_pylist()
        for n in range(3)
    ]
    assert sum(map(len, slots_by_shard)) == 900 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (None, ""), (1, "same"), (1, "same"), (2, "x" * 1_000_000)]
    docs = with_extra_columns(make_df(spark, rows), "shard", "slot", "count")
    result = assign_shards(docs, 3)
    assert result.columns == ["doc_id", "text", "count", "a.b", "row", "shard", "slot"]
    assignments = result.collect()
    assert (
        len(assignments) == 5
        and len({(row.doc_id, row.shard) for row in assignments}) == 3
    )
    assert_contiguous_slots(assignments)
    assert assign_shards(docs.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


def test_document_shards_query_uses_no_python_udfs(spark, small_dir):
    result = queries.document_shards(spark, small_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in queries.read_table(spark, small_dir).collect()
    }
    assignments = result.collect()
    assert sorted(row[:4] for row in assignments) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        for row in assignments
    )
    assert_contiguous_slots(assignments)
