"""Tests for MinHash signatures and near-duplicate detection against a brute-force reference."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from peerprice.llm import queries
from peerprice.llm.arrays import RaggedArray
from peerprice.llm.minhash import (
    MinHash,
    as_hex,
    estimate_jaccard,
    find_near_duplicates,
    with_signatures,
)
from peerprice.llm.shingles import hash_shingles
from tests.llm.corpus import (
    components,
    make_near_duplicate_docs,
    prose,
    shingles,
    make_df,
    collect_tuples,
    with_extra_columns,
)


def test_jaccard_estimate_is_close_to_exact_similarity(spark):
    rows = [
        (prose(400, n), f"{prose(20 * n, n)} {prose(400 - 20 * n, -n - 99)}")
        for n in range(21)
    ]
    signatures_df = with_signatures(
        make_df(spark, rows, "a string, b string"), {"a": "a", "b": "b"}
    )
    estimates = [
        value for (value,) in signatures_df.select(estimate_jaccard("a", "b")).collect()
    ]
    shingle_sets = [(shingles(a, 5), shingles(b, 5)) for a, b in rows]
    errors = [
        value - len(a & b) / len(a | b)
        for value, (a, b) in zip(estimates, shingle_sets)
    ]
    assert (estimates[0], estimates[-1]) == (0, 1)
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors)) / len(errors) < 0.03


def test_signature_is_minimum_hash_per_permutation():
    minhash = MinHash()
    zero_signature, one_signature = minhash.signatures(
        RaggedArray(np.array([0, 1], np.uint64), np.arange(3))
    ).tolist()
    permutations = [
        ((h1 - h0) % 2**32, h0) for h0, h1 in zip(zero_signature, one_signature)
    ]
    assert len(set(permutations)) == 128 and all(
        multiplier % 2 for multiplier, _ in permutations
    )
    texts = [prose(length, length) for length in (0, 1, 5, 0, 6, 300)]
    for text, signature in zip(
        texts, minhash.signatures(hash_shingles(pa.array(texts), 5)).tolist()
    ):
        shingle_texts = pa.array(["", *map(" ".join, shingles(text, 5))])
        hashes = hash_shingles(shingle_texts, 5).values.tolist()
        expected = [
            min(((a * x + b) % 2**32 for x in hashes), default=2**32 - 1)
            for a, b in permutations
        ]
        assert signature == expected


def test_fingerprint_report_compares_text_with_edited_and_next_text(spark):
    rows = [(1, "a b", "a b", "c"), (2, "A b", "x", "a b"), (3, None, "", None)]
    versions = make_df(
        spark, rows, "doc_id long, text string, edited_text string, next_text string"
    )
    report = queries.fingerprint_report(versions, versions).orderBy("doc_id")
    actual = report.select("n_chars", "near_edited", "near_next", "component_id")
    assert collect_tuples(actual) == [(3, 1, 0, 1), (3, 0, 1, 1), (0, 1, 1, 3)]


def test_signatures_handle_edge_case_rows(spark):
    prefix = prose(50_000, 1)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one  TWO",
        "two one",
        prefix,
        f"{prefix} {prose(50_000, 2)}",
    ]
    docs = with_extra_columns(
        make_df(spark, [(None, text) for text in texts]), "signature"
    )
    signatures = [
        signature
        for (signature,) in with_signatures(docs).select(as_hex("signature")).collect()
    ]
    assert [signatures.index(signature) for signature in signatures] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
    ]
    assert signatures[0] == "f" * 1024 and {*map(len, signatures)} == {1024}
    assert with_signatures(docs.limit(0)).count() == 0


def test_hex_encoding_is_lossless(spark):
    encoded = spark.range(1).select(as_hex(lit([1, -2, -(2**31)]))).first()[0]
    assert encoded == "00000001" + "fffffffe" + "80000000"


def test_near_duplicate_clusters_match_brute_force(spark):
    rows = make_near_duplicate_docs(1)
    assert dict(
        collect_tuples(find_near_duplicates(make_df(spark, rows)))
    ) == components(rows, 5, 0.8)


def test_clustering_handles_edge_case_rows(spark):
    long_text = prose(60_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "a b"),
        (4, "a b"),
        (None, "A b"),
        (5, long_text),
    ]
    # Docs 7 and 8 share 8/10 shingles (exactly at the threshold); docs 9 and 10 share 7/10 (below it).
    rows += [(6, f"{long_text} more"), (7, prose(14, 2)), (8, prose(12, 2))]
    rows += [(9, prose(14, 3)), (10, prose(11, 3))]
    docs = with_extra_columns(make_df(spark, rows), "set_id", "bands", "component_id")
    actual = sorted(
        collect_tuples(find_near_duplicates(docs)), key=lambda row: row[0] or 0
    )
    assert [component for _, component in actual] == [
        4,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        7,
        7,
        9,
        10,
    ]


def test_empty_input_produces_no_clusters(spark):
    assert collect_tuples(find_near_duplicates(make_df(spark, []))) == []
