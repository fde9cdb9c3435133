"""Tests for the Merkle manifest against a pure-Python reference implementation."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peerprice.llm import merkle
from peerprice.llm.merkle import (
    TreeLayout,
    ParentNode,
    build_manifest,
    compute_root_from_proof,
    read_manifest,
)
from tests.llm.corpus import prose, make_df, collect_tuples, with_extra_columns
from tests.llm.plain_merkle import DOC_SCHEMA, digest, folded, leaf_of, manifest


def make_documents(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, source, "en", n, prose(3, n))
        for n, source in enumerate(sources)
    ]


def assert_proofs(actual_manifest, rows, fanout=3):
    actual = [
        (*row[:-1], [*map(tuple, row[-1])])
        for row in collect_tuples(actual_manifest.proofs())
    ]
    expected = [(row[0], *rest) for row, *rest in manifest(rows, fanout)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_parent_node_midstates_are_reusable():
    parent = ParentNode(["a", "b", "c"])
    digests = [parent.fold(slot, "x") for slot in (0, 1, 2, 1)]
    assert digests == [digest("xbc"), digest("axc"), digest("abx"), digest("axc")]
    assert parent.fold(2, "c") == parent.digest == digest("abc")


@pytest.mark.parametrize(("fanout", "tile"), [(3, 9), (2, 5), (3, 1024)])
def test_proofs_match_reference_for_any_tile_size(spark, monkeypatch, fanout, tile):
    monkeypatch.setattr(merkle, "MAX_TILE_NODES", tile)
    sizes = {"hot": 82, None: 10, "": 9, "Z": 1, "é": 2, "￿": 3, "😀": 4}
    rows = make_documents(sizes | {f"s{n}": 1 for n in range(3)} | {"t": 28})
    result = build_manifest(
        make_df(spark, rows, DOC_SCHEMA).repartition(3), TreeLayout(fanout=fanout)
    )
    assert_proofs(result, rows, fanout)
    assert (
        result.proofs()
        .where(compute_root_from_proof("leaf", "proof") != col("root"))
        .isEmpty()
    )
    assert (
        result.entries.groupBy("tree", "tile").count().agg(F.max("count")).first()[0]
        <= tile
    )


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = make_documents({"a": 11, "b": 2})
    build_manifest(make_df(spark, rows, DOC_SCHEMA)).write(str(tmp_path / "manifest"))
    changed = (*rows[0][:-1], "other")
    moved = (rows[1][0], "b", *rows[1][2:])
    added = (999, *rows[2][1:])
    current_by_id = {row[0]: row for row in [changed, moved, added, *rows[3:]]}
    docs = with_extra_columns(
        make_df(spark, current_by_id.values(), DOC_SCHEMA), "leaf"
    )
    stored = read_manifest(spark, str(tmp_path / "manifest"))

    expected = {
        (
            row[0],
            (
                folded(leaf_of(current_by_id[row[0]]), proof)
                if row[0] in current_by_id
                else None
            ),
            row in rows[3:],
        )
        for row, *_, proof in manifest(rows)
    }
    assert (
        set(
            collect_tuples(
                stored.audit(docs).select("doc_id", "folded_root", "verified")
            )
        )
        == expected
    )
    assert {row[:5] for row in collect_tuples(stored.unlisted(docs))} == {
        changed,
        moved,
        added,
    }


@pytest.fixture(scope="module")
def release(spark):
    rows = make_documents({"a": 11, "b": 4, "c": 3}) + [(None, "b", "en", 1, "x")]
    return rows, build_manifest(make_df(spark, rows, DOC_SCHEMA), TreeLayout(fanout=2))


def test_audit_detects_tampered_row_despite_forged_entry_or_manifest(spark, release):
    rows, original = release
    # The tampered text is synthetic test data.
    tampered_row = (*rows[0][:-1], "forged")
    docs = make_df(spark, [tampered_row, *rows[1:]], DOC_SCHEMA)
    patched = replace(
        original,
        entries=original.entries.replace(
            leaf_of(rows[0]), leaf_of(tampered_row), "leaf"
        ),
    )
    failed_df = patched.audit(docs).where("not verified").select("doc_id")
    assert set(collect_tuples(failed_df)) == {row[:1] for row in rows if row[1] == "a"}

    published_root = original.root()
    rebuilt = build_manifest(docs, original.layout)
    assert published_root == manifest(rows, 2)[0][3]
    assert collect_tuples(
        original.audit(docs, published_root).where("not verified").select("doc_id")
    ) == [tampered_row[:1]]
    assert rebuilt.audit(docs, published_root).where("verified").isEmpty()
    with pytest.raises(ValueError, match="different roots"):
        replace(original, paths=original.paths.unionByName(rebuilt.paths)).root()


def test_incremental_update_matches_full_rebuild_and_reports_changes(
    spark, tmp_path, release
):
    rows, original = release
    original.write(str(tmp_path / "manifest"))
    previous = read_manifest(spark, str(tmp_path / "manifest"))
    assert previous.layout == original.layout

    upserts = [
        (*rows[0][:-1], None),
        (rows[1][0], None, *rows[1][2:]),
        rows[2],
        rows[3],
        rows[3],
    ]
    upserts += [(999, "d", "en", 0, "")]
    docs = with_extra_columns(make_df(spark, upserts, DOC_SCHEMA), "leaf")
    current = previous.updated(docs, make_df(spark, [rows[4], rows[-1]], DOC_SCHEMA))
    assert_proofs(current, upserts + rows[5:-1], 2)
    expected = {
        rows[0][0]: "changed",
        rows[1][0]: "changed",
        rows[3][0]: "added",
        999: "added",
    }
    assert dict(collect_tuples(current.changes_since(previous))) == expected | {
        rows[4][0]: "removed",
        None: "removed",
    }
    assert current.changes_since(current).isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [
        (None,) * 5,
        (None,) * 5,
        (1, "s", None, 0, ""),
        (1, "s", None, 0, None),
        (1, "s", "-", -1, "-"),
    ]
    rows += [(None, "s", "de", 1, "ä😀"), (2, "s", "en", 9, prose(200_000, 1))] + [
        (3, "s", "en", 1, "x")
    ] * 7
    docs = with_extra_columns(
        make_df(spark, rows, DOC_SCHEMA), "leaf", "tree", "position", "root"
    )
    result = build_manifest(docs)
    assert_proofs(result, rows)
    assert collect_tuples(result.audit(docs).groupBy("verified").count()) == [
        (True, len(rows))
    ]


def test_single_leaf_is_root_and_empty_input_has_no_entries(spark):
    rows = make_documents({"a": 1})
    docs = make_df(spark, rows, DOC_SCHEMA)
    leaf = leaf_of(rows[0])
    assert collect_tuples(build_manifest(docs).audit(docs)) == [
        (-500, leaf, leaf, leaf, [], leaf, True)
    ]
    empty = build_manifest(docs.limit(0))
    assert collect_tuples(empty.audit(docs)) == [] and empty.root() is None
