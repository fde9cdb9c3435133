"""Tests for the exact Jaccard similarity join against a brute-force reference."""

from itertools import combinations

import pytest

from peerprice.llm import frames, jaccard_join, linking, queries
from peerprice.llm.definitions import TRIGRAM_COMPONENTS_SQL
from peerprice.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_jaccard_links,
)
from tests.llm.corpus import (
    run_duckdb_query,
    components,
    make_near_duplicate_docs,
    prose,
    shingles,
    make_df,
    collect_tuples,
    with_extra_columns,
    words,
)


@pytest.mark.parametrize(
    ("seed", "width", "threshold"), [(1, 3, 0.9), (2, 5, 0.8), (3, 2, 0.75)]
)
def test_components_match_brute_force(spark, monkeypatch, seed, width, threshold):
    monkeypatch.setattr(linking, "MEMBERS_PER_LANE", 2)
    monkeypatch.setattr(linking, "PAIRS_PER_COPY", 2)
    monkeypatch.setattr(linking, "CROWD", seed)
    monkeypatch.setattr(jaccard_join, "GRAMS_PER_FRAGMENT", 500)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = make_near_duplicate_docs(seed)
    result = jaccard_components(make_df(spark, rows).repartition(3), width, threshold)
    assert dict(collect_tuples(result.drop("n_shingles"))) == components(
        rows, width, threshold
    )


def test_finds_all_links_between_distinct_shingle_sets(spark):
    rows = sorted(make_near_duplicate_docs(4), reverse=True)
    min_id_by_set = {frozenset(shingles(text, 5)): doc_id for doc_id, text in rows}
    expected = [
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    pairs, members = find_jaccard_links(make_df(spark, rows))
    assert sorted(collect_tuples(pairs)) == sorted(expected)
    assert dict(collect_tuples(members)) == {
        i: min_id_by_set[frozenset(shingles(text, 5))] for i, text in rows
    }


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_summed_overlaps = jaccard_join._summed_overlaps

    def summed_overlaps_spy(pairs, segmented):
        pair_counts.append(pairs.count())
        return original_summed_overlaps(pairs, segmented)

    monkeypatch.setattr(jaccard_join, "_summed_overlaps", summed_overlaps_spy)
    base = words(150, 1)
    texts = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1500)
    ]
    result = jaccard_components(make_df(spark, list(enumerate(texts * 2))), 3, 0.9)
    assert collect_tuples(result.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) < 5 * 1500


def test_handles_edge_case_rows(spark):
    long_text = prose(60_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "a b"),
        (4, "a b"),
        (None, "A\nb"),
        (5, long_text),
    ]
    # Docs 7 and 8 share 9 of 10 shingles (exactly the threshold); docs 9 and 10 share only 8.
    rows += [(6, f"{long_text} more"), (7, prose(12, 2)), (8, prose(11, 2))]
    rows += [(9, prose(12, 3)), (10, prose(10, 3))]
    docs = with_extra_columns(
        make_df(spark, rows), "set_id", "n_shingles", "component_id"
    )
    result = sorted(
        collect_tuples(jaccard_components(docs, 3, 0.9)), key=lambda row: row[0] or 0
    )
    _, shingle_counts, component_ids = zip(*result)
    assert shingle_counts == (1, 0, 0, 0, 1, 1, 59_998, 59_999, 10, 9, 10, 8)
    assert component_ids == (4, 1, 2, 3, 4, 4, 5, 5, 7, 7, 9, 10)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (5, "A B"),
        (None, "a b"),
        (6, None),
        (7, None),
        (8, "c"),
        (8, "d"),
    ]
    rows += [(None, "e"), (None, "e"), (None, "f")]
    docs = with_extra_columns(make_df(spark, rows), "component_id", "count")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (3, "a b"),
        (6, None),
        (7, None),
        (8, "c"),
        (8, "d"),
        (None, "e"),
        (None, "f"),
    ]
    assert (
        sorted((row[:2] for row in collect_tuples(deduplicated)), key=str) == expected
    )


def test_trigram_components_match_reference_sql(spark, medium_dir):
    result = sorted(collect_tuples(queries.trigram_components(spark, medium_dir)))
    assert result == run_duckdb_query(TRIGRAM_COMPONENTS_SQL, medium_dir, "documents")
