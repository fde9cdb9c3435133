"""Tests for sketches, secondary blocking keys and near-duplicate join cost on boilerplate-heavy text."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerprice.llm import bucket_keys, linking, minhash
from peerprice.llm.arrays import RaggedArray, offsets_from_lengths
from peerprice.llm.jaccard_join import jaccard_components
from peerprice.llm.shingles import mix64
from peerprice.llm.sketches import (
    SketchBatch,
    compute_overlap_upper_bounds,
    build_parity_sketches,
)
from tests.llm.corpus import components, prose, make_df, collect_tuples

TEXT_POOL = [prose(100, -1000 - n) for n in range(100)]
TEMPLATE = " ".join(TEXT_POOL[:15])


def hash_sets(sets):
    rows = [np.sort(mix64(np.array(sorted(members), np.uint64))) for members in sets]
    return RaggedArray(np.concatenate(rows), offsets_from_lengths([*map(len, rows)]))


def compute_overlap_bound(a, b):
    sketches = SketchBatch(build_parity_sketches(hash_sets([a, b])))
    return compute_overlap_upper_bounds(
        sketches, sketches, np.array([0]), np.array([1])
    )[0]


def make_shingle_sets_df(spark, sets):
    rows = hash_sets(sets)
    sketches = build_parity_sketches(rows).to_pylist()
    shingles = [row.view(np.int64) for row in rows]
    schema = "set_id long, size long, sketch binary, shingles array<long>"
    return make_df(
        spark, zip(range(len(sets)), rows.lengths, sketches, shingles), schema
    )


def templated(number):
    return f"{TEMPLATE} {prose(400, number + 5000)}"


def assembled(number):
    return " ".join(random.Random(number).sample(TEXT_POOL, 30))


def make_texts_with_near_duplicates(make_text, count):
    """Return `count` (doc_id, text) rows where every tenth text is the previous one plus a few words."""
    return [
        (n, f"{make_text(n - 1)} and so on" if n % 10 == 9 else make_text(n))
        for n in range(count)
    ]


@pytest.fixture
def work(monkeypatch):
    """Record the number of sketch comparisons and candidate pairs left to verify for each batch."""
    counts = []
    original_plausible_pairs = linking._plausible_pairs

    def plausible_pairs_spy(postings, sets, threshold):
        pairs = original_plausible_pairs(postings, sets, threshold)
        counts.append((linking.count_comparisons(postings), pairs.count()))
        return pairs

    monkeypatch.setattr(linking, "_plausible_pairs", plausible_pairs_spy)
    return counts


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 3000), st.integers(0, 3000), st.integers(0, 3000))
def test_sketch_bound_never_underestimates_overlap(common, left, right):
    a = range(left + common)
    b = range(left, left + common + right)
    assert common <= compute_overlap_bound(a, b) <= min(len(a), len(b))


@pytest.mark.parametrize("size", [200, 2_000, 200_000])
def test_sketch_bound_prunes_pair_below_threshold_across_set_sizes(size):
    overlap = compute_overlap_bound(
        range(size), range(size * 18 // 100, size * 118 // 100)
    )
    assert overlap / (2 * size - overlap) < 0.8


@given(
    st.integers(1, 10**6),
    st.fractions(0, 1),
    st.sampled_from(["0.51", "0.8", "0.9", "0.999", "1"]),
)
def test_size_compatible_sets_share_sufficient_fragment_count(size, step, threshold):
    threshold = Fraction(threshold)
    larger_size = int(size + step * (size / threshold - size))
    small_set_counts, large_set_counts = (
        {*bucket_keys.fragment_counts(n, threshold)} for n in (size, larger_size)
    )
    assert (
        max(small_set_counts & large_set_counts) > size / threshold - size
        and len(large_set_counts) <= 3
    )


@pytest.mark.parametrize(
    "key", [bucket_keys.rare_shingle_postings, bucket_keys.equal_fragment_postings]
)
def test_blocking_key_has_no_false_negatives(spark, key):
    rng, threshold = random.Random(1), Fraction(4, 5)
    sets = [
        frozenset(rng.sample(range(n), n - rng.randrange(n // 4)))
        for n in [9, 20, 24, 90] * 30
    ]
    sets = list(set(sets))
    sets_df = make_shingle_sets_df(spark, sets).selectExpr(
        "xxhash64(set_id) set_id", "size", "sketch", "shingles"
    )
    links = linking.Linker(sets_df, minhash._compute_overlaps, threshold).links(
        key(sets_df, threshold)
    )
    expected_pairs = [
        (a, b) for a, b in combinations(sets, 2) if len(a & b) >= threshold * len(a | b)
    ]
    result = sorted(collect_tuples(links.select("sizes", "overlap")))
    assert result == sorted((len(a) + len(b), len(a & b)) for a, b in expected_pairs)


def test_links_similar_members_that_do_not_match_bucket_center(spark):
    sets_df = make_shingle_sets_df(
        spark, [range(start, start + 10) for start in (0, 1, 50, 100, 101, 102)]
    )
    postings = sets_df.selectExpr(
        "0L bucket", "set_id", "size", "size reach", "set_id centrality"
    )
    components_df = linking.Linker(
        sets_df, minhash._compute_overlaps, Fraction(4, 5)
    ).classes(postings)
    assert dict(collect_tuples(components_df)) == {0: 0, 1: 0, 3: 3, 4: 3, 5: 3}


@pytest.mark.parametrize(
    ("make", "join", "width", "threshold"),
    [
        (
            templated,
            lambda docs, _, threshold: minhash.find_near_duplicates(docs, threshold),
            5,
            0.8,
        ),
        (assembled, jaccard_components, 3, 0.9),
    ],
    ids=["minhash", "exact"],
)
def test_comparisons_scale_linearly_on_long_texts_with_boilerplate(
    spark, work, make, join, width, threshold
):
    totals = []
    for count in (250, 1000):
        rows = make_texts_with_near_duplicates(make, count)
        result = dict(
            collect_tuples(
                join(make_df(spark, rows), width, threshold).select(
                    "doc_id", "component_id"
                )
            )
        )
        assert result == {n: n - (n % 10 == 9) for n in range(count)}
        totals.append(np.sum(work, axis=0))
        work.clear()
    assert components(rows[:60], width, threshold).items() <= result.items()
    assert (totals[1] <= 5 * totals[0]).all() and totals[1][1] <= 110
