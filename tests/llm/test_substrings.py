"""Tests for suffix automata and substring deduplication against brute-force n-gram counting."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerprice.llm import queries, substrings
from peerprice.llm.definitions import TEXTS_WITHOUT_REPEATS_SQL
from peerprice.llm.substrings import remove_repeats
from peerprice.llm.suffix_automaton import build_automaton
from tests.llm.corpus import (
    run_duckdb_query,
    make_near_duplicate_docs,
    prose,
    make_df,
    collect_tuples,
    with_extra_columns,
    words,
)

SYMBOLS = st.lists(st.sampled_from([-(2**63), 0, 2**63 - 1]), max_size=14)


def reference_substring_removal(texts, width):
    """Yield (word count, removed word count, removed spans, remaining text) for each text."""
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    ngrams_by_doc = [
        [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokenized, ngrams_by_doc):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(width)
        }
        spans = [
            [*span]
            for is_removed, span in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )
        yield len(tokens), len(removed), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), kept_text


def assert_removal(docs, width):
    result = remove_repeats(docs, width).collect()
    actual = [
        (r.n_words, r.n_removed, tuple(map(tuple, r.removed_spans)), r.kept_text)
        for r in result
    ]
    assert actual == list(
        reference_substring_removal([row.text for row in result], width)
    )
    assert Counter(row[:2] for row in result) == Counter(
        collect_tuples(docs.select("doc_id", "text"))
    )
    return result


@settings(deadline=None, max_examples=500)
@given(st.lists(SYMBOLS, max_size=4), SYMBOLS, st.booleans())
def test_matching_statistics_match_brute_force(passages, text, repeated_only):
    counts = Counter(
        tuple(passage[start:end])
        for passage in passages
        for end in range(len(passage) + 1)
        for start in range(end)
    )
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if counts[tuple(text[start:end])] > repeated_only
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        build_automaton(passages).matching_statistics(text, repeated_only).tolist()
        == expected
    )


@pytest.mark.parametrize(("width", "broadcast"), [(5, 0), (14, 20), (35, 10_000)])
def test_removal_is_exact_for_any_broadcast_limit(spark, monkeypatch, width, broadcast):
    monkeypatch.setattr(substrings, "MAX_BROADCAST_PASSAGES", broadcast)
    monkeypatch.setattr(substrings, "PASSAGE_WINDOWS", 16)
    monkeypatch.setattr(substrings, "PASSAGES_PER_SHARD", 8)
    monkeypatch.setattr(substrings, "VISITS_PER_COPY", 2)
    rng = random.Random(width)
    repetitive_rows = [
        (n, " ".join(rng.choices("ab", [9, 1], k=rng.randrange(90)))) for n in range(40)
    ]
    assert_removal(
        make_df(spark, make_near_duplicate_docs(width) + repetitive_rows).repartition(
            3
        ),
        width,
    )


def test_handles_edge_case_rows(spark):
    long_text = words(60_000, 1)
    shared = prose(35, 2)
    short = prose(34, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, f"a {shared}\x0b\x0cb"),
        (None, f" {shared}\n"),
    ]
    rows += [
        (4, shared.upper()),
        (5, f"x {short} y"),
        (5, short),
        (6, prose(40, 4)),
        (6, prose(40, 4)),
    ]
    rows += [
        (7, " ".join(long_text + long_text[100:900])),
        (8, "la " * 36),
        (9, "lo " * 35),
    ]
    rows += [
        (10, "é\xa0😀 ü " * 19),
        (11, f"{prose(20, 5)} {'do re mi ' * 13} {prose(20, 6)}"),
    ]
    docs = with_extra_columns(make_df(spark, rows), "key", "matches", "n_words")
    result = assert_removal(docs, 35)
    assert result[0].__fields__[:6] == [
        "doc_id",
        "text",
        "key",
        "matches",
        "a.b",
        "row",
    ]
    assert {row.doc_id for row in result if row.n_removed} == {None, 6, 7, 8, 10, 11}


@pytest.mark.parametrize("rows", [[], [(1, prose(100, 1))]])
def test_handles_input_without_duplicates(spark, rows):
    assert_removal(make_df(spark, rows), 35)


def test_shared_boilerplate_has_bounded_fanout_and_no_shard_skew(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_BROADCAST_PASSAGES", 0)
    monkeypatch.setattr(substrings, "PASSAGES_PER_SHARD", 1)
    shard_stats = []
    original_routed_matches = substrings._routed_matches

    def spy_routed_matches(reference_df, probes_df, width):
        shard_stats.extend(
            probes_df.groupBy("shard")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        return original_routed_matches(reference_df, probes_df, width)

    monkeypatch.setattr(substrings, "_routed_matches", spy_routed_matches)
    rows = [
        (n, f"{prose(20, n)} a{n} {prose(60, 0.5)} b{n} {prose(20, -n - 0.1)}")
        for n in range(2000)
    ]
    assert_removal(make_df(spark, rows), 35)
    assert shard_stats[0] < 2 * 2000 and shard_stats[1] < 400


def test_query_matches_reference_sql(spark, medium_dir):
    result = sorted(collect_tuples(queries.texts_without_repeats(spark, medium_dir)))
    assert result == run_duckdb_query(
        TEXTS_WITHOUT_REPEATS_SQL, medium_dir, "documents"
    )
