"""Test token alignment against a reference that intersects the offsets from the two tokenizer libraries."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peerprice.llm import alignment, queries
from peerprice.llm.alignment import (
    Aligner,
    align,
    count_links,
    parse_groups,
    with_support,
)
from peerprice.llm.bpe import load_codec
from peerprice.llm.pieces import load_sentencepiece_codec
from tests.llm.corpus import prose, make_df, collect_tuples, with_extra_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   two  spaces \n\n\t end ",
    "<|endoftext|> <s> <0x41>",
    "a▁b",
    "▁",
]
EDGE_CASE_TEXTS += [
    "naïve 😀😀 日本語 12345 it's\x00�",
    "bc" * 3000,
    "=" * 5000,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(load_codec(match_specials=False), load_sentencepiece_codec())


@pytest.fixture(scope="module")
def plain_groups():
    bpe_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def get_piece_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        sp_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, sp_ids)) != f" {text}".encode():
            return []
        bpe_encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        end_offsets = [*accumulate(map(len, bpe_encoding.tokens))], [
            *accumulate(len(get_piece_bytes(token_id)) for token_id in sp_ids)
        ]
        boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
        token_groups = [([], []) for _ in boundaries]
        for side, ids in enumerate((bpe_encoding.ids, sp_ids)):
            group_index = 0
            for token_id, end in zip(ids, end_offsets[side]):
                token_groups[group_index][side].append(token_id)
                group_index += end == boundaries[group_index]
        return token_groups

    return compute_groups


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def links_of(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        for (a_id, a_count), (b_id, b_count) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def reference_report(groups_per_doc):
    links_per_doc = [*map(links_of, groups_per_doc)]
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in links.items()),
            format_groups(groups),
        )
        for groups, links in zip(groups_per_doc, links_per_doc)
    ]


@settings(deadline=None, max_examples=500)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_shared_boundaries_match_offset_intersection(a, b):
    a = np.array(sorted({*a, 61}))
    b = np.array(sorted({*b, 61}))
    a_boundaries, b_boundaries = alignment.find_shared_boundaries(a, b)
    assert (a_boundaries[0], b_boundaries[0]) == (0, 0)
    assert (
        a[a_boundaries[1:] - 1].tolist()
        == b[b_boundaries[1:] - 1].tolist()
        == sorted({*a} & {*b})
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text(" \n\tabe.'s1é▁😀\xa0=")
        | st.sampled_from(EDGE_CASE_TEXTS[1:8]),
        min_size=1,
    )
)
def test_groups_match_reference_tokenizers(aligner, plain_groups, texts):
    actual = (
        aligner.spell(aligner.groups(pa.array(texts))).cast(pa.string()).to_pylist()
    )
    assert actual == [format_groups(plain_groups(text)) for text in texts]


def test_large_group_links_are_aggregated_by_distinct_ids(aligner):
    groups = aligner.groups(pa.array(["bc" * 20_000]))
    (links,) = groups.links(len(aligner.a.tokens), len(aligner.b.tokens)).to_pylist()
    assert (
        sum(link["times"] for link in links) == groups.sizes()[3][0] > 10**8
        and len(links) < 100
    )


@pytest.mark.parametrize("broadcast", [0, 40, 10**6])
def test_edge_case_support_is_independent_of_broadcast_limit(
    spark, monkeypatch, aligner, plain_groups, broadcast
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(alignment, "LINKS_PER_STEP", 1000)
    texts = [*EDGE_CASE_TEXTS, prose(30_000, 1), *(prose(50, n) for n in range(20))]
    docs = with_extra_columns(
        make_df(spark, [(None, text) for text in texts]), "groups", "n_best", "a_id"
    )
    actual = with_support(align(docs.repartition(3), aligner))
    assert (
        actual.columns[:5] == ["doc_id", "text", "a_id", "a.b", "row"]
        and len(actual.columns) == 12
    )
    actual = actual.select(
        "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )
    expected = [
        (text, *row)
        for text, row in zip(texts, reference_report([*map(plain_groups, texts)]))
    ]
    assert Counter(collect_tuples(actual)) == Counter(expected)


def test_parse_groups_returns_arrays(spark, aligner, plain_groups):
    aligned = align(make_df(spark, enumerate(EDGE_CASE_TEXTS)), aligner).orderBy(
        "doc_id"
    )
    actual = [
        [*map(tuple, groups)]
        for (groups,) in aligned.select(parse_groups("groups")).collect()
    ]
    assert actual == [*map(plain_groups, EDGE_CASE_TEXTS)]


def test_empty_input_yields_no_counts_and_zero_support(spark, aligner):
    aligned = align(make_df(spark, [(1, "some words")]), aligner).select(
        "n_links", "links"
    )
    counts = count_links(aligned.limit(0))
    assert (
        collect_tuples(counts) == collect_tuples(with_support(aligned.limit(0))) == []
    )
    assert collect_tuples(with_support(aligned, counts)) == [(2, 0, 0)]


def test_token_alignments_match_reference_on_sample_data(
    spark, small_dir, plain_groups
):
    docs = queries.read_table(spark, small_dir).orderBy("doc_id").collect()
    expected = [
        (doc.doc_id, *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc, (*metrics, groups) in zip(
            docs, reference_report([plain_groups(doc.text) for doc in docs])
        )
    ]
    assert (
        sorted(collect_tuples(queries.token_alignments(spark, small_dir))) == expected
    )
