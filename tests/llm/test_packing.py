"""Tests that sequence packing chooses optimal splits and preserves every document in order."""

import struct
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from peerprice.llm import packing, queries
from peerprice.llm.packing import (
    PackingRules,
    find_optimal_splits,
    pack_documents,
    assemble_sequences,
)
from tests.llm.corpus import prose, make_df, collect_tuples, with_extra_columns


def encode_with_eos(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def unpack_token_ids(row):
    return np.frombuffer(row.packed_ids, "<u4").tolist()


def collect_sorted(segments_df):
    return segments_df.orderBy("sequence_id", "offset").collect()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])),
        min_size=1,
        max_size=30,
    )
)
def test_optimal_split_cost_matches_naive_dynamic_programming(steps):
    positions = [0, *accumulate(length for length, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(start, end):
        return 10 - (end - start) + penalties[end]

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            prefix_cost + cost(start, end)
            for start, prefix_cost in min_costs.items()
            if end - start <= 10
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(np.diff(splits)) <= 10
    assert sum(cost(*window) for window in pairwise(splits)) == min_costs[positions[-1]]


def test_splits_at_sentence_boundary_only_when_it_lowers_cost(spark, codec, tokenizer):
    docs = make_df(spark, [(1, "a b c d"), (2, "a b. c d"), (3, "a b c d")])

    def pack_and_decode(penalty):
        sequences_df = assemble_sequences(
            pack_documents(docs, codec, PackingRules(8, 0, penalty, inner_step=1)),
            8,
            pad_id=2,
        )
        return [
            tokenizer.decode(unpack_token_ids(row))
            for row in sequences_df.orderBy("sequence_id").collect()
        ]

    assert pack_and_decode(7) == ["a b c d!a b.", " c d!a b c d!"]
    assert pack_and_decode(9) == ["a b c d!###", "a b. c d!##", "a b c d!###"]


def test_handles_edge_case_rows_across_blocks(spark, codec, tokenizer):
    rows = [
        (None, "no id"),
        (-(2**63), None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (3, prose(9000, 1)),
    ]
    rows += [(2**n, f"{prose(n * 3, n)}. {prose(5, n)}.\n") for n in range(2, 63)]
    rules = PackingRules(window=64, block_tokens=500, range_bytes=2000)
    docs = with_extra_columns(
        make_df(spark, rows[::-1]), "sector", "is_drawn", "length"
    )
    segments = collect_sorted(pack_documents(docs, codec, rules))
    assert segments == collect_sorted(pack_documents(docs.repartition(5), codec, rules))
    assert len({segment.sequence_id >> 32 for segment in segments}) > 2

    actual = [
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(unpack_token_ids(segment), segment.start)
    ]
    encoded = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert actual == [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    ]
    for _, sequence_segments in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths = zip(
            *((segment.offset, segment.length) for segment in sequence_segments)
        )
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 64


def test_packing_is_unchanged_when_ranges_exceed_max_sectors(spark, codec, monkeypatch):
    docs = make_df(spark, [(n // 2, prose(5 + n % 40, n)) for n in range(1200)])
    rules = PackingRules(window=64, range_bytes=3000)
    segments = collect_sorted(pack_documents(docs, codec, rules))
    assert len({segment.sequence_id >> 32 for segment in segments}) > 4 * 7
    for max_sectors in (1, 7):
        monkeypatch.setattr(packing, "MAX_SECTORS", max_sectors)
        assert collect_sorted(pack_documents(docs, codec, rules)) == segments


def test_empty_input_produces_no_segments(spark, codec):
    assert collect_tuples(pack_documents(make_df(spark, []), codec)) == []


def test_packs_sample_data_with_low_padding_overhead(spark, small_dir, tokenizer):
    tokens_by_doc = {
        d.doc_id: encode_with_eos(tokenizer, d.text)
        for d in queries.read_table(spark, small_dir).collect()
    }
    segments = queries.packed_pieces(spark, small_dir).collect()
    for segment in segments:
        expected_ids = tokens_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *expected_ids)
        )
    total_tokens = sum(segment.length for segment in segments)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.97 * 1024 * len(
        {segment.sequence_id for segment in segments}
    )
