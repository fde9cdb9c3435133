"""Tests for BPE encoding and decoding against the `tokenizers` library and a reference merge loop."""

import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerprice.llm import queries
from peerprice.llm.arrays import ragged_from_bytes, ragged_from_lists
from peerprice.llm.bpe import Codec, decode, encode, load_codec, round_trip
from tests.llm.corpus import prose, make_df, collect_tuples, with_extra_columns

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "'",
    "s",
    "re",
    "ll",
    "S",
    "aa",
    "é",
]
TEXT_FRAGMENTS += [
    "漢",
    "😀",
    "\u0301",
    "1",
    "²",
    "!",
    "=",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=12))
def test_encode_matches_tokenizers_and_round_trips(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [
        encode_text(tokenizer, text) for text in texts
    ]
    assert codec.decode(ids) == texts


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 260), st.integers(50_200, 50_300))))
def test_decode_matches_tokenizers_for_arbitrary_ids(codec, tokenizer, ids):
    rows = ragged_from_lists(pa.array([ids], pa.list_(pa.int32())))
    assert codec.decode(rows) == [tokenizer.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("seed", range(30))
def test_verify_accepts_exactly_the_correct_candidates(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices([*b"ab", *range(256, len(tokens))], k=2))
        if (merged_token := tokens[pair[0]] + tokens[pair[1]]) not in tokens and len(
            merged_token
        ) < 6:
            merges.append(pair)
            tokens.append(merged_token)

    def reference_bpe(word):
        ids = list(word)
        while applicable_merges := [
            (merges.index(p), pos) for pos, p in enumerate(pairwise(ids)) if p in merges
        ]:
            rank, pos = min(applicable_merges)
            ids[pos : pos + 2] = [256 + rank]
        return ids

    texts = [bytes(rng.choices(b"ab", k=rng.randint(1, 10))) for _ in range(300)]
    codec = Codec(tokens, merges, {})
    words = ragged_from_bytes(pa.array(texts))
    candidates = codec.propose(words)
    assert [row.tolist() for row in codec.merge(words)] == [*map(reference_bpe, texts)]
    assert [codec.merge_long(text).tolist() for text in texts] == [
        *map(reference_bpe, texts)
    ]
    assert [*codec.verify(candidates)] == [
        row.tolist() == reference_bpe(t) for row, t in zip(candidates, texts)
    ]
    assert [row.tolist() for row in codec.encode(pa.array(texts))] == [
        *map(reference_bpe, texts)
    ]


def test_load_codec_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_handles_edge_case_rows(spark, codec, tokenizer):
    long_word = prose(3000, 1).replace(" ", "")
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 20_001,
        " " * 5000,
        long_word,
        prose(60_000, 2),
    ]
    docs = with_extra_columns(
        make_df(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    result = decode(encode(docs, codec), codec).select("ids", "decoded")
    assert collect_tuples(result) == [
        (encode_text(tokenizer, text), text or "") for text in texts
    ]
    round_tripped = round_trip(docs, codec).select("n_tokens", "decoded")
    assert collect_tuples(round_tripped) == [
        (len(encode_text(tokenizer, text)), text or "") for text in texts
    ]
    assert decode(encode(docs.limit(0), codec), codec).count() == 0
    assert round_trip(docs.limit(0), codec).count() == 0


def test_null_and_unknown_ids_are_skipped(spark, codec):
    df = make_df(spark, [(None,), ([],), ([None, 0, -1, 99_999, 0],)], "ids array<int>")
    assert [row.decoded for row in decode(df, codec).collect()] == ["", "", "!!"]


def test_token_digests_match_reference_on_sample(spark, small_dir, tokenizer):
    expected = []
    for doc in queries.read_table(spark, small_dir).collect():
        ids = encode_text(tokenizer, doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert collect_tuples(queries.token_digests(spark, small_dir)) == expected
