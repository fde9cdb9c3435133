"""Byte-level BPE tokenizer with speculative encoding and exact verification.

Greedy longest match proposes the tokens of a word. A token sequence is the correct encoding if and
only if every adjacent pair is compatible, meaning that BPE encodes their concatenated bytes as the
same two tokens. All pairs are checked at once, and only words with an incompatible pair fall back to
standard BPE merging. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from peerprice.llm.arrays import (
    SPACE,
    RaggedArray,
    offsets_from_lengths,
    ragged_from_bytes,
    decode_code_points,
    differs_from_previous,
    ragged_from_lists,
    map_characters,
    find_runs,
    concat_ranges,
    translate,
)
from peerprice.llm.frames import annotate, iter_chunks, text_of

PACKED_ID_DTYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 1 << 23

_WORD_CHUNK_BYTES = 1 << 18
_LONG_WORD_BYTES = 1 << 12
_WORD_CACHE_SIZE = 1 << 18
_INT64_MAX = np.iinfo(np.int64).max
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Contraction suffixes that form a separate word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_character(character: str) -> int:
    if pc.utf8_is_alpha(character).as_py():
        return _LETTER
    if pc.utf8_is_numeric(character).as_py():
        return _NUMBER
    # Python treats the separators U+001C to U+001F as whitespace, but Unicode does not.
    return (
        _BLANK if character.isspace() and not "\x1c" <= character <= "\x1f" else _OTHER
    )


_ASCII_CLASSES = bytes(_classify_character(chr(byte)) for byte in range(128)) + bytes(
    128
)


def _mark_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a byte mask of word starts, plus a true end sentinel. Words never cross `boundaries`.

    A word is a contraction, a run of letters, numbers or other symbols with an optional leading
    space, or a run of whitespace whose last character is split off if more text follows.
    """
    char_classes = translate(data, _ASCII_CLASSES)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_classes[non_ascii] = map_characters(
        decode_code_points(data[non_ascii]), _classify_character
    )[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[:-1] |= differs_from_previous(char_classes)

    last_whitespace = np.flatnonzero(
        (char_classes == _BLANK) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == SPACE] + 1] = False
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _pack_ids(ids: RaggedArray) -> pa.Array:
    return RaggedArray(ids.values.astype(PACKED_ID_DTYPE), ids.bounds).to_binary()


class Codec:
    """A byte-level BPE encoder and decoder for batches of texts.

    `tokens` holds the bytes of each token id, and `merges` lists id pairs in priority order.
    `special_tokens` are matched before a text is split into words.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.large_binary())
        self._lengths = ragged_from_bytes(self.tokens).lengths
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._lefts, self._rights = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self._merged = np.array(
            [token_to_id[tokens[a] + tokens[b]] for a, b in merges], np.int64
        )
        self._pairs = pd.Index(self._lefts * len(tokens) + self._rights)
        ranks = np.arange(len(merges))
        self._made_at = np.full(len(tokens), -1)
        self._made_at[self._merged] = ranks
        max_part_ranks = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after the merges of its parts"
            )
        self._build_trie(tokens, self._reachable_tokens())
        self._specials = list(special_tokens)
        # The encoding cache holds the special tokens, followed by the first words encountered.
        self._words = pa.array(self._specials, pa.large_binary())
        special_ids = RaggedArray(
            np.array([*special_tokens.values()]), np.arange(len(special_tokens) + 1)
        )
        self._encodings = _pack_ids(special_ids)

    def _reachable_tokens(self) -> np.ndarray:
        """Return the ids of tokens whose bytes encode back to them. Only these may be proposed."""
        reachable = np.zeros(len(self.tokens), bool)
        reachable[self._byte_ids] = True
        is_compatible = self._compatible(
            self._lefts, self._rights, np.arange(len(self._merged))
        )
        for left, right, merged in zip(
            self._lefts[is_compatible],
            self._rights[is_compatible],
            self._merged[is_compatible],
        ):
            reachable[merged] = reachable[left] and reachable[right]
        return np.flatnonzero(reachable)

    def _build_trie(self, tokens: Sequence[bytes], reachable_ids: np.ndarray) -> None:
        """Build the token trie. Node 0 is the root, and edge `i` leads to node `i + 1`."""
        edges: dict[int, int] = {}
        terminal_nodes = []
        for token_id in reachable_ids.tolist():
            node = 0
            for byte in tokens[token_id]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = reachable_ids

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids * len(self.tokens) + right_ids)
        return np.where(ranks < 0, _INT64_MAX, ranks)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Propose tokens for each word using greedy longest match."""
        num_bytes = len(words.values)
        continues_word = np.ones(num_bytes + 1, bool)
        continues_word[words.bounds] = False
        longest_match = np.empty(num_bytes, np.int64)
        starts = np.arange(num_bytes)
        nodes = np.zeros(num_bytes, np.int64)
        depth = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes << 8 | words.values[starts + depth]) + 1
            )
            depth += 1
            tokens = self._token_at[nodes]
            matched = np.flatnonzero(tokens >= 0)
            longest_match[starts[matched]] = tokens[matched]
            active = np.flatnonzero((nodes > 0) & continues_word[starts + depth])
            starts, nodes = starts[active], nodes[active]
        is_token_start = np.zeros(num_bytes, bool)
        positions = words.bounds[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = positions + self._lengths[longest_match[positions]]
            positions = positions[continues_word[positions]]
        return RaggedArray(longest_match, words.bounds).keep(is_token_start)

    def _compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked below its limit crosses the token boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the two
        tokens at the boundary must not have a merge that takes priority over the undone one.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        while len(pending):
            is_compatible[pending] = self._rank(left_ids, right_ids) >= rank_limits
            left_ranks = self._made_at[left_ids]
            right_ranks = self._made_at[right_ids]
            active = is_compatible[pending] & (np.maximum(left_ranks, right_ranks) >= 0)
            pending = pending[active]
            left_ranks = left_ranks[active]
            right_ranks = right_ranks[active]
            undo_left = left_ranks > right_ranks
            left_ids = np.where(undo_left, self._rights[left_ranks], left_ids[active])
            right_ids = np.where(undo_left, right_ids[active], self._lefts[right_ranks])
            # When ranks are equal, the leftmost merge is applied first.
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)
        return is_compatible

    def verify(self, proposal: RaggedArray) -> np.ndarray:
        """Return a mask of the words whose proposed tokens are the correct BPE encoding."""
        pair_starts = concat_ranges(proposal.bounds[:-1], proposal.lengths - 1)
        left_ids = proposal.values[pair_starts]
        right_ids = proposal.values[pair_starts + 1]
        is_compatible = self._compatible(
            left_ids, right_ids, np.full(len(pair_starts), _INT64_MAX)
        )
        verified = np.ones(len(proposal), bool)
        verified[proposal.row_at(pair_starts[~is_compatible])] = False
        return verified

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode words with standard BPE, applying each word's lowest-ranked merge per iteration."""
        tokens = self._byte_ids[words.values]
        positions = np.arange(len(tokens))
        lengths = words.lengths
        while len(positions):
            offsets = offsets_from_lengths(lengths)
            current = tokens[positions]
            ranks = self._rank(current, np.roll(current, -1))
            ranks[offsets[1:] - 1] = _INT64_MAX
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            active = np.repeat(min_ranks < _INT64_MAX, lengths)
            to_merge = np.flatnonzero(active & (ranks == np.repeat(min_ranks, lengths)))
            # When identical pairs overlap, as in "aaa", merge every other one.
            run_starts, run_lengths = find_runs(to_merge - np.arange(len(to_merge)))
            to_merge = to_merge[
                concat_ranges(run_starts, (run_lengths + 1) // 2, step=2)
            ]
            tokens[positions[to_merge]], tokens[positions[to_merge + 1]] = (
                self._merged[ranks[to_merge]],
                -1,
            )
            active[to_merge + 1] = False
            remaining = RaggedArray(positions, offsets).keep(active)
            positions = remaining.values
            lengths = remaining.lengths[min_ranks < _INT64_MAX]
        return RaggedArray(tokens, words.bounds).keep(tokens >= 0)

    def merge_long(self, word: bytes) -> np.ndarray:
        """Encode one word like `merge`, but with a heap, as one pass per merge is slow on long words."""
        tokens = self._byte_ids[np.frombuffer(word, np.uint8)]
        heap = sorted(
            zip(self._rank(tokens[:-1], tokens[1:]).tolist(), range(len(word)))
        )
        tokens, merged_ids = tokens.tolist(), self._merged.tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and next_pos[pos] < len(word)
            return (
                self._ranks.get((tokens[pos], tokens[next_pos[pos]]))
                if has_pair
                else None
            )

        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = merged_ids[rank], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (new_rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (new_rank, changed_pos))
        return np.array([token for token in tokens if token >= 0], PACKED_ID_DTYPE)

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        pairs = zip(self._lefts.tolist(), self._rights.tolist())
        return {pair: rank for rank, pair in enumerate(pairs)}

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_bytes = ragged_from_bytes(words)
        proposal = self.propose(word_bytes)
        failed = ~self.verify(proposal)
        is_long = word_bytes.lengths > _LONG_WORD_BYTES
        failed_short = pa.array(failed & ~is_long)
        failed_long = pa.array(failed & is_long)
        merged = _pack_ids(self.merge(ragged_from_bytes(words.filter(failed_short))))
        encodings = pc.replace_with_mask(_pack_ids(proposal), failed_short, merged)
        merged = [
            self.merge_long(word).tobytes()
            for word in words.filter(failed_long).to_pylist()
        ]
        return pc.replace_with_mask(
            encodings, failed_long, pa.array(merged, pa.large_binary())
        )

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        data = texts.values.tobytes()
        present_tokens = sorted(
            (token for token in self._specials if token in data), key=len, reverse=True
        )
        if not present_tokens:
            return np.empty((0, 2), np.int64)
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        matches_by_row = (
            pattern.finditer(data, *bounds)
            for bounds in pairwise(texts.bounds.tolist())
        )
        return np.array(
            [match.span() for matches in matches_by_row for match in matches], np.int64
        ).reshape(-1, 2)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids. Distinct words are encoded once and cached up to a limit."""
        text_bytes = ragged_from_bytes(texts)
        special_spans = self._special_spans(text_bytes)
        is_start = _mark_word_starts(
            text_bytes.values,
            np.concatenate([text_bytes.bounds, special_spans.ravel()]),
        )
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_offsets = np.flatnonzero(is_start)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, RaggedArray(text_bytes.values, word_offsets).to_binary()]
        )
        words = words.dictionary_encode()
        new_encodings = map(
            self._encode_words,
            iter_chunks(words.dictionary[num_cached:], _WORD_CHUNK_BYTES),
        )
        encodings = pa.concat_arrays([self._encodings, *new_encodings])
        self._words = words.dictionary[:_WORD_CACHE_SIZE]
        self._encodings = encodings[:_WORD_CACHE_SIZE]
        packed = ragged_from_bytes(encodings.take(words.indices[num_cached:]))
        offsets = (
            packed.bounds[np.searchsorted(word_offsets, text_bytes.bounds)]
            // PACKED_ID_DTYPE.itemsize
        )
        return RaggedArray(packed.values.view(PACKED_ID_DTYPE), offsets)

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids.keep((ids.values >= 0) & (ids.values < len(self.tokens)))
        token_bytes = ragged_from_bytes(
            self.tokens.take(valid_ids.values.astype(np.int32))
        )
        texts = RaggedArray(token_bytes.values, token_bytes.bounds[valid_ids.bounds])
        return [text.tobytes().decode(errors="replace") for text in texts]


def _byte_alphabet() -> dict[int, int]:
    """Map each code point used in a vocabulary file to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def load_codec(path: str | None = None, match_specials: bool = True) -> Codec:
    """Read a byte-level BPE tokenizer file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

    Executors need no copy of the file. A file that asks for other processing is refused. Without
    `match_specials`, the spelling of a special token is encoded like any other text.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = model["vocab"]
    alphabet = _byte_alphabet()
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token.translate(alphabet).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    id_to_token |= {token_id: token for token, token_id in special_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Codec(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        [(vocabulary[left], vocabulary[right]) for left, right in pairs],
        special_tokens if match_specials else {},
    )


def encode(df: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Add `ids`, the token ids of each text, untruncated. Null or empty text gives an empty array.

    All rows, including duplicates, and all columns are preserved, except that an existing `ids`
    column is replaced. Empty input produces empty output.
    """
    return annotate(
        df,
        text_of(text_col),
        lambda texts: [codec.encode(texts).to_lists()],
        "ids array<int>",
        ENCODING_CHUNK_BYTES,
    )


def decode(df: DataFrame, codec: Codec, ids_col: str = "ids") -> DataFrame:
    """Decode each array of token ids into a `decoded` column, replacing any existing one.

    Special tokens appear in the output. Null and unknown ids are skipped, and a null array gives ''.
    """
    return annotate(
        df,
        col(ids_col),
        lambda ids: [codec.decode(ragged_from_lists(ids))],
        "decoded string",
    )


def round_trip(df: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` holds the ids as little-endian unsigned 32-bit integers, as training loaders expect.
    Null or empty text has no ids and decodes to ''. Long texts are not truncated. All rows, including
    duplicates, and all columns are preserved, except that existing columns with these names are
    replaced. Empty input produces empty output.
    """

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids.lengths, ids.to_binary(), codec.decode(ids)]

    schema = "n_tokens long, packed_ids binary, decoded string"
    return annotate(
        df, text_of(text_col), encode_and_decode, schema, ENCODING_CHUNK_BYTES
    )
