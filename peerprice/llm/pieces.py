"""Batch SentencePiece tokenization that encodes each distinct word only once."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from peerprice.llm.arrays import (
    RaggedArray,
    offsets_from_lengths,
    ragged_from_bytes,
    ragged_from_lists,
    concat_ranges,
)

_SPACE_MARK = "▁"
_WORD_CACHE_SIZE = 1 << 18
# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Append it to override a model's setting.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Repeated spaces, an uppercase letter, a tab and a ligature, used to detect models that normalise input.
_NORMALIZATION_PROBE = "A  \tﬁ "


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes.fromhex(piece[3:-1])
    return piece.replace(_SPACE_MARK, " ").encode()


class SentencePieceCodec:
    """SentencePiece tokenizer with the dummy prefix disabled. `tokens` maps each token id to its bytes.

    A token cannot span two bytes that are never adjacent in any piece. Texts are split into words at
    those boundaries, so concatenating the word encodings gives the encoding of the full text.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(
            model_proto=model_proto + _NO_LEADING_SPACE
        )
        tokens = [
            _piece_bytes(self._model, token_id) for token_id in range(len(self._model))
        ]
        if (
            b"".join(
                tokens[token_id]
                for token_id in self._model.encode(_NORMALIZATION_PROBE)
            )
            != _NORMALIZATION_PROBE.encode()
        ):
            raise ValueError(
                "the model changes its input, so its tokens have no byte ranges"
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        token_bytes = ragged_from_bytes(self.tokens)
        pair_starts = concat_ranges(token_bytes.bounds[:-1], token_bytes.lengths - 1)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[
            token_bytes.values[pair_starts], token_bytes.values[pair_starts + 1]
        ] = True
        # A UTF-8 continuation byte never starts a word.
        self._joinable[:, 0x80:0xC0] = True
        self._words = pa.array([], pa.large_binary())
        self._encodings = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text."""
        text_bytes = ragged_from_bytes(texts)
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        is_boundary[text_bytes.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, RaggedArray(text_bytes.values, word_bounds).to_binary()]
        )
        words = words.dictionary_encode()
        new_ids = self._model.encode(
            words.dictionary[num_cached:].to_pylist(), num_threads=1
        )
        new_ids = RaggedArray(
            np.fromiter(chain.from_iterable(new_ids), np.uint32),
            offsets_from_lengths([*map(len, new_ids)]),
        )
        encodings = pa.concat_arrays([self._encodings, new_ids.to_lists()])
        self._words = words.dictionary[:_WORD_CACHE_SIZE]
        self._encodings = encodings[:_WORD_CACHE_SIZE]
        token_ids = ragged_from_lists(encodings.take(words.indices[num_cached:]))
        return RaggedArray(
            token_ids.values,
            token_ids.bounds[np.searchsorted(word_bounds, text_bytes.bounds)],
        )


def load_sentencepiece_codec(path: str | None = None) -> SentencePieceCodec:
    """Read a SentencePiece model with byte fallback, by default `$TOKENIZER_DIR/piece_bpe_32k.model`.

    Executors need no copy of the file. A model that normalises its input is refused.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return SentencePieceCodec(Path(path).read_bytes())
