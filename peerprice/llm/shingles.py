"""64-bit hashing of words and word n-grams (shingles)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from peerprice.llm.arrays import (
    RaggedArray,
    offsets_from_lengths,
    ragged_from_bytes,
    differs_from_previous,
    concat_ranges,
    translate,
    find_word_spans,
)

# Alternative lookup tables defining which bytes are word characters after ASCII lowercasing.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_words(
    texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE, keep_case: bool = False
) -> RaggedArray:
    """Hash the words of each text in 8-byte blocks, lowercasing ASCII letters unless `keep_case` is set."""
    text_bytes = ragged_from_bytes(texts)
    padded = text_bytes.values.tobytes() + bytes(8)
    starts, ends = find_word_spans(
        RaggedArray(translate(text_bytes.values, word_bytes), text_bytes.bounds)
    )
    block_counts = (ends - starts.values + 7) >> 3
    block_offsets = concat_ranges(starts.values, block_counts, step=8)
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    blocks = np.ndarray(
        len(text_bytes.values),
        "<u8",
        padded if keep_case else padded.lower(),
        strides=1,
    )
    blocks = blocks[block_offsets]
    blocks &= _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    blocks += remaining_bytes.view(np.uint64) * _GOLDEN_RATIO
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(blocks))])
    return RaggedArray(
        np.diff(prefix_sums[offsets_from_lengths(block_counts)]), starts.bounds
    )


def hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each shingle of `width` words. A shorter text yields one shingle, or none if it has no words."""
    words = hash_words(texts)
    padding = width - 1
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    combined = padded[: len(padded) - padding].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += padded[shift : shift + len(combined)]
    shingle_counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
    row_starts = words.bounds[:-1] + padding * np.arange(len(words))
    return RaggedArray(
        mix64(combined[concat_ranges(row_starts, shingle_counts)]),
        offsets_from_lengths(shingle_counts),
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = hash_shingles(texts, width)
    for row in shingles:
        row.sort()
    is_first_occurrence = differs_from_previous(shingles.values)
    is_first_occurrence[shingles.bounds[:-1][shingles.lengths > 0]] = True
    return shingles.keep(is_first_occurrence)


def hash_sets(sets: RaggedArray) -> np.ndarray:
    """Return a 64-bit digest of each set, used as a shared key for documents with identical sets."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )
