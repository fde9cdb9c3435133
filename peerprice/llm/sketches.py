"""Parity sketches that bound the overlap of two shingle sets without reading the shingles.

The hash space is range-partitioned into fragments. For each fragment, a sketch stores the shingle count
and a bitmap in which each shingle flips one bit. The Hamming distance between two bitmaps is a lower
bound on the size of the sets' symmetric difference. Sketches use two to four bits per shingle, so the
bound is equally tight for long and short documents. See Sandes et al., "Bitmap Filter: Speeding up
Exact Set Similarity Joins with Bitwise Operations" (2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from peerprice.llm.arrays import RaggedArray, offsets_from_lengths, ragged_from_bytes

NUM_FRAGMENTS = 8

_BITS_PER_SHINGLE = 2
# Each row has one 64-bit word per fragment. The header row holds fragment sizes; the rest hold bitmaps.
_ROW_BYTES = 8 * NUM_FRAGMENTS
_ROWS_PER_CHUNK = 1 << 13


def get_fragment_index(
    shingles: np.ndarray, num_fragments: int | np.ndarray = NUM_FRAGMENTS
) -> np.ndarray:
    """Map each shingle to one of `num_fragments` equal-width hash ranges."""
    return ((shingles >> 32) * np.uint64(num_fragments) >> 32).view(np.int64)


def build_parity_sketches(sets: RaggedArray) -> pa.Array:
    """Build a serialized sketch for each set. The number of bitmap rows is always a power of two."""
    min_rows = np.maximum(sets.lengths * _BITS_PER_SHINGLE / (8 * _ROW_BYTES), 1)
    heights = 1 << np.ceil(np.log2(min_rows)).astype(np.int64)
    bounds = offsets_from_lengths(heights + 1) * NUM_FRAGMENTS
    header_indices = np.repeat(bounds[:-1], sets.lengths) + get_fragment_index(
        sets.values
    )
    row_indices = 1 + (
        sets.values.view(np.int64) >> 6 & np.repeat(heights - 1, sets.lengths)
    )
    buffer = np.bincount(header_indices, minlength=bounds[-1]).astype(np.uint64)
    np.bitwise_xor.at(
        buffer,
        header_indices + row_indices * NUM_FRAGMENTS,
        np.uint64(1) << (sets.values & 63),
    )
    return RaggedArray(buffer, bounds).to_binary()


class SketchBatch:
    """A batch of sketches, exposing the fragment `sizes` and bitmap `heights` of each."""

    def __init__(self, packed: pa.Array) -> None:
        sketch_bytes = ragged_from_bytes(packed)
        self._rows = sketch_bytes.values.view(np.uint64).reshape(-1, NUM_FRAGMENTS)
        self._headers = sketch_bytes.bounds[:-1] // _ROW_BYTES
        self.heights = sketch_bytes.lengths // _ROW_BYTES - 1
        self.sizes = self._rows[self._headers].view(np.int64)

    def bitmaps(self, indices: np.ndarray, height: int) -> np.ndarray:
        """XOR-fold the selected bitmaps down to `height` rows. The selected sketches must have equal heights."""
        row_indices = self._headers[indices, None] + np.arange(
            1, self.heights[indices[0]] + 1
        )
        layers = self._rows.take(row_indices, axis=0).reshape(
            len(indices), -1, height, NUM_FRAGMENTS
        )
        return np.bitwise_xor.reduce(layers, axis=1)


def compute_overlap_upper_bounds(
    a: SketchBatch, b: SketchBatch, indices_a: np.ndarray, indices_b: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each pair's intersection size by summing the per-fragment bounds."""
    upper_bounds = np.empty(len(indices_a), np.int64)
    height_keys = a.heights[indices_a] << 32 | b.heights[indices_b]
    for height_key in np.unique(height_keys).tolist():
        min_height, max_height = sorted(divmod(height_key, 1 << 32))
        pair_indices = np.flatnonzero(height_keys == height_key)
        chunk_size = max(_ROWS_PER_CHUNK // max_height, 1)
        for chunk in np.split(
            pair_indices, range(chunk_size, len(pair_indices), chunk_size)
        ):
            left, right = indices_a[chunk], indices_b[chunk]
            hamming_distances = np.bitwise_count(
                a.bitmaps(left, min_height) ^ b.bitmaps(right, min_height)
            )
            sizes = a.sizes[left], b.sizes[right]
            parity_bounds = (
                np.add(*sizes) - hamming_distances.sum(axis=1, dtype=np.int64)
            ) >> 1
            upper_bounds[chunk] = np.minimum(np.minimum(*sizes), parity_bounds).sum(
                axis=1
            )
    return upper_bounds
