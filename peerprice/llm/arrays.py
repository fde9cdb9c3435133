"""Flat NumPy representations of text batches, for vectorised processing across documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` indices starting at `starts[i]`, spaced `step` apart."""
    offsets = offsets_from_lengths(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def iter_pair_indices(
    left_lengths: np.ndarray, right_lengths: np.ndarray, step: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flat indices of the row-wise Cartesian product of two ragged arrays.

    Pairs are yielded in order, in batches of about `step`.
    """
    right_starts = np.repeat(offsets_from_lengths(right_lengths)[:-1], left_lengths)
    pair_counts = np.repeat(right_lengths, left_lengths)
    pair_offsets = offsets_from_lengths(pair_counts)
    batch_starts = np.searchsorted(pair_offsets, np.arange(0, pair_offsets[-1], step))
    for start, end in pairwise([*batch_starts, len(pair_counts)]):
        counts = pair_counts[start:end]
        yield np.repeat(np.arange(start, end), counts), concat_ranges(
            right_starts[start:end], counts
        )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(differs_from_previous(values))
    return starts, np.diff(starts, append=len(values))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = self.bounds.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def ragged_from_bytes(values: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of a string or binary array. Values must not be null."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return RaggedArray(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_from_lists(values: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow list array to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(values).fill_null(0)
    return RaggedArray(
        np.asarray(pc.list_flatten(values)), offsets_from_lengths(np.asarray(lengths))
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map code points through `func`, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct.tolist()]
    return lookup[code_points]


def map_and_pad_characters(texts: pa.Array, func: Callable[[str], int]) -> RaggedArray:
    """Pad each text with a space at both ends, then map its code points through `func`."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, separator)
    code_points = map_characters(
        decode_code_points(ragged_from_bytes(padded).values), func
    )
    return RaggedArray(
        code_points, offsets_from_lengths(np.asarray(pc.utf8_length(padded)))
    )


def collapse_spaces(code_points: RaggedArray) -> RaggedArray:
    """Collapse consecutive spaces within each row of code points. Rows must not be empty."""
    mask = code_points.values != SPACE
    mask[1:] |= code_points.values[:-1] != SPACE
    mask[code_points.bounds[:-1]] = True
    return code_points.keep(mask)


def find_word_spans(word_mask: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts (grouped by row) and ends of runs of true values. Runs never span rows."""
    in_word = word_mask.values.view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[word_mask.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, word_mask.bounds)), ends
