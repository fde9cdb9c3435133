"""Align two tokenizations of the same texts by divide and conquer on their shared token boundaries.

A shared boundary is a byte offset where both tokenizers end a token. Binary search finds one near the
middle of a text, and both halves are split recursively until no interval contains a shared boundary.
These intervals are the alignment groups. Each token of tokenizer A is linked to every B token in its group.

Aggregated over a corpus, the links map token ids from one vocabulary to the other, which is
needed to transfer embeddings or logits between models.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
)

from peerprice.llm.arrays import (
    RaggedArray,
    offsets_from_lengths,
    ragged_from_bytes,
    iter_pair_indices,
    find_runs,
    concat_ranges,
)
from peerprice.llm.frames import annotate, stored, text_of

# Broadcast the counts of at most this many of the most frequent id pairs. The rest are shuffled.
MAX_BROADCAST_PAIRS = 1_000_000
LINKS_PER_STEP = 1 << 18

_CHUNK_BYTES = 1 << 21
# If one side of a group has more tokens than this, its ids are deduplicated and counted before pairing.
_LARGE_GROUP_SIZE = 16
_PAIR_KEYS = ["a_id", "b_id"]
_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a_id: int, b_id: int, times: long>>"
)


class Tokenizer(Protocol):
    """A tokenizer that exposes the bytes of each id in `tokens`, such as `Codec` or `SentencePieceCodec`."""

    tokens: pa.Array

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""


def _find_next_shared_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first A and B tokens that share an end offset, at or after each start.

    The sides alternate, each binary searching for the other's current offset. A search ends at its stop index.
    """
    a_indices = starts.copy()
    b_indices = np.searchsorted(b_ends, a_ends[starts])
    unmatched = np.flatnonzero(a_ends[a_indices] != b_ends[b_indices])
    while len(unmatched):
        a_indices[unmatched] = a = np.searchsorted(a_ends, b_ends[b_indices[unmatched]])
        b_indices[unmatched] = b = np.searchsorted(b_ends, a_ends[a])
        unmatched = unmatched[(a_ends[a] != b_ends[b]) & (a < stops[unmatched])]
    return a_indices, b_indices


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token counts before each shared boundary, including the start and the common end.

    All intervals at the same recursion depth are split in one vectorized step. Each interval covers only
    the A tokens whose end offsets are still candidates, so no offset is checked twice.
    """
    a_to_b_boundary = np.zeros(len(a_ends) + 1, np.int64)

    def split_intervals(lows: np.ndarray, highs: np.ndarray) -> None:
        is_nonempty = lows < highs
        lows = lows[is_nonempty]
        highs = highs[is_nonempty]
        if len(lows):
            midpoints = (lows + highs) >> 1
            a_indices, b_indices = _find_next_shared_boundary(
                a_ends, b_ends, midpoints, highs
            )
            is_in_range = a_indices < highs
            a_to_b_boundary[a_indices[is_in_range] + 1] = b_indices[is_in_range] + 1
            halves = np.column_stack([lows, a_indices + 1]), np.column_stack(
                [midpoints, highs]
            )
            split_intervals(*map(np.ravel, halves))

    split_intervals(np.array([0]), np.array([len(a_ends)]))
    a_boundaries = np.append(0, np.flatnonzero(a_to_b_boundary))
    return a_boundaries, a_to_b_boundary[a_boundaries]


def _deduplicate_large_groups(groups: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Deduplicate ids in each large group, keeping the first. Return the groups and each entry's count."""
    large_groups = np.flatnonzero(groups.lengths > _LARGE_GROUP_SIZE)
    counts = np.ones(len(groups.values), np.int64)
    if not len(large_groups):
        return groups, counts
    positions = concat_ranges(groups.bounds[large_groups], groups.lengths[large_groups])
    keys = groups.row_at(positions) << 32 | groups.values[positions]
    _, first_indices, occurrences = np.unique(
        keys, return_index=True, return_counts=True
    )
    counts[positions] = 0
    counts[positions[first_indices]] = occurrences
    return groups.keep(counts > 0), counts[counts > 0]


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a two-row array of sorted distinct keys and their summed weights. Most weights are 1."""
    sorted_keys = np.sort(keys)
    weighted_indices = np.flatnonzero(weights > 1)
    run_starts, sums = find_runs(sorted_keys)
    np.add.at(
        sums,
        np.searchsorted(sorted_keys[run_starts], keys[weighted_indices]),
        weights[weighted_indices] - 1,
    )
    return np.stack([sorted_keys[run_starts], sums])


@dataclass(frozen=True)
class AlignmentGroups:
    """The token ids of each group on sides `a` and `b`, with the offsets of each text's groups in `bounds`."""

    a: RaggedArray
    b: RaggedArray
    bounds: np.ndarray

    def sizes(self) -> list[np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links for each text."""
        token_counts = [np.diff(side.bounds[self.bounds]) for side in (self.a, self.b)]
        link_counts = RaggedArray(self.a.lengths * self.b.lengths, self.bounds)
        return [*token_counts, link_counts.lengths, link_counts.sums()]

    def links(self, a_vocab_size: int, b_vocab_size: int) -> pa.Array:
        """Return the distinct linked id pairs of each text, with their link counts in `times`."""
        (a, a_counts), (b, b_counts) = _deduplicate_large_groups(
            self.a
        ), _deduplicate_large_groups(self.b)
        texts = RaggedArray(a.values, a.bounds[self.bounds])
        a_keys = (texts.owners() * a_vocab_size + a.values) * b_vocab_size
        partial_sums = [np.empty((2, 0), np.int64)]
        for a_indices, b_indices in iter_pair_indices(
            a.lengths, b.lengths, LINKS_PER_STEP
        ):
            partial_sums.append(
                _sum_by_key(
                    a_keys[a_indices] + b.values[b_indices],
                    a_counts[a_indices] * b_counts[b_indices],
                )
            )
        keys, link_counts = _sum_by_key(*np.concatenate(partial_sums, axis=1))
        text_indices, a_ids, b_ids = np.unravel_index(
            keys, (len(texts), a_vocab_size, b_vocab_size)
        )
        pairs = pa.StructArray.from_arrays(
            [a_ids, b_ids, link_counts], [*_PAIR_KEYS, "times"]
        )
        return RaggedArray(
            pairs, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ).to_lists()


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers, prepending `prefix` to each text before encoding."""

    a: Tokenizer
    b: Tokenizer
    prefix: str = " "

    def groups(self, texts: pa.Array) -> AlignmentGroups:
        """Compute each text's groups. A text has none if it is empty or does not round-trip on both sides."""
        prefixed_texts = pc.binary_replace_slice(
            texts.cast(pa.large_binary()), 0, 0, self.prefix
        )
        is_valid, encodings = np.asarray(pc.binary_length(texts)) > 0, []
        for tokenizer in (self.a, self.b):
            ids = tokenizer.encode(prefixed_texts)
            tokens = ragged_from_bytes(tokenizer.tokens.take(ids.values))
            decoded = RaggedArray(tokens.values, tokens.bounds[ids.bounds]).to_binary()
            is_valid &= np.asarray(pc.equal(decoded, prefixed_texts))
            encodings.append((ids, tokens.lengths))

        def filter_valid(
            ids: RaggedArray, lengths: np.ndarray
        ) -> tuple[RaggedArray, np.ndarray]:
            mask = np.repeat(is_valid, ids.lengths)
            return (
                RaggedArray(
                    ids.values[mask], offsets_from_lengths(ids.lengths * is_valid)
                ),
                lengths[mask],
            )

        (a, a_lengths), (b, b_lengths) = (
            filter_valid(*encoding) for encoding in encodings
        )
        # The end of each text is also a shared boundary, so the whole batch can be split as one sequence.
        a_boundaries, b_boundaries = find_shared_boundaries(
            np.cumsum(a_lengths), np.cumsum(b_lengths)
        )
        bounds = np.searchsorted(a_boundaries, a.bounds)
        return AlignmentGroups(
            RaggedArray(a.values, a_boundaries),
            RaggedArray(b.values, b_boundaries),
            bounds,
        )

    @cached_property
    def _numerals(self) -> pa.Array:
        vocab_size = max(len(self.a.tokens), len(self.b.tokens))
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(vocab_size)
                for delimiter in (",", "|", ";", "")
            ]
        )

    def spell(self, groups: AlignmentGroups) -> pa.Array:
        """Serialize the groups of each text as `a1,a2|b1;a3|b2,b3`."""
        a, b = groups.a, groups.b
        starts = a.bounds + b.bounds
        b_starts = starts[:-1] + a.lengths
        lookup_indices = np.empty(starts[-1], np.int32)
        lookup_indices[concat_ranges(starts[:-1], a.lengths)] = 4 * a.values
        lookup_indices[concat_ranges(b_starts, b.lengths)] = 4 * b.values
        lookup_indices[b_starts - 1] += 1
        lookup_indices[starts[1:] - 1] += 2
        lookup_indices[np.unique(starts[groups.bounds])[1:] - 1] += 1
        serialized = ragged_from_bytes(self._numerals.take(lookup_indices))
        return RaggedArray(
            serialized.values, serialized.bounds[starts[groups.bounds]]
        ).to_binary()


def align(docs_df: DataFrame, aligner: Aligner, text_col: str = "text") -> DataFrame:
    """Align each full text, adding `groups` (as `a1,a2|b1;a3|b2,b3`), `n_a`, `n_b`, `n_groups` and `n_links`.

    Also adds `links`, the distinct (`a_id`, `b_id`) pairs with their counts in `times`, so a large
    group does not need one entry per link. Use `parse_groups` to convert `groups` to arrays.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers gets zero
    counts, '' and no links. All rows are preserved, including duplicates. Existing columns with these
    names are overwritten and all others are preserved. Empty input gives empty output.
    """

    def align_batch(texts: pa.Array) -> list:
        groups = aligner.groups(texts)
        links = groups.links(len(aligner.a.tokens), len(aligner.b.tokens))
        return [*groups.sizes(), aligner.spell(groups), links]

    return annotate(
        docs_df, text_of(text_col), align_batch, _ALIGNMENT_SCHEMA, _CHUNK_BYTES
    )


def parse_groups(groups: Column | str) -> Column:
    """Parse serialized groups into an array of structs with the token ids of sides `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the `documents` whose `links` contain each (`a_id`, `b_id`) pair.

    `is_best` marks the most frequent pair for each A id, including ties. Duplicate rows are counted
    separately, and texts without groups are ignored. Output size is bounded by the product of the vocabulary sizes.
    """
    pairs_df = (
        aligned_df.select(inline("links"))
        .groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("documents"))
    )
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return stored(
        pairs_df.withColumn("is_best", col("documents") == max_documents), "link-counts"
    )


def _join_link_counts(links: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join links with their counts, broadcasting the most frequent pairs to avoid shuffle skew."""
    if counts_df.count() <= MAX_BROADCAST_PAIRS:
        return links.join(broadcast(counts_df), _PAIR_KEYS)
    frequent_df = counts_df.orderBy(desc("documents")).limit(MAX_BROADCAST_PAIRS)
    frequent_df = broadcast(stored(frequent_df, "frequent-pairs"))
    rare_df = links.join(frequent_df, _PAIR_KEYS, "left_anti")
    return links.join(frequent_df, _PAIR_KEYS).unionByName(
        rare_df.join(counts_df, _PAIR_KEYS)
    )


def with_support(
    aligned_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Replace `links` with support metrics based on `counts_df`, which defaults to the input's link counts.

    `n_best` counts a row's links whose pair is marked `is_best`, and `count_sum` sums the pairs' document
    counts over all its links. Pairs missing from `counts_df` contribute 0, and rows without links get 0.

    All rows, including duplicates, and all other columns are preserved. Existing metric columns are overwritten.
    The input is materialized, so drop unneeded columns first. Empty input gives empty output.
    """
    row_id_col = f"row_{uuid.uuid4().hex}"
    metrics = {"n_best": col("is_best").cast("long"), "count_sum": col("documents")}
    indexed_df = stored(
        aligned_df.drop(*metrics).withColumn(row_id_col, monotonically_increasing_id()),
        "aligned",
    )
    links = indexed_df.select(row_id_col, inline("links"))
    links_by_row = _join_link_counts(
        links, count_links(indexed_df) if counts_df is None else counts_df
    ).groupBy(row_id_col)
    sums_df = links_by_row.agg(
        *[F.sum(expr * col("times")).alias(name) for name, expr in metrics.items()]
    )
    joined_df = (
        indexed_df.drop("links").join(sums_df, row_id_col, "left").drop(row_id_col)
    )
    return joined_df.withColumns({name: coalesce(name, lit(0)) for name in metrics})
