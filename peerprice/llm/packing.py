"""Order-preserving packing of documents into training sequences, using dynamic programming.

Documents are concatenated in id order. The token stream is split at document or sentence boundaries
to minimize padding plus the penalties for truncated documents.

Documents are sampled by id hash with probability proportional to size. Every few samples mark the end
of an id range, which is packed independently. Each task receives a sector (a group of consecutive
ranges) and finds the range boundaries by counting samples as it reads. Range size is therefore
independent of the corpus, and the texts are shuffled only once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    struct,
    try_add,
    xxhash64,
)

from peerprice.llm.arrays import RaggedArray, offsets_from_lengths, concat_ranges
from peerprice.llm.bpe import ENCODING_CHUNK_BYTES, PACKED_ID_DTYPE, Codec
from peerprice.llm.frames import (
    iter_chunks,
    map_batches,
    range_index,
    stored,
    text_of,
    hash_to_unit_interval,
)
from peerprice.operators.sequences import add_running_totals

# Maximum number of sectors to partition the work into. The sector count does not affect the result.
MAX_SECTORS = 1 << 16
_SAMPLES_PER_RANGE = 8

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, packed_ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
# Patterns matched against a token's bytes. The first includes full-width CJK sentence terminators.
_SENTENCE_END_PATTERN = r"(\n|\xE3\x80\x82|\xEF\xBC\x81|\xEF\xBC\x9F)$"
_SENTENCE_END_BEFORE_SPACE_PATTERN = r"""[.!?]["')\]]*$"""


@dataclass(frozen=True)
class PackingRules:
    """Packing settings: the sequence length and the penalty for each split type, in padding tokens.

    Splitting between documents is free, and splitting between sentences costs `sentence_penalty`. A
    sentence longer than `long_sentence` or `window` tokens may also be split internally, every
    `inner_step` tokens, at a cost of `inner_penalty`.

    Splits are optimal within a block. A block ends after the document that brings it to `block_tokens`,
    or at the end of its id range, which holds about `range_bytes` of text on average.
    """

    window: int = 1024
    separator_id: int = 0
    sentence_penalty: int = 16
    inner_penalty: int = 48
    long_sentence: int = 96
    inner_step: int = 16
    block_tokens: int = 1 << 21
    range_bytes: int = 1 << 21

    def __post_init__(self) -> None:
        if not 0 < self.inner_step <= self.window:
            raise ValueError("inner_step must be positive and at most the window")


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost splits spanning the sorted `positions`, at most `window` tokens apart.

    Total padding is the number of windows times `window`, minus the fixed token count. Each step
    therefore costs `window` plus the penalty at its end position, and a position's best predecessor is
    the cheapest one within a window. A monotonic queue finds it in amortized constant time.
    """
    # Each entry is (total cost, position, predecessor entry).
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while (best := queue[0])[1] < position - window:
            queue.popleft()
        cost = best[0] + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best))
    splits, entry = [], queue[-1]
    while entry:
        _, position, entry = entry
        splits.append(position)
    return splits[::-1]


class _Packer:
    """Packs the sorted documents of a partition, one block at a time."""

    def __init__(
        self, codec: Codec, rules: PackingRules, samples_per_sector: int
    ) -> None:
        self._codec = codec
        self._rules = rules
        self._draws_per_sector = samples_per_sector
        self._always_ends, self._ends_before_space, self._starts_with_space = (
            np.asarray(pc.match_substring_regex(codec.tokens, pattern))
            for pattern in (
                _SENTENCE_END_PATTERN,
                _SENTENCE_END_BEFORE_SPACE_PATTERN,
                r"^\s",
            )
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for range_id, documents in groupby(self._in_ranges(batches), itemgetter(0)):
            first_sequence_id = range_id << 32
            for doc_ids, block in self._blocks(documents):
                splits = np.array(
                    find_optimal_splits(*self._candidates(block), self._rules.window)
                )
                yield _build_piece_columns(doc_ids, block, splits, first_sequence_id)
                first_sequence_id += len(splits) - 1

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            encoded_chunks = map(
                self._codec.encode, iter_chunks(batch["text"], ENCODING_CHUNK_BYTES)
            )
            token_ids = (row for chunk in encoded_chunks for row in chunk)
            yield from zip(
                *batch.select(["sector", "doc_id", "is_drawn"]).to_pydict().values(),
                token_ids,
            )

    def _in_ranges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (range id, doc id, token ids), deriving the range from the count of preceding sampled ids."""
        for sector, documents in groupby(self._encoded(batches), itemgetter(0)):
            sample_count = sector * self._draws_per_sector
            for doc_id, same_id_rows in groupby(documents, itemgetter(1)):
                any_sampled = False
                for *_, is_sampled, token_ids in same_id_rows:
                    any_sampled |= is_sampled
                    yield sample_count // _SAMPLES_PER_RANGE, doc_id, token_ids
                sample_count += any_sampled

    def _blocks(
        self, documents: Iterable[tuple]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        separator = np.array([self._rules.separator_id], PACKED_ID_DTYPE)
        while True:
            doc_ids = []
            parts = []
            lengths = []
            total_tokens = 0
            for _, doc_id, token_ids in documents:
                doc_ids.append(doc_id)
                parts += [token_ids, separator]
                lengths.append(len(token_ids) + 1)
                if (
                    total_tokens := total_tokens + len(token_ids) + 1
                ) >= self._rules.block_tokens:
                    break
            if not doc_ids:
                return
            yield pa.array(doc_ids, pa.int64()), RaggedArray(
                np.concatenate(parts), offsets_from_lengths(lengths)
            )

    def _candidates(self, block: RaggedArray) -> tuple[list[int], list[int]]:
        """Return a block's candidate split positions and their penalties."""
        rules, token_ids = self._rules, block.values
        penalties = np.full(len(token_ids) + 1, -1, np.int32)
        ends = np.flatnonzero(
            (self._always_ends | self._ends_before_space)[token_ids[:-1]]
        )
        ends = ends[
            self._always_ends[token_ids[ends]]
            | self._starts_with_space[token_ids[ends + 1]]
        ]
        penalties[ends + 1] = rules.sentence_penalty
        # Keep each separator with the last sentence of its document.
        penalties[block.bounds[1:] - 1] = -1
        penalties[block.bounds] = 0
        positions = np.flatnonzero(penalties >= 0)
        lengths = np.diff(positions)
        is_long = lengths > min(rules.long_sentence, rules.window)
        step = rules.inner_step
        inner_positions = concat_ranges(
            positions[:-1][is_long] + step, (lengths[is_long] - 1) // step, step
        )
        penalties[inner_positions] = rules.inner_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()


def _build_piece_columns(
    doc_ids: pa.Array, block: RaggedArray, splits: np.ndarray, first_sequence_id: int
) -> list:
    pieces = RaggedArray(block.values, np.union1d(block.bounds, splits))
    starts = pieces.bounds[:-1]
    doc_indices = block.row_at(starts)
    sequence_indices = RaggedArray(block.values, splits).row_at(starts)
    return [
        doc_ids.take(doc_indices),
        starts - block.bounds[doc_indices],
        pieces.lengths,
        pieces.to_binary(),
        block.lengths[doc_indices],
        first_sequence_id + sequence_indices,
        starts - splits[sequence_indices],
    ]


def _compute_partition_bounds(docs: DataFrame) -> tuple[list[int], int]:
    """Return the sector start ids and the samples per sector, chosen so that sectors hold whole ranges."""
    sampled = stored(docs.where("is_drawn").select("doc_id").distinct(), "draws")
    samples_per_sector = _SAMPLES_PER_RANGE * (
        sampled.count() // (_SAMPLES_PER_RANGE * MAX_SECTORS) + 1
    )
    ends = add_running_totals(sampled, ["doc_id"], {"number": lit(1)}).where(
        col("number") % samples_per_sector == 0
    )
    starts = ends.select(try_add("doc_id", lit(1))).dropna()
    return sorted(start for (start,) in starts.collect()), samples_per_sector


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    rules: PackingRules = PackingRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its sequence and `offset`.

    Each document is tokenized and followed by the separator, giving `doc_tokens` tokens that each belong
    to exactly one piece. A piece holds `length` tokens from `start`, as little-endian 32-bit `packed_ids`.
    Sorting by `sequence_id`, which has gaps, and `offset` yields the documents in integer id order.

    A null or empty text produces only the separator, and a very long text spans many sequences. Null ids
    sort first. Rows with duplicate ids are all packed, ordered by text. Other columns are ignored, and
    empty input produces empty output. The result does not depend on partitioning.
    """
    docs = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")
    )
    sample_probability = (
        (octet_length("text") + 1.0) * _SAMPLES_PER_RANGE / rules.range_bytes
    )
    is_sampled = col("doc_id").isNotNull() & (
        hash_to_unit_interval(xxhash64("doc_id")) < sample_probability
    )
    docs = docs.withColumn("is_drawn", is_sampled)
    sector_starts, samples_per_sector = _compute_partition_bounds(docs)
    partitioned = docs.withColumn(
        "sector", range_index(col("doc_id"), sector_starts)
    ).repartition("sector")
    sorted_docs = partitioned.sortWithinPartitions("sector", "doc_id", "text")
    return map_batches(
        sorted_docs, _Packer(codec, rules, samples_per_sector), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingRules.window, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its unpadded `length` and `packed_ids` padded to `window` tokens.

    `pieces` must come from `pack_documents` with the same window, so it has no null or duplicate pieces.
    Other columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "packed_ids")))[
        "packed_ids"
    ]
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padding = lit(np.array(pad_id, PACKED_ID_DTYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        rpad(concatenated, window * PACKED_ID_DTYPE.itemsize, padding).alias(
            "packed_ids"
        ),
    )
