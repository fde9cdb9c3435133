"""Substring deduplication by matching documents against suffix automata built from reference shards.

The corpus is its own reference. Matching every document against every shard would take quadratic time,
so hashes are first used to generate candidate pairs. This prefilter never removes words itself.

1. Each word window is represented by its anchor (minimizer), the minimum hash of its shorter n-grams.
   Windows with a unique anchor cannot be duplicates. The rest are extracted as bounded-length passages.
2. For each potentially shared window, a passage (the visitor) is paired with one other passage that
   contains it (the host). Hosts form the reference, which is partitioned into shards of bounded size.
3. Passages are streamed through the automata of their hosts' shards. The matching statistics give the
   maximal spans that occur elsewhere, and spans at least one window long are removed.

The hottest shards, such as those containing boilerplate, are broadcast up to a fixed size limit. The
remaining reference shards are shuffled only to the tasks that match passages against them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from peerprice.llm.arrays import (
    RaggedArray,
    offsets_from_lengths,
    differs_from_previous,
    concat_ranges,
    find_word_spans,
)
from peerprice.llm.frames import (
    annotate,
    iter_chunks,
    map_batches,
    stored,
    materialize_with_cleanup,
    text_of,
)
from peerprice.llm.shingles import mix64, hash_sets, hash_words
from peerprice.llm.suffix_automaton import SuffixAutomaton, build_automaton
from peerprice.operators.relational import spread, union_by_name

PASSAGE_WINDOWS = 256
PASSAGES_PER_SHARD = 128
# Automata for this many passages use at most about 30 MB with windows of up to 50 words.
MAX_BROADCAST_PASSAGES = 2048
# Non-broadcast reference passages are replicated across shards, with one replica per this many visitors.
VISITS_PER_COPY = 64

_ANCHOR_WORDS = 12
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = "passage_id long, start int, end int"
_ROWS_PER_BATCH = 1 << 14


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each window of `width` values with `combine` by doubling. The final two operands may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def compute_window_minimizers(
    words: RaggedArray, width: int, ngram_size: int
) -> RaggedArray:
    """Return the minimum hash over all n-grams of `ngram_size` words in each window of `width` words."""
    hashes = _sliding_reduce(
        words.values.view(np.uint64),
        ngram_size,
        lambda left, right: mix64(left) + right,
    )
    minimizers = _sliding_reduce(
        hashes.view(np.int64), width - ngram_size + 1, np.minimum
    )
    window_counts = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray(
        minimizers[concat_ranges(words.bounds[:-1], window_counts)],
        offsets_from_lengths(window_counts),
    )


def _build_span_mask(span_lists: pa.Array, bounds: np.ndarray) -> RaggedArray:
    """Return a boolean mask of the positions covered by each row's spans, with rows delimited by `bounds`."""
    row_indices = np.asarray(pc.list_parent_indices(span_lists))
    spans = span_lists.flatten()
    starts, ends = (
        np.minimum(
            bounds[row_indices] + np.asarray(spans.field(endpoint)),
            bounds[row_indices + 1],
        )
        for endpoint in ("start", "end")
    )
    deltas = np.bincount(starts, minlength=bounds[-1] + 1) - np.bincount(
        ends, minlength=bounds[-1] + 1
    )
    return RaggedArray(np.cumsum(deltas[:-1]) > 0, bounds)


def _find_unique_windows(texts: DataFrame, width: int) -> DataFrame:
    """For each `key`, return the spans of windows whose anchor is unique in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in iter_chunks(batch.to_struct_array()):
                words = hash_words(rows.field("text"), keep_case=True)
                minimizers = compute_window_minimizers(
                    words, width, min(width, _ANCHOR_WORDS)
                )
                is_run_start = differs_from_previous(minimizers.values)
                is_run_start[minimizers.bounds[:-1][minimizers.lengths > 0]] = True
                run_starts = np.flatnonzero(is_run_start)
                row_indices = minimizers.row_at(run_starts)
                run_lengths = np.diff(run_starts, append=len(is_run_start))
                starts = run_starts - minimizers.bounds[row_indices]
                counts = 1 + _may_have_repeated_window(
                    compute_window_minimizers(words, width, width).values, run_lengths
                )
                yield [
                    minimizers.values[run_starts],
                    counts,
                    rows.field("key").take(row_indices),
                    starts,
                    starts + run_lengths,
                ]

    anchors = map_batches(
        texts, extract_anchors, "anchor long, times long, key long, start int, end int"
    )
    location_aggs = [F.min(name).alias(name) for name in ("key", "start", "end")]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("times").alias("times"), *location_aggs)
        .where("times = 1")
    )
    return unique_anchors.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("unique")
    )


def _may_have_repeated_window(
    window_hashes: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Flag runs of windows that may contain a duplicate window, as happens in periodic text."""
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    sorted_keys = np.sort(run_ids << 32 | window_hashes & 0xFFFFFFFF)
    return (
        np.bincount(
            sorted_keys[~differs_from_previous(sorted_keys)] >> 32,
            minlength=len(run_lengths),
        )
        > 0
    )


def _extract_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Extract passages, with their `words` and `offset`, covering each possibly duplicated window exactly once."""
    max_windows = PASSAGE_WINDOWS

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in iter_chunks(batch.to_struct_array()):
                words = hash_words(rows.field("text"), keep_case=True)
                bounds = offsets_from_lengths(np.maximum(words.lengths - width + 1, 0))
                is_candidate = RaggedArray(
                    ~_build_span_mask(rows.field("unique"), bounds).values, bounds
                )
                starts, ends = find_word_spans(is_candidate)
                passage_counts = -((starts.values - ends) // max_windows)
                passage_starts = concat_ranges(
                    starts.values, passage_counts, max_windows
                )
                lengths = (
                    np.minimum(
                        np.repeat(ends, passage_counts) - passage_starts, max_windows
                    )
                    + width
                    - 1
                )
                row_indices = is_candidate.row_at(passage_starts)
                offsets = passage_starts - bounds[row_indices]
                word_indices = concat_ranges(
                    words.bounds[row_indices] + offsets, lengths
                )
                passages = RaggedArray(
                    words.values[word_indices], offsets_from_lengths(lengths)
                )
                yield [
                    rows.field("key").take(row_indices),
                    offsets,
                    hash_sets(passages),
                    passages.to_binary(),
                ]

    with_unique_spans = texts.join(
        stored(_find_unique_windows(texts, width), "unique"), "key", "left"
    )
    schema = "key long, offset int, passage_id long, words binary"
    return map_batches(
        with_unique_spans.select("text", "key", "unique"), extract_passages, schema
    )


def _find_candidate_pairs(passages: DataFrame, width: int) -> DataFrame:
    """Pair each `passage_id`, for each shared window, with a `host` containing another occurrence of it.

    The host is the lowest-id passage containing the window; that passage itself is paired with the
    highest-id one. A passage with exact duplicates needs only itself as host.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            packed = batch["words"].to_pylist()
            words = RaggedArray(
                np.frombuffer(b"".join(packed), np.int64),
                offsets_from_lengths([*map(len, packed)]) // 8,
            )
            hashes = compute_window_minimizers(words, width, width)
            yield [
                hashes.values,
                *(
                    batch[name].take(hashes.owners())
                    for name in ("passage_id", "alone")
                ),
            ]

    windows = map_batches(
        passages, hash_windows, "window long, passage_id long, alone boolean"
    )
    min_max_aggs = F.min("passage_id").alias("least"), F.max("passage_id").alias(
        "greatest"
    )
    window_stats = windows.groupBy("window").agg(
        *min_max_aggs, count("*").alias("holders")
    )
    window_stats = stored(window_stats.where("holders > 1"), "holders")
    common_windows = windows.where("alone").join(
        stored(window_stats.where("holders > 2"), "common"), "window"
    )
    pair_dfs = [
        window_stats.select("least", "greatest"),
        window_stats.select("greatest", "least"),
        common_windows.where("passage_id != least").select("passage_id", "least"),
        passages.where("not alone").select("passage_id", "passage_id"),
    ]
    return union_by_name(df.toDF("passage_id", "host") for df in pair_dfs).distinct()


def _shard_reference_passages(
    candidate_pairs: DataFrame,
) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Return each `host` with its `copies` count, and a replica-to-shard function. Broadcast shard ids are negative."""
    visitor_counts = stored(candidate_pairs.groupBy("host").count(), "demand")
    num_hosts = visitor_counts.count()
    hot_hosts = visitor_counts.orderBy(desc("count"), "host").limit(
        MAX_BROADCAST_PASSAGES
    )
    hot_hosts = broadcast(hot_hosts.select("host", lit(True).alias("is_popular")))
    num_replicas = when(col("is_popular"), 1).otherwise(
        ceil(col("count") / VISITS_PER_COPY)
    )
    hosts = stored(
        visitor_counts.join(hot_hosts, "host", "left").withColumn(
            "copies", num_replicas
        ),
        "hosts",
    )
    total_replicas = hosts.agg(F.sum("copies")).first()[0] or 0

    def get_shard(replica_index: Column) -> Column:
        def hash_partition(num_passages: int) -> Column:
            return pmod(
                xxhash64("host", replica_index),
                lit(num_passages // PASSAGES_PER_SHARD + 1),
            )

        broadcast_shard = -1 - hash_partition(min(num_hosts, MAX_BROADCAST_PASSAGES))
        return (
            when(col("is_popular"), broadcast_shard)
            .otherwise(hash_partition(total_replicas))
            .alias("shard")
        )

    return hosts, get_shard


def _decode_symbols(words: bytes) -> list[int]:
    return np.frombuffer(words, np.int64).tolist()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch))


def _find_maximal_matches(
    passage: dict, automaton: SuffixAutomaton, reference_ids: Iterable[int], width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(passage_id, start, end)` for each maximal match of at least `width` words against a shard."""
    exclude_self_match = passage["alone"] and passage["passage_id"] in reference_ids
    lengths = automaton.matching_statistics(
        _decode_symbols(passage["words"]), twice=exclude_self_match
    )
    for last_index in np.flatnonzero(
        (lengths >= width) & (np.append(lengths[1:], 0) <= lengths)
    ).tolist():
        yield passage["passage_id"], last_index + 1 - int(
            lengths[last_index]
        ), last_index + 1


def _match_with_broadcast_automata(
    reference: DataFrame, visitors: DataFrame, width: int
) -> DataFrame:
    """Build the reference shards' automata on executors, broadcast them and match `visitors` against them."""

    def build_shard_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard, rows in groupby(_rows(batches), itemgetter("shard")):
            passages_by_id = {
                row["passage_id"]: _decode_symbols(row["words"]) for row in rows
            }
            yield [
                [value]
                for value in (
                    shard,
                    [*passages_by_id],
                    *build_automaton(passages_by_id.values()),
                )
            ]

    fields = (
        f"{name} array<{'long' if name == 'symbols' else 'int'}>"
        for name in SuffixAutomaton._fields
    )
    ordered = spread(reference, "shard").sortWithinPartitions("shard")
    automata = map_batches(
        ordered,
        build_shard_automata,
        f"shard long, members array<long>, {', '.join(fields)}",
    )
    broadcast_automata = reference.sparkSession.sparkContext.broadcast(
        {
            shard.as_py(): (
                set(reference_ids.as_py()),
                [np.asarray(array.values) for array in arrays],
            )
            for shard, reference_ids, *arrays in zip(*automata.toArrow().columns)
        }
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for passage in _rows(batches):
            reference_ids, arrays = broadcast_automata.value[passage["shard"]]
            yield from _find_maximal_matches(
                passage, SuffixAutomaton(*arrays), reference_ids, width
            )

    return map_batches(
        visitors,
        lambda batches: _iter_column_batches(find_matches(batches)),
        _MATCHES_SCHEMA,
    )


def _routed_matches(reference: DataFrame, visitors: DataFrame, width: int) -> DataFrame:
    """Co-partition both inputs by shard, so one task builds a shard's automaton and then matches its visitors."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, is_visitor), rows in groupby(
            _rows(batches), itemgetter("shard", "is_visitor")
        ):
            if not is_visitor:
                passages_by_id = {
                    row["passage_id"]: _decode_symbols(row["words"]) for row in rows
                }
                automaton = build_automaton(passages_by_id.values())
                continue
            for passage in rows:
                yield from _find_maximal_matches(
                    passage, automaton, passages_by_id, width
                )

    combined = union_by_name([reference, visitors.withColumn("is_visitor", lit(True))])
    ordered = spread(combined, "shard").sortWithinPartitions("shard", "is_visitor")
    return map_batches(
        ordered,
        lambda batches: _iter_column_batches(find_matches(batches)),
        _MATCHES_SCHEMA,
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the duplicated spans as `matches` for each `key` that has any. Spans may overlap."""
    occurrences = materialize_with_cleanup(
        texts.sparkSession, "places", lambda: _extract_candidate_passages(texts, width)
    )
    is_unique = (count("*") == 1).alias("alone")
    passages = occurrences.groupBy("passage_id").agg(
        first("words").alias("words"), is_unique
    )
    passages = stored(passages, "passages")
    candidate_pairs = materialize_with_cleanup(
        texts.sparkSession, "visits", lambda: _find_candidate_pairs(passages, width)
    )
    hosts, get_shard = _shard_reference_passages(candidate_pairs)
    replicas = hosts.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    reference_shards = replicas.select(
        col("host").alias("passage_id"), get_shard(col("copy"))
    )
    visitor_shards = candidate_pairs.join(hosts, "host").select(
        "passage_id", get_shard(pmod("passage_id", "copies"))
    )
    visitor_shards = stored(visitor_shards.distinct(), "routes")

    def select_match_inputs(shard_filter: str) -> list[DataFrame]:
        return [
            df.where(shard_filter).join(passages, "passage_id")
            for df in (reference_shards, visitor_shards)
        ]

    matches = _match_with_broadcast_automata(*select_match_inputs("shard < 0"), width)
    matches = matches.union(_routed_matches(*select_match_inputs("shard >= 0"), width))
    doc_matches = occurrences.drop("words").join(
        stored(matches, "matches"), "passage_id"
    )
    span = struct(
        *[
            (col("offset") + col(endpoint)).alias(endpoint)
            for endpoint in ("start", "end")
        ]
    )
    return doc_matches.groupBy("key").agg(collect_set(span).alias("matches"))


def _remove_matched_spans(rows: pa.Array) -> list:
    """Remove each text's matches and return its word count, removed word count, removed spans and remaining text."""
    token_lists = pc.ascii_split_whitespace(rows.field("text"))
    tokens = token_lists.flatten()
    word_indices = RaggedArray(np.arange(len(tokens)), np.asarray(token_lists.offsets))
    word_indices = word_indices.keep(np.asarray(pc.binary_length(tokens)) > 0)
    is_removed = _build_span_mask(rows.field("matches"), word_indices.bounds)
    retained_indices = word_indices.keep(~is_removed.values)
    starts, ends = find_word_spans(is_removed)
    row_offsets = word_indices.bounds[starts.owners()]
    removed_spans = pa.StructArray.from_arrays(
        [starts.values - row_offsets, ends - row_offsets], ["start", "end"]
    )
    retained_words = RaggedArray(
        tokens.take(retained_indices.values), retained_indices.bounds
    ).to_lists()
    return [
        word_indices.lengths,
        word_indices.lengths - retained_indices.lengths,
        RaggedArray(removed_spans, starts.bounds).to_lists(),
        pc.binary_join(retained_words, pa.scalar(" ", tokens.type)),
    ]


def remove_repeats(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove duplicated substrings, adding `n_words`, `n_removed`, `removed_spans` and `kept_text` columns.

    A word is removed if it is in a sequence of `min_words` words that also occurs at another position in
    the table, including in the same text. All occurrences are removed, so no tie-breaking is needed.
    Words are split on ASCII whitespace and compared by 64-bit hash without normalisation. Spans are
    zero-based word offsets with an exclusive `end`. The remaining words are joined with single spaces.

    Null or empty texts have no words, and long texts are not truncated. No rows are dropped; duplicate
    rows are treated like any other repeated text. Ids are only used to distribute work, so they may be
    null or duplicated. Existing columns with the four output names are replaced and all others are
    preserved. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    join_key = xxhash64(id_col, text_of(text_col))
    texts = docs.select(text_of(text_col).alias("text"), join_key.alias("key"))
    repeated_spans = materialize_with_cleanup(
        docs.sparkSession, "repeats", lambda: _find_repeated_spans(texts, min_words)
    )
    key_col, matches_col = (
        f"{name}_{uuid.uuid4().hex}" for name in repeated_spans.columns
    )
    joined = docs.withColumn(key_col, join_key).join(
        repeated_spans.toDF(key_col, matches_col), key_col, "left"
    )
    input_struct = struct(
        text_of(text_col).alias("text"), col(matches_col).alias("matches")
    )
    schema = (
        f"n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept_text string"
    )
    return annotate(joined, input_struct, _remove_matched_spans, schema).drop(
        key_col, matches_col
    )
