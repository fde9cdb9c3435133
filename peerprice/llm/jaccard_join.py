"""Exact Jaccard self-join on word n-grams using vertical partitioning.

The corpus n-grams are range-partitioned by hash into fragments. No task compares two whole
documents: overlaps are counted per fragment and then summed. There are two passes:

1. Each fragment counts the n-grams unique to each document. The total gives an upper bound on its
   overlap with any other document, which prunes most of a corpus at eight bytes per n-gram.
2. Each fragment counts the common n-grams of each candidate pair among the remaining documents. The
   total determines whether the pair meets the threshold.

Candidates share one of their rarest n-grams, as any two matching sets must (prefix filtering). Before
their n-grams are shuffled, their overlap is bounded by summing per-fragment size and sketch bounds. See
Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017).
N-grams and sets are identified by 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    flatten,
    greatest,
    isnull,
    least,
    posexplode,
    size,
    struct,
    xxhash64,
)

from peerprice.llm.arrays import (
    RaggedArray,
    ragged_from_bytes,
    differs_from_previous,
    ragged_from_lists,
    find_runs,
)
from peerprice.llm.bucket_keys import (
    as_fraction,
    equal_fragment_postings,
    meets_jaccard_threshold,
    rare_shingle_postings,
)
from peerprice.llm.frames import (
    annotate,
    broadcast_if_small,
    iter_chunks,
    map_batches,
    stored,
    materialize_with_cleanup,
    text_of,
)
from peerprice.llm.linking import Linker, assign_component_ids, lookup_texts
from peerprice.llm.shingles import hash_sets, build_shingle_sets
from peerprice.llm.sketches import (
    NUM_FRAGMENTS,
    get_fragment_index,
    build_parity_sketches,
)

# Target fragment size, which determines the number of fragments in the first pass.
GRAMS_PER_FRAGMENT = 2_000_000

_POSTING_CHUNK_BYTES = 1 << 23
# A posting holds 32 bits of an n-gram's hash, separate from the partitioning bits, and its set's index.
_POSTING_DTYPE = np.dtype([("gram", "<u4"), ("owner", "<u2")])
_MULTIPLE_OWNERS = 0xFFFF


def _build_fragment_postings(sets: RaggedArray, num_fragments: int) -> list:
    """Build one row of postings per fragment for a batch of sets. One row also carries the set ids.

    An n-gram shared by several sets is emitted once, as `_MULTIPLE_OWNERS`, regardless of frequency.
    """
    set_ids, first_indices = np.unique(hash_sets(sets), return_index=True)
    set_indices = np.full(len(sets), _MULTIPLE_OWNERS, np.uint64)
    set_indices[first_indices] = np.arange(len(set_ids))
    owners = np.repeat(set_indices, sets.lengths)
    entries = np.sort((sets.values >> 16 << 16 | owners)[owners != _MULTIPLE_OWNERS])
    starts, counts = find_runs(entries >> 16)
    entries = entries[starts]
    postings = np.empty(len(entries), _POSTING_DTYPE)
    postings["gram"], postings["owner"] = entries >> 16, np.where(
        counts > 1, _MULTIPLE_OWNERS, entries
    )

    fragment_ids = get_fragment_index(entries, num_fragments)
    offsets = find_runs(fragment_ids)[0]
    batch_id = xxhash.xxh3_64_intdigest(set_ids) >> 1
    set_id_lists = [None] * len(offsets)
    set_id_lists[batch_id % len(offsets)] = set_ids
    packed = RaggedArray(postings, np.append(offsets, len(entries))).to_binary()
    return [
        fragment_ids[offsets],
        np.full(len(offsets), batch_id),
        set_id_lists,
        packed,
    ]


def _find_unique_ngram_owners(fragment: pa.Table) -> pa.Table:
    """Return, for each batch, the owners of the n-grams that occur only once in this fragment.

    N-grams whose truncated hashes collide count as shared, which only loosens the bound.
    """
    packed = ragged_from_bytes(fragment["postings"].combine_chunks())
    postings = packed.values.view(_POSTING_DTYPE)
    entries = postings["gram"].astype(np.uint64) << 32
    entries |= np.arange(len(entries), dtype=np.uint64)
    entries.sort()
    is_run_start = differs_from_previous(entries >> 32)
    is_unique = np.zeros(len(entries), bool)
    is_unique[
        entries[is_run_start & np.append(is_run_start[1:], True)].astype(np.uint32)
    ] = True
    owners = RaggedArray(postings["owner"], packed.bounds // _POSTING_DTYPE.itemsize)
    packed_owners = (
        owners.keep(is_unique & (owners.values != _MULTIPLE_OWNERS))
        .to_binary()
        .cast(pa.binary())
    )
    return fragment.select(["batch", "set_ids"]).append_column("owners", packed_owners)


def _count_unique_ngrams(batch: pa.Table) -> pa.Table:
    """Count the n-grams unique to each set in a batch, summed over all fragments."""
    set_ids = ragged_from_lists(batch["set_ids"]).values
    owners = ragged_from_bytes(batch["owners"].combine_chunks()).values.view(
        _POSTING_DTYPE["owner"]
    )
    return pa.table(
        {"set_id": set_ids, "private": np.bincount(owners, minlength=len(set_ids))}
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the sets that share enough n-grams with the rest of the corpus to possibly meet `threshold`."""
    num_ngrams = sets.agg(F.sum("size")).first()[0] or 0
    num_fragments = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        num_ngrams // GRAMS_PER_FRAGMENT,
    )

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for texts in iter_chunks(batch["text"], _POSTING_CHUNK_BYTES):
                if len((shingles := build_shingle_sets(texts, width)).values):
                    yield _build_fragment_postings(shingles, num_fragments)

    schema = "fragment long, batch long, set_ids array<long>, postings binary"
    unique_counts = (
        map_batches(docs.select("text"), generate_postings, schema)
        .groupBy("fragment")
        .applyInArrow(
            _find_unique_ngram_owners, "batch long, set_ids array<long>, owners binary"
        )
        .groupBy("batch")
        .applyInArrow(_count_unique_ngrams, "set_id long, private long")
        .groupBy("set_id")
        .agg(F.min("private").alias("private"))
    )
    shared = col("size") - col("private")
    return sets.join(unique_counts, "set_id").where(
        meets_jaccard_threshold(shared, col("size") + shared, threshold)
    )


def _build_segmented_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct set, with its n-grams grouped by fragment in `segments`."""

    def segment_batch(batch: pa.Array) -> list:
        sets = build_shingle_sets(batch, width)
        segment_ids = sets.owners() * NUM_FRAGMENTS + get_fragment_index(
            sets.values, NUM_FRAGMENTS
        )
        offsets = np.searchsorted(segment_ids, np.arange(len(sets) * NUM_FRAGMENTS + 1))
        segments = RaggedArray(sets.values.view(np.int64), offsets).to_lists()
        segments_per_set = pa.FixedSizeListArray.from_arrays(segments, NUM_FRAGMENTS)
        return [
            hash_sets(sets),
            sets.lengths,
            build_parity_sketches(sets),
            segments_per_set,
        ]

    schema = "set_id long, size long, sketch binary, segments array<array<long>>"
    return (
        annotate(texts, col("text"), segment_batch, schema)
        .drop("text")
        .dropDuplicates(["set_id"])
    )


def _summed_overlaps(pairs: DataFrame, segmented: DataFrame) -> DataFrame:
    """Count the common n-grams of each pair in each fragment, and sum them as `overlap`."""
    segments = segmented.select("set_id", posexplode("segments"))
    return (
        pairs.join(segments.toDF("left", "fragment", "left_grams"), "left")
        .join(segments.toDF("right", "fragment", "right_grams"), ["right", "fragment"])
        .groupBy(*pairs.columns)
        .agg(F.sum(size(array_intersect("left_grams", "right_grams"))).alias("overlap"))
    )


class _JaccardJoin:
    """The materialized intermediate tables of a join, used to compute its connected components or links."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, doc_id: str, text: str
    ) -> None:
        def profile_batch(texts: pa.Array) -> list:
            shingles = build_shingle_sets(texts, width)
            return [shingles.lengths, hash_sets(shingles)]

        self._threshold = as_fraction(threshold)
        docs = docs.select(col(doc_id).alias("doc_id"), text_of(text).alias("text"))
        profiles = annotate(
            docs, col("text"), profile_batch, "n_shingles long, set_id long"
        )
        self._profiles = stored(profiles.drop("text"), "profiles")
        grouped_sets = self._profiles.groupBy("set_id", col("n_shingles").alias("size"))
        self._sets = grouped_sets.agg(F.min("doc_id").alias("first_id")).where(
            col("size") > 0
        )
        candidates = stored(
            _filter_candidate_sets(docs, self._sets, width, self._threshold), "linkable"
        )
        segmented = stored(
            _build_segmented_sets(lookup_texts(docs, candidates), width), "segments"
        )
        segmented = segmented.withColumn("shingles", flatten("segments"))
        self._postings = stored(
            rare_shingle_postings(segmented, self._threshold), "postings"
        )
        self._linker = Linker(
            segmented, _summed_overlaps, self._threshold, [equal_fragment_postings]
        )

    def components(self) -> DataFrame:
        return assign_component_ids(
            self._profiles, self._sets, self._linker.classes(self._postings)
        )

    def links(self) -> tuple[DataFrame, DataFrame]:
        representatives = stored(
            self._sets.select("set_id", "first_id"), "representatives"
        )
        pairs = (
            self._linker.links(self._postings)
            .join(representatives.toDF("left", "one"), "left")
            .join(representatives.toDF("right", "other"), "right")
            .select(
                least("one", "other").alias("left_id"),
                greatest("one", "other").alias("right_id"),
                (col("overlap") / (col("sizes") - col("overlap"))).alias("similarity"),
            )
        )
        members = self._profiles.join(representatives, "set_id", "left")
        return pairs, members.select(
            "doc_id", coalesce("first_id", "doc_id").alias("same_as")
        )


def find_jaccard_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-representative mapping.

    A set is represented by its minimum document id. The first DataFrame has `left_id`, `right_id` and
    `similarity`; the second maps each `doc_id` to its representative in `same_as`. Matching and edge
    cases follow `jaccard_components`, which is much cheaper when thousands of documents are all similar.
    """
    return _JaccardJoin(docs, width, threshold, doc_id, text).links()


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the minimum id in the connected component.

    Each document becomes a set of `width`-word shingles, after lowercasing A-Z and splitting on ASCII
    whitespace. A shorter text is a single shingle. Two documents match if their Jaccard similarity is
    at least `threshold` (inclusive). Identical sets are processed once, so duplicates add no pairs.

    A null or empty text has no shingles and matches nothing. Long texts are not truncated. Every
    input row, including duplicates, produces one output row. A null id is never the minimum of a
    component with a non-null id. Other columns are ignored, and empty input produces empty output.
    """
    build_join = partial(_JaccardJoin, docs, width, threshold, doc_id, text)
    return materialize_with_cleanup(
        docs.sparkSession, "components", lambda: build_join().components()
    )


def _with_unique_key(docs: DataFrame, key: str, doc_id: str, text: str) -> DataFrame:
    """Deduplicate by id and text, and add a unique `key` column that sorts in id order.

    If ids are already unique, the id is used as the key, which avoids hashing or shuffling the text.
    """
    id_col = col(doc_id).alias("id")
    if docs.groupBy(id_col).count().where(col("count") > 1).isEmpty():
        return docs.withColumn(key, id_col)
    digest = xxhash64(text_of(text)).alias("digest")
    keyed = docs.withColumn(key, struct(isnull(doc_id).alias("last"), id_col, digest))
    return keyed.dropDuplicates([key])


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all columns.

    Rows with the same id and text count as one document. Different texts with the same id, or a null
    id, are treated as separate documents; a hash of the text breaks the tie if they match. Documents
    without words match nothing, so they are all kept.
    """
    key = f"key_{uuid.uuid4().hex}"
    keyed = _with_unique_key(docs, key, doc_id, text)
    components = jaccard_components(keyed, width, threshold, key, text)
    duplicates = components.where(~col("doc_id").eqNullSafe(col("component_id")))
    duplicates = broadcast_if_small(duplicates.select("doc_id"))
    return keyed.join(
        duplicates, keyed[key].eqNullSafe(duplicates["doc_id"]), "left_anti"
    ).drop(key)
