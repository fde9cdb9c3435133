"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's shingles under each of many permutations. The fraction
of positions where two signatures match estimates the Jaccard similarity of the texts. See
Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    col,
    explode,
    first,
    lower,
    size,
    substring,
    transform,
    zip_with,
)

from peerprice.llm.arrays import RaggedArray
from peerprice.llm.bucket_keys import (
    as_fraction,
    equal_fragment_postings,
    rare_shingle_postings,
)
from peerprice.llm.frames import (
    annotate,
    iter_chunks,
    stored,
    materialize_with_cleanup,
    text_of,
)
from peerprice.llm.linking import Linker, assign_component_ids, lookup_texts
from peerprice.llm.shingles import mix64, hash_sets, hash_shingles, build_shingle_sets
from peerprice.llm.sketches import build_parity_sketches


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of `permutations` values over `width`-word shingles, in bands of `band_rows`.

    With the defaults, two texts with similarity 0.8 have a 1 in 20,000 chance of sharing no band.
    """

    width: int = 5
    permutations: int = 128
    band_rows: int = 5
    seed: int = 1

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return one signature row per text. Texts with no shingles get the maximum value in every position.

        Each permutation is `a * x + b` modulo 2**32 with odd `a` (multiply-add universal hashing).
        """
        random_bits = mix64(
            np.arange(self.permutations, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        multipliers = random_bits.astype(np.uint32) | 1
        offsets = (random_bits >> 32).astype(np.uint32)
        values = shingles.values.astype(np.uint32)
        nonempty_rows = np.flatnonzero(shingles.lengths)
        starts = shingles.bounds[nonempty_rows]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.permutations, len(nonempty_rows)), np.uint32)
        for multiplier, offset, output_row in zip(multipliers, offsets, min_hashes):
            np.multiply(values, multiplier, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=output_row)
        signatures = np.full((len(shingles), self.permutations), 0xFFFFFFFF, np.uint32)
        signatures[nonempty_rows] = min_hashes.T
        return signatures

    def bands(self, shingles: RaggedArray) -> pa.Array:
        """Return each text's LSH bucket keys by hashing every complete signature band with its index."""
        signatures = self.signatures(shingles)
        num_bands = self.permutations // self.band_rows
        keys = np.arange(num_bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            keys = mix64(
                keys ^ signatures[:, row : num_bands * self.band_rows : self.band_rows]
            )
        return _to_list_array(keys.view(np.int64))


def with_signatures(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Add MinHash signatures as int arrays. `text_cols` maps each output column to its input text column.

    By default this adds `signature` for `text`. Texts are read in full. Those that differ only in
    whitespace or ASCII case have the same signature, as do all null and empty texts. All rows are
    preserved, along with any columns that are not overwritten. Empty input produces empty output.
    """
    text_cols = text_cols or {"signature": "text"}

    def compute_signatures(rows: pa.Array) -> list:
        encoded = rows.flatten().dictionary_encode()
        shingles = (
            hash_shingles(chunk, minhash.width)
            for chunk in iter_chunks(encoded.dictionary)
        )
        signatures = np.concatenate(
            [minhash.signatures(chunk) for chunk in shingles]
        ).view(np.int32)
        indices_by_column = np.asarray(encoded.indices).reshape(len(rows), -1).T
        return [_to_list_array(signatures[indices]) for indices in indices_by_column]

    schema = ", ".join(f"`{name}` array<int>" for name in text_cols)
    return annotate(
        docs, array(*map(text_of, text_cols.values())), compute_signatures, schema
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two signatures."""
    matches = array_remove(zip_with(left, right, lambda a, b: a == b), False)
    return size(matches) / size(left)


def as_hex(signature: Column | str) -> Column:
    """Format a signature as a lowercase hex string with eight digits per value."""
    digits = transform(
        signature, lambda value: substring(F.hex(value + (1 << 33)), -8, 8)
    )
    return lower(array_join(digits, ""))


def _find_shared_bands(sets: DataFrame) -> DataFrame:
    """Return one row per set and shared LSH bucket, with the `count` of sets in that bucket."""
    bands = sets.withColumn("bucket", explode("bands")).drop("bands")
    shared_buckets = stored(
        bands.groupBy("bucket").count().where(col("count") > 1), "buckets"
    )
    return bands.join(shared_buckets, "bucket")


def _compute_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    shingles = sets.select("set_id", "shingles")
    intersection = array_intersect("left_shingles", "right_shingles")
    return (
        pairs.join(shingles.toDF("left", "left_shingles"), "left")
        .join(shingles.toDF("right", "right_shingles"), "right")
        .withColumn("overlap", size(intersection).cast("long"))
    )


def _find_components(
    docs: DataFrame, minhash: MinHash, threshold: Fraction
) -> DataFrame:
    def compute_profiles(texts: pa.Array) -> list:
        shingles = build_shingle_sets(texts, minhash.width)
        return [hash_sets(shingles), shingles.lengths, minhash.bands(shingles)]

    def compute_shingle_data(texts: pa.Array) -> list:
        shingles = build_shingle_sets(texts, minhash.width)
        signed_hashes = RaggedArray(shingles.values.view(np.int64), shingles.bounds)
        return [
            hash_sets(shingles),
            shingles.lengths,
            build_parity_sketches(shingles),
            signed_hashes.to_lists(),
        ]

    profiles = annotate(
        docs, col("text"), compute_profiles, "set_id long, size long, bands array<long>"
    )
    profiles = stored(profiles.drop("text"), "profiles")
    sets = profiles.where(col("size") > 0).groupBy("set_id", "size")
    sets = sets.agg(F.min("doc_id").alias("first_id"), first("bands").alias("bands"))
    shared_bands = stored(_find_shared_bands(sets), "bands")

    schema = "set_id long, size long, sketch binary, shingles array<long>"
    candidate_ids = stored(shared_bands.select("first_id").distinct(), "candidates")
    shingle_data = annotate(
        lookup_texts(docs, candidate_ids), col("text"), compute_shingle_data, schema
    )
    shingle_data = stored(
        shingle_data.drop("text").dropDuplicates(["set_id"]), "shingles"
    )
    postings = shared_bands.select(
        "bucket",
        "set_id",
        "size",
        col("size").alias("reach"),
        F.sum("count").over(Window.partitionBy("set_id")).alias("centrality"),
    )
    fallback_keys = [rare_shingle_postings, equal_fragment_postings]
    components = Linker(
        shingle_data, _compute_overlaps, threshold, fallback_keys
    ).classes(stored(postings, "postings"))
    return assign_component_ids(profiles.select("doc_id", "set_id"), sets, components)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each `doc_id` with its `component_id`, the smallest id in its connected component.

    Two documents are linked if their signatures share a band and the exact Jaccard similarity of their
    shingles is at least `threshold` (inclusive). Buckets are never truncated: oversized ones are
    regrouped by exact keys, which can only add true matches. Identical shingle sets are deduplicated,
    and shingles are materialized only for documents that share a band.

    Null and empty texts are never linked. Each input row produces one output row, including duplicates
    and rows with null ids. Other columns are ignored, and empty input produces empty output.
    """
    exact_threshold = as_fraction(threshold)
    docs = docs.select(col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    return materialize_with_cleanup(
        docs.sparkSession,
        "classes",
        lambda: _find_components(docs, minhash, exact_threshold),
    )
