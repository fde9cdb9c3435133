"""Exact blocking strategies: shingle sets that meet the similarity threshold always share a bucket.

Each takes a DataFrame of `set_id`, `size` and ascending `shingles`, and returns postings with
`bucket`, `set_id`, `size` and `reach`, the maximum overlap that the bucket needs to detect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, explode

from peerprice.llm.arrays import ragged_from_lists
from peerprice.llm.frames import map_batches, stored
from peerprice.llm.shingles import mix64
from peerprice.llm.sketches import get_fragment_index

_MIN_GROWTH_FACTOR = Fraction(9, 8)


def as_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction so that boundary comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def rare_shingle_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by every shingle that could be the rarest it shares with a match (prefix filter).

    Shingles that occur in the same sets, such as those of one passage, share a bucket. `centrality`
    is the fraction of a set's shingles that also occur in other sets. This blocking key separates
    texts that share a template but otherwise differ.
    """
    shingles_df = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    agg_exprs = count("*").alias("holders"), bit_xor("set_id").alias("bucket")
    shared_shingles_df = stored(
        shingles_df.groupBy("shingle").agg(*agg_exprs).where("holders > 1"), "holders"
    )
    set_window = Window.partitionBy("set_id")
    frequency_window = set_window.orderBy(desc("holders"), "bucket")
    return (
        shingles_df.join(shared_shingles_df, "shingle")
        .groupBy("set_id", "size", "holders", "bucket")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .where(
            meets_jaccard_threshold(col("reach"), col("size") + col("reach"), threshold)
        )
        .withColumn("centrality", F.max("reach").over(set_window) / col("size"))
        .drop("holders", "count")
    )


def fragment_counts(set_size: int, threshold: Fraction) -> Iterator[int]:
    """Yield the fragment counts used to partition a set, drawn from a sequence common to all sets.

    Matching sets differ in fewer shingles than the fragment count of the smaller set. Each set is
    therefore partitioned using its own count and those of all smaller sets that it could match.
    """
    max_diff_ratio = 1 / threshold - 1
    num_fragments = 1
    while num_fragments <= max_diff_ratio * set_size:
        if num_fragments > max_diff_ratio * math.ceil(threshold * set_size):
            yield num_fragments
        num_fragments = math.ceil(
            num_fragments * max(1 / threshold, _MIN_GROWTH_FACTOR)
        )
    yield num_fragments


def equal_fragment_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by its fragment hashes, using enough fragments that matching sets share one.

    This blocking key separates texts that combine different subsets of the same common passages.
    See Arasu et al., "Efficient Exact Set-Similarity Joins" (VLDB 2006).
    """

    def hash_fragments(shingles: np.ndarray) -> Iterator[np.ndarray]:
        for num_fragments in fragment_counts(len(shingles), threshold):
            digests = mix64(
                np.arange(num_fragments, dtype=np.uint64)
                + np.uint64(num_fragments << 32)
            )
            np.add.at(digests, get_fragment_index(shingles, num_fragments), shingles)
            yield digests.view(np.int64)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows = (row.view(np.uint64) for row in ragged_from_lists(batch["shingles"]))
            yield [
                batch["set_id"],
                batch["size"],
                [np.concatenate([*hash_fragments(row)]) for row in rows],
            ]

    schema = "set_id long, size long, buckets array<long>"
    buckets_df = map_batches(
        sets.select("set_id", "size", "shingles"), assign_buckets, schema
    )
    max_overlap = col("size").alias("reach")
    return buckets_df.select(
        "set_id", "size", max_overlap, explode("buckets").alias("bucket")
    )
