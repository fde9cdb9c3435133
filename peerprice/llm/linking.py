"""Cluster similar shingle sets into connected components without generating all pairs per bucket.

1. Each member of a bucket is compared with the bucket's most central member. This connects a group
   of near-duplicates with one comparison per member.
2. Members still in different components are compared with each other, if their sizes allow a link.
   Where that would take many comparisons per member, they are rebucketed by a secondary, exact key.
3. Every comparison starts with sketches, in tiles of a few hundred sets per side. Only the pairs that
   pass this filter are shuffled and verified against their shingles.

Buckets are not capped, so recall is the same as for comparing all pairs in every bucket.

Per-bucket and per-component aggregates are materialised before they are joined back. Adaptive query
execution can then split a skewed key across tasks, which it cannot do for a join that shares a stage
with the aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from peerprice.llm.arrays import iter_pair_indices
from peerprice.llm.bucket_keys import meets_jaccard_threshold
from peerprice.llm.frames import (
    broadcast_if_small,
    map_batches,
    stored,
    materialize_with_cleanup,
)
from peerprice.llm.lookups import semi_join_ids
from peerprice.llm.sketches import SketchBatch, compute_overlap_upper_bounds
from peerprice.operators.components import connected_components
from peerprice.operators.relational import union_by_name

MEMBERS_PER_LANE = 256
# A comparison group is oversized if both of its sides have more members than this.
CROWD = 64
# For verification, a set's shingles are replicated once per this many pairs that contain the set.
PAIRS_PER_COPY = 32

# When sizing shards, a set counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 2048

Overlaps = Callable[[DataFrame, DataFrame], DataFrame]
BucketKey = Callable[[DataFrame, Fraction], DataFrame]


def lookup_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the texts of the documents listed, once each, as `first_id` in the materialised `ids`."""
    return semi_join_ids(
        docs, ids.select(col("first_id").alias("doc_id")), "doc_id"
    ).select("text")


def _find_set_components(links: DataFrame) -> DataFrame:
    return connected_components(links, "left", "right").withColumnRenamed(
        "node", "set_id"
    )


def _with_comparison_shards(entrants: DataFrame) -> DataFrame:
    """Add per-side member and shard counts for each comparison group, dropping one-sided groups.

    Within a group (`contest`), every `is_left` member is compared with every `is_right` member.
    """
    weight = 1 + floor(col("size") / _SHINGLES_PER_MEMBER)
    aggregations = []
    for side in ("left", "right"):
        num_shards = ceil(F.sum(when(col(f"is_{side}"), weight)) / MEMBERS_PER_LANE)
        aggregations += [
            count_if(f"is_{side}").alias(f"{side}s"),
            num_shards.alias(f"{side}_lanes"),
        ]
    entrants = stored(entrants, "entrants")
    group_stats = (
        entrants.groupBy("contest")
        .agg(*aggregations)
        .where(least("lefts", "rights") > 0)
    )
    return entrants.join(stored(group_stats, "contests"), "contest")


def count_comparisons(entrants: DataFrame) -> int:
    """Count the sketch pairs that these comparison groups generate."""
    return entrants.where("is_left").agg(F.sum("rights")).first()[0] or 0


def _build_centre_comparisons(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one comparison group per bucket centre, pairing it with the members of all its buckets."""
    centre = F.max(struct("centrality", "set_id", "size", "reach")).alias("centre")
    members = postings.join(
        stored(postings.groupBy("bucket").agg(centre), "centres"), "bucket"
    )
    max_overlap = least("reach", "centre.reach")
    size_sum = col("size") + col("centre.size")
    is_centre = col("set_id") == col("centre.set_id")
    candidates = members.where(
        is_centre | meets_jaccard_threshold(max_overlap, size_sum, threshold)
    ).select(
        col("centre.set_id").alias("contest"),
        is_centre.alias("is_left"),
        (~is_centre).alias("is_right"),
        "set_id",
        "size",
        col("size").alias("reach"),
        col("set_id").alias("component"),
    )
    return _with_comparison_shards(candidates.distinct())


def _build_cross_component_comparisons(
    postings: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build comparison groups covering every cross-component pair in a bucket that may still link.

    At least one set of such a pair is outside the bucket's largest component, and their slacks sum to
    0 or more. Slack measures how far a set's overlap bound (`reach`) exceeds the overlap needed to
    link with a set of the same size.
    """
    members = postings.join(components, "set_id", "left")
    members = stored(
        members.withColumn("component", coalesce("component", "set_id")), "members"
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    slack = col("reach") * (numerator + denominator) - col("size") * 2 * numerator
    bound_exprs = {
        "slack": slack,
        "best_reach": col("reach"),
        "smallness": -col("size"),
    }
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("count"),
        *[F.max(expr).alias(name) for name, expr in bound_exprs.items()],
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("classes"),
        max_by("component", "count").alias("largest"),
        *[F.max(name).alias(name) for name in bound_exprs],
    )
    candidates = members.join(
        stored(bucket_stats.where("classes > 1"), "mixed"), "bucket"
    ).where(
        (slack + col("slack") >= 0)
        & meets_jaccard_threshold(
            least("reach", "best_reach"), col("size") - col("smallness"), threshold
        )
    )

    def build_group(index: int, is_left: Column, is_right: Column) -> Column:
        group_id = xxhash64("bucket", lit(index)).alias("contest")
        return struct(group_id, is_left.alias("is_left"), is_right.alias("is_right"))

    is_outside_largest = col("component") != col("largest")
    has_slack = slack >= 0
    groups = array(
        build_group(0, is_outside_largest & has_slack, lit(True)),
        build_group(
            1, ~is_outside_largest & has_slack, is_outside_largest & ~has_slack
        ),
    )
    group_members = candidates.select(
        inline(groups), "set_id", "size", "reach", "component"
    )
    return _with_comparison_shards(group_members.where("is_left or is_right"))


def _find_candidate_pairs(tiles: pa.RecordBatch, threshold: Fraction) -> Iterator[list]:
    """Yield the pairs from each tile's `left` and `right` shards that pass the `reach` and sketch bounds."""
    shards = tiles["left"], tiles["right"]
    members = [shard.flatten() for shard in shards]
    sketches = [SketchBatch(side.field("sketch")) for side in members]
    field_names = ("set_id", "size", "reach", "component", "is_left")
    left, right = (
        {name: np.asarray(side.field(name)) for name in field_names} for side in members
    )
    for i, j in iter_pair_indices(
        *(np.asarray(shard.value_lengths()) for shard in shards)
    ):
        size_sums = left["size"][i] + right["size"][j]
        is_reversed_duplicate = right["is_left"][j] & (
            right["set_id"][j] < left["set_id"][i]
        )
        mask = (left["component"][i] != right["component"][j]) & ~is_reversed_duplicate
        mask &= meets_jaccard_threshold(
            np.minimum(left["reach"][i], right["reach"][j]), size_sums, threshold
        )
        i = i[mask]
        j = j[mask]
        size_sums = size_sums[mask]
        passes = meets_jaccard_threshold(
            compute_overlap_upper_bounds(*sketches, i, j), size_sums, threshold
        )
        ids = left["set_id"][i[passes]], right["set_id"][j[passes]]
        yield [np.minimum(*ids), np.maximum(*ids), size_sums[passes]]


def _plausible_pairs(
    entrants: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs that pass the sketch filter, as `left`, `right` and `sizes`."""
    member = struct("set_id", "size", "reach", "component", "is_left", "sketch")

    def build_shards(side: str, other: str) -> DataFrame:
        members = entrants.where(f"is_{side}").join(
            sets.select("set_id", "sketch"), "set_id"
        )
        shard_id = pmod("set_id", f"{side}_lanes").alias(f"{side}_lane")
        shards = members.groupBy("contest", shard_id, f"{other}_lanes").agg(
            collect_list(member).alias(side)
        )
        other_shard_id = explode(sequence(lit(0), col(f"{other}_lanes") - 1))
        return shards.withColumn(f"{other}_lane", other_shard_id).hint("merge")

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from _find_candidate_pairs(batch, threshold)

    tiles = build_shards("left", "right").join(
        build_shards("right", "left"), ["contest", "left_lane", "right_lane"]
    )
    pairs = map_batches(
        tiles.select("left", "right"),
        compare_sketches,
        "left long, right long, sizes long",
    )
    return stored(pairs.distinct(), "pairs")


@dataclass(frozen=True)
class Linker:
    """Finds similar pairs among materialised `sets` (`set_id`, `size`, `sketch`, `shingles`).

    `overlaps` takes (`left`, `right`) id pairs and a table of such sets, and adds the exact `overlap`.
    The `second_keys` are tried in order on oversized buckets, and each is used if it saves comparisons.
    """

    sets: DataFrame
    overlaps: Overlaps
    threshold: Fraction
    second_keys: Sequence[BucketKey] = ()

    def classes(self, postings: DataFrame) -> DataFrame:
        """Return the `set_id` and `component` of each set that links to another in a shared bucket.

        `postings` must be materialised. Each row has a `bucket` and a set's `set_id`, `size`,
        `centrality` (high for a typical member) and `reach`, the largest overlap the bucket must detect.
        """
        centre_pairs = _plausible_pairs(
            _build_centre_comparisons(postings, self.threshold),
            self.sets,
            self.threshold,
        )
        components = _find_set_components(self._verified(centre_pairs))
        remaining_pairs = self._open_pairs(postings, components)
        if remaining_pairs.isEmpty():
            return components
        links = self._verified(remaining_pairs).select("left", "right")
        return _find_set_components(
            links.union(components.select("set_id", "component"))
        )

    def links(self, postings: DataFrame) -> DataFrame:
        """Return each similar pair of sets that share a bucket, with its summed `sizes` and `overlap`."""
        empty_components = postings.select(
            "set_id", col("set_id").alias("component")
        ).limit(0)
        return self._verified(self._open_pairs(postings, empty_components))

    def _open_pairs(self, postings: DataFrame, components: DataFrame) -> DataFrame:
        is_oversized = least("lefts", "rights") > CROWD
        groups = _build_cross_component_comparisons(
            postings, components, self.threshold
        )
        small_groups = []
        # At a threshold of 0.5 or less, linked sets may differ in most shingles, so no key can help.
        for key in self.second_keys if 2 * self.threshold > 1 else ():
            oversized_groups = groups.where(is_oversized)
            if not (num_comparisons := count_comparisons(oversized_groups)):
                break
            regrouped = self._regrouped(oversized_groups, key, components)
            if count_comparisons(regrouped) < num_comparisons:
                small_groups.append(groups.where(~is_oversized))
                groups = regrouped
        return _plausible_pairs(
            union_by_name([*small_groups, groups]), self.sets, self.threshold
        )

    def _regrouped(
        self, oversized_groups: DataFrame, key: BucketKey, components: DataFrame
    ) -> DataFrame:
        def build_groups() -> DataFrame:
            ids = broadcast_if_small(
                stored(oversized_groups.select("set_id").distinct(), "crowd")
            )
            postings = key(self.sets.join(ids, "set_id", "left_semi"), self.threshold)
            return _build_cross_component_comparisons(
                postings, components, self.threshold
            )

        return materialize_with_cleanup(
            oversized_groups.sparkSession, "regrouped", build_groups
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter materialised `pairs` by exact Jaccard similarity, salting hot set ids to avoid skew."""
        endpoints = pairs.select(explode(array("left", "right")).alias("set_id"))
        copy_counts = endpoints.groupBy("set_id").agg(
            ceil(count("*") / PAIRS_PER_COPY).alias("copies")
        )
        hot_keys = broadcast_if_small(
            stored(copy_counts.where("copies > 1"), "hot-sets")
        )
        num_copies = coalesce("copies", lit(1))
        sets = self.sets.join(hot_keys, "set_id", "left")
        sets = sets.withColumn("copy", explode(sequence(lit(0), num_copies - 1)))
        sets = sets.withColumn("set_id", xxhash64("set_id", "copy"))
        pairs = pairs.withColumnsRenamed({"left": "left_set", "right": "right_set"})
        for side, other in (("left", "right"), ("right", "left")):
            salted_id = xxhash64(f"{side}_set", pmod(f"{other}_set", num_copies))
            pairs = pairs.join(
                hot_keys.toDF(f"{side}_set", "copies"), f"{side}_set", "left"
            )
            pairs = pairs.withColumn(side, salted_id).drop("copies")
        links = self.overlaps(pairs, sets)
        links = links.where(
            meets_jaccard_threshold(col("overlap"), col("sizes"), self.threshold)
        )
        return links.selectExpr(
            "left_set as left", "right_set as right", "sizes", "overlap"
        )


def assign_component_ids(
    profiles: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Replace each document's `set_id` with `component_id`, the minimum `doc_id` in its component.

    `sets` has the `first_id` of each distinct non-empty set. Other documents become singletons.
    """
    min_ids = (
        components.join(sets, "set_id")
        .groupBy("component")
        .agg(F.min("first_id").alias("least"))
    )
    joined_sets = sets.join(
        components.join(stored(min_ids, "firsts"), "component"), "set_id", "left"
    )
    component_ids = joined_sets.select(
        "set_id", coalesce("least", "first_id").alias("component_id")
    )
    return (
        profiles.join(stored(component_ids, "named"), "set_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .drop("set_id")
    )
