"""Cluster operators into budget, mid-range and premium segments by k-means on relative price and rating."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from peerprice.analytics.market import compute_relative_prices
from peerprice.config import MatchRules
from peerprice.operators.offers import focal_and_offers
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import all_not_null
from peerprice.workspace import materialize

_FEATURE_COLUMNS = {"x": "price_index", "y": "rating"}

# All k-means restarts share each pass over the points. The run with the lowest inertia is kept.
_NUM_RESTARTS = 16

Centres = list[tuple[float, float]]

# Squared distances up to this value count as zero, since centres are rounded.
_EPSILON = 1e-22


def operator_profiles(
    listings: DataFrame, rules: MatchRules = MatchRules(), min_offers: int = 5
) -> DataFrame:
    """Return the median relative price and rating of each rated competitor with at least `min_offers` offers."""
    _, offers = focal_and_offers(listings, rules)
    priced = compute_relative_prices(materialize(offers, "offers")).withColumnRenamed(
        "relative_price", "price_index"
    )
    unpivoted = priced.unpivot(
        "operator_name", list(_FEATURE_COLUMNS.values()), "measure", "value"
    )
    medians = exact_quantiles(
        unpivoted, ["operator_name", "measure"], "value", {"median": 0.5}
    )
    pivoted = (
        medians.groupBy("operator_name")
        .pivot("measure", list(_FEATURE_COLUMNS.values()))
        .agg(F.max("median"))
    )
    counts = priced.groupBy("operator_name").agg(count("*").alias("offers"))
    return counts.where(col("offers") >= min_offers).join(
        pivoted.where(all_not_null("rating")), "operator_name"
    )


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _nearest_centre(centres: Column) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its index as `segment`."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        distance = (col("x") - centre[0]) ** 2 + (col("y") - centre[1]) ** 2
        return struct(distance.alias("distance"), index.alias("segment"))

    return array_min(transform(centres, distance_with_index))


def _assign_clusters(points: DataFrame, runs: list[Centres]) -> DataFrame:
    """Return one row per point and `run`, with the `distance` and `segment` of its nearest centre."""
    exploded_runs = posexplode(
        _json_literal(runs, "array<array<array<double>>>")
    ).alias("run", "centres")
    assigned = points.select("x", "y", exploded_runs).withColumn(
        "nearest", _nearest_centre(col("centres"))
    )
    return assigned.select("run", "x", "y", "nearest.*")


def _init_kmeans_plus_plus(points: DataFrame, k: int) -> list[Centres]:
    """Initialise centres with k-means++, sampling from all points by hash, weighted by squared distance."""
    runs: list[Centres] = [[] for _ in range(_NUM_RESTARTS)]
    for centre_index in range(k):
        point_hash = xxhash64(
            F.round("x", 9), F.round("y", 9), "run", lit(centre_index)
        )
        exp_sample = -log((shiftrightunsigned(point_hash, 12) + 0.5) / 2.0**52)
        weight = coalesce("distance", lit(1.0))
        candidates = _assign_clusters(points, runs).where(weight > 0).groupBy("run")
        for run, centre in candidates.agg(
            max_by(struct("x", "y"), weight / exp_sample)
        ).collect():
            runs[run].append(tuple(centre))
    return runs


def _lloyd_step(
    points: DataFrame, runs: list[Centres], k: int
) -> list[tuple[float, Centres]]:
    """Run one Lloyd iteration and return each run's inertia (sum of squared distances) and new centres.

    If a run has fewer than `k` centres, the point furthest from its assigned centre is added as one.
    """
    segments = (
        _assign_clusters(points, runs)
        .groupBy("run", "segment")
        .agg(
            F.round(avg("x"), 12).alias("x"),
            F.round(avg("y"), 12).alias("y"),
            F.sum("distance").alias("spread"),
            F.max(struct("distance", "x", "y")).alias("furthest"),
        )
    )
    segments_by_run, results = defaultdict(list), []
    for segment in segments.collect():
        segments_by_run[segment.run].append(segment)
    for _, run_segments in sorted(segments_by_run.items()):
        new_centres = [(segment.x, segment.y) for segment in run_segments]
        furthest = max(segment.furthest for segment in run_segments)
        if len(new_centres) < k and furthest.distance > _EPSILON:
            new_centres.append((furthest.x, furthest.y))
        results.append(
            (
                round(sum(segment.spread for segment in run_segments), 6),
                sorted(new_centres),
            )
        )
    return results


def k_means(points: DataFrame, k: int, max_iter: int = 1000) -> DataFrame:
    """Add the `segment` of each point (`x`, `y`), numbered by ascending mean `x`.

    Initialisation and Lloyd iterations aggregate over all points, so only centres are collected to
    the driver. Each run iterates until its centres converge. The result is independent of partitioning.
    """
    runs = _init_kmeans_plus_plus(points, k)
    converged = []
    for _ in range(max_iter):
        results = list(zip(runs, _lloyd_step(points, runs, k)))
        converged += [
            (inertia, updated)
            for centres, (inertia, updated) in results
            if updated == centres
        ]
        runs = [updated for centres, (_, updated) in results if updated != centres]
        if not runs:
            best_centres = _json_literal(min(converged)[1], "array<array<double>>")
            return points.withColumn(
                "segment", _nearest_centre(best_centres)["segment"]
            )
    raise RuntimeError(f"the segments did not settle in {max_iter} steps")


def operator_segments(
    listings: DataFrame, rules: MatchRules = MatchRules(), k: int = 3
) -> DataFrame:
    """Return `operator_profiles` with a `segment` (0 is cheapest), weighting both features equally."""
    operators = materialize(operator_profiles(listings, rules), "operators")
    feature_stats = operators.agg(
        *[
            struct(avg(name), stddev_pop(name)).alias(axis)
            for axis, name in _FEATURE_COLUMNS.items()
        ]
    ).first()
    if feature_stats.x[0] is None:
        return operators.withColumn("segment", lit(0))
    standardised = {
        axis: (col(name) - feature_stats[axis][0]) / (feature_stats[axis][1] or 1.0)
        for axis, name in _FEATURE_COLUMNS.items()
    }
    return k_means(operators.withColumns(standardised), k).drop(*_FEATURE_COLUMNS)
