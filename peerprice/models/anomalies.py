"""Unsupervised multivariate anomaly detection on listing price, load, rank and rating."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    covar_pop,
    element_at,
    greatest,
    lit,
    log,
    percentile_approx,
    signum,
    sqrt,
    try_divide,
    when,
)

from peerprice.functions.numeric import finite_or_null
from peerprice.keys import BLOCK_KEYS
from peerprice.models.holdout import linear_score
from peerprice.operators.relational import all_of, block_join, all_not_null
from peerprice.workspace import materialize

SIGNALS = ("price", "load", "rank", "rating")

# The 99.9th percentile of the squared Mahalanobis distance for four normally distributed signals.
ANOMALY_CUTOFF = 18.467

# Added to every variance, so that a constant signal does not make the covariance matrix singular.
_VARIANCE_FLOOR = 1e-4

# Sentinel magnitude for invalid values, such as a zero price. It exceeds the log of any finite ratio.
_SIGNAL_LIMIT = 2000.0

# Grouping keys for the reference median price, in fallback order. A listing uses the first that matches.
_PRICE_GROUPS = (BLOCK_KEYS, ("route_number", "product"), ("product",))


def _with_typical_price(listings: DataFrame) -> DataFrame:
    df = listings
    median_cols = [f"typical_{level}" for level in range(len(_PRICE_GROUPS))]
    for keys, name in zip(_PRICE_GROUPS, median_cols):
        groups = listings.where(all_not_null(*keys) & (col("price") > 0)).groupBy(*keys)
        medians = groups.agg(percentile_approx("price", 0.5, 1000).alias(name))
        df = block_join(df, materialize(medians, "medians"), keys, "left")
    return df.withColumn("typical", coalesce(*median_cols))


def _symlog_scale(value: Column) -> Column:
    """Apply a monotonic symmetric log scale that is nearly linear up to 10 and logarithmic beyond."""
    scaled = 10 * signum(value) * asinh(F.abs(value) / 10)
    return coalesce(finite_or_null(scaled), signum(value) * 10 * _SIGNAL_LIMIT)


def _compute_signals(listings: DataFrame) -> DataFrame:
    """Compute each listing's log ratio to the typical price, and its scaled load, relative rank and rating."""
    features = listings.select(
        "listing_id",
        "is_focal",
        *BLOCK_KEYS,
        "price",
        _symlog_scale(col("load_factor")).alias("load"),
        _symlog_scale(try_divide("rank_num", "total_listings")).alias("rank"),
        _symlog_scale(col("rating")).alias("rating"),
    )
    price = col("price")
    return _with_typical_price(materialize(features, "measures")).select(
        "listing_id",
        "is_focal",
        (price / col("typical")).alias("relative_price"),
        when(price <= 0, -_SIGNAL_LIMIT)
        .otherwise(log(price) - log("typical"))
        .alias("price"),
        *SIGNALS[1:],
    )


def _fit_mean_and_precision(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and inverse covariance of the signals from rows with no null signal."""
    means = array(*[avg(name) for name in SIGNALS])
    covariances = array(
        *[covar_pop(first, second) for first in SIGNALS for second in SIGNALS]
    )
    moments = df.where(all_not_null(*SIGNALS)).agg(means, covariances).first()
    mean_vector, flat_covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    size = len(SIGNALS)
    return (
        mean_vector.round(9),
        np.linalg.inv(
            flat_covariance.reshape(size, size) + _VARIANCE_FLOOR * np.eye(size)
        ),
    )


def _with_mahalanobis_distance(
    df: DataFrame, mean_vector: Sequence[float], precision: np.ndarray
) -> DataFrame:
    """Add the squared Mahalanobis `distance` and each signal's contribution. Null signals are mean-imputed."""
    deviations = [
        coalesce(col(name) - float(mean), lit(0.0))
        for name, mean in zip(SIGNALS, mean_vector)
    ]
    contributions = [
        col("offsets")[index] * linear_score("offsets", weights, 0)
        for index, weights in enumerate(precision)
    ]
    total: Column = sum(col("parts")[index] for index in range(len(SIGNALS)))
    with_contributions = df.withColumn("offsets", array(*deviations)).withColumn(
        "parts", array(*contributions)
    )
    return with_contributions.withColumn("distance", greatest(total, lit(0.0)))


def price_anomaly_scores(listings: DataFrame) -> DataFrame:
    """Score each listing by the Mahalanobis distance of its four signals, in standard deviations.

    The distribution is refitted without the anomalies from the first pass, so that extreme outliers
    do not mask each other. `main_signal` is the largest contributor to an anomaly's score.
    A non-positive price is always an anomaly, with price as its main signal.
    """
    signals = materialize(_compute_signals(listings), "signals")
    valid_signals = signals.where(
        all_of(F.abs(name) < _SIGNAL_LIMIT for name in SIGNALS)
    )
    is_anomaly = col("distance") > ANOMALY_CUTOFF
    inliers = _with_mahalanobis_distance(
        valid_signals, *_fit_mean_and_precision(valid_signals)
    ).where(~is_anomaly)
    main_signal_index = array_position("parts", array_max("parts")).cast("int")
    main_signal_index = when(col("price") == -_SIGNAL_LIMIT, 1).otherwise(
        main_signal_index
    )
    return _with_mahalanobis_distance(
        signals, *_fit_mean_and_precision(inliers)
    ).select(
        "listing_id",
        "is_focal",
        "relative_price",
        F.round(sqrt("distance"), 4).alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, element_at(lit(list(SIGNALS)), main_signal_index)).alias(
            "main_signal"
        ),
    )
