"""Shared helpers for supervised models, which train on earlier departures and are evaluated on later ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Round fitted weights to this many decimals to suppress floating-point noise from summation order.
WEIGHT_DECIMALS = 6


class Evaluation(NamedTuple):
    """Predictions for held-out rows, and a function that aggregates them into one row of metrics."""

    predictions: DataFrame
    measure: Callable[[DataFrame], DataFrame]


def one_hot(value: Column, levels: Iterable) -> list[Column]:
    """One-hot encode `value` as an indicator column for each level."""
    return [value.eqNullSafe(level).cast("double") for level in levels]


def linear_score(
    features_col: str, weights: Sequence[float], intercept: float
) -> Column:
    """Build an expression that applies a fitted linear model to an array column of features."""
    score = lit(round(float(intercept), WEIGHT_DECIMALS))
    for index, weight in enumerate(weights):
        score = score + col(features_col)[index] * round(float(weight), WEIGHT_DECIMALS)
    return score


def fit_linear(
    training: DataFrame, family: str, weight: Column | float = 1.0
) -> Column:
    """Fit a generalised linear model of `label` on the array `inputs`, and return its linear predictor.

    A small ridge penalty keeps the fit well defined when features are constant or collinear.
    """
    features = array_to_vector(col("inputs")).alias("features")
    dataset = training.select(
        col("label").cast("double"), features, lit(weight).alias("weight")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=1e-3, weightCol="weight"
    ).fit(dataset)
    return linear_score("inputs", model.coefficients, model.intercept)
