"""Queries that fit models. Supervised models store and log holdout metrics alongside their predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerprice.models import anomalies, effects, segments
from peerprice.models.fair_price import predict_fair_prices
from peerprice.models.high_load import predict_high_load
from peerprice.models.seat_category import predict_seat_categories
from peerprice.plans.reports import store_evaluation
from peerprice.queries.inputs import listings
from peerprice.workspace import create_temp_dir

# Departures on or after this date are excluded from training.
HOLDOUT_START = dt.date(2025, 9, 22)


def fair_price_model(
    spark: SparkSession, data_dir: str, split: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict the market price of each offer and focal listing departing on or after `split`."""
    return store_evaluation(
        predict_fair_prices(listings(spark, data_dir), split),
        create_temp_dir(spark, "model"),
    )


def high_load_model(
    spark: SparkSession, data_dir: str, split: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict, days in advance, the probability of a high final load for each departure on or after `split`."""
    return store_evaluation(
        predict_high_load(listings(spark, data_dir), split),
        create_temp_dir(spark, "model"),
    )


def seat_category_model(
    spark: SparkSession, data_dir: str, split: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict the seat category from the bus type, for unknown products and listings on or after `split`."""
    return store_evaluation(
        predict_seat_categories(listings(spark, data_dir), split),
        create_temp_dir(spark, "model"),
    )


def operator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster competitors into budget, middle and premium segments."""
    return segments.operator_segments(listings(spark, data_dir))


def operator_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's price premium, controlling for the markets it serves."""
    return effects.operator_price_effects(listings(spark, data_dir))


def load_price_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the slope of competitor price against load factor for each route."""
    return effects.load_price_slopes(listings(spark, data_dir))


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each listing from its price, load, rank and rating."""
    return anomalies.price_anomaly_scores(listings(spark, data_dir))
