"""Predict which departures will reach a high load factor, using a snapshot taken days in advance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    max_by,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from peerprice.config import FlagRules
from peerprice.functions.dates import days_ahead
from peerprice.keys import DEPARTURE_KEYS
from peerprice.models.holdout import Evaluation, fit_linear, one_hot
from peerprice.operators.normalize import has_plausible_load
from peerprice.operators.offers import recency_order
from peerprice.operators.relational import all_not_null, where_parsed
from peerprice.operators.sequences import add_running_totals
from peerprice.workspace import materialize


def _build_features() -> Column:
    load = col("early_load")
    log_lead_time = log1p("days_ahead")
    return array(
        load,
        sqrt(load),
        log_lead_time,
        load * log_lead_time,
        *one_hot(weekday("departure_date"), range(1, 7)),
    )


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled departures in each class and the ROC AUC."""
    class_counts = (
        predictions.where(all_not_null("is_high_load"))
        .groupBy("probability")
        .agg(
            count_if("is_high_load").alias("full"),
            count_if(~col("is_high_load")).alias("other"),
        )
    )
    class_counts = add_running_totals(
        class_counts, ["probability"], {"others_so_far": col("other")}
    )
    negatives_below = col("others_so_far") - col("other") / 2
    return class_counts.withColumn("wins", col("full") * negatives_below).agg(
        F.sum("full").alias("high_load_departures"),
        F.sum("other").alias("other_departures"),
        try_divide(F.sum("wins"), F.sum("full").cast("double") * F.sum("other")).alias(
            "area_under_curve"
        ),
    )


def _label_departures(
    listings: DataFrame, load_threshold: float, lead_days: int
) -> DataFrame:
    """Label each departure's latest early snapshot by whether its final same-day load exceeds `load_threshold`."""
    is_early = col("days_ahead") >= lead_days
    is_final = col("days_ahead") == 0
    snapshot = struct(
        "listing_id", col("load_factor").alias("early_load"), "days_ahead"
    )
    early_snapshot = max_by(snapshot, when(is_early, recency_order()))
    final_load = max_by("load_factor", when(is_final, recency_order()))
    return (
        listings.withColumn("days_ahead", days_ahead())
        .where(all_not_null(*DEPARTURE_KEYS) & (is_early | is_final))
        .transform(where_parsed, has_plausible_load())
        .groupBy(*DEPARTURE_KEYS)
        .agg(
            early_snapshot.alias("early"),
            (final_load > load_threshold).alias("is_high_load"),
        )
        .where(all_not_null("early"))
        .select("departure_date", "early.*", "is_high_load")
    )


def predict_high_load(
    listings: DataFrame,
    split_date: dt.date,
    rules: FlagRules = FlagRules(),
    lead_days: int = 3,
) -> Evaluation:
    """Train on departures before `split_date`, and predict the probability of a high final load for the rest.

    The model is a logistic regression on each departure's latest snapshot at least `lead_days` ahead.
    If either class is missing from the training data, every departure gets the smoothed base rate.
    """
    departures = _label_departures(listings, rules.high_load, lead_days)
    examples = materialize(
        departures.withColumn("inputs", _build_features()), "features"
    )
    is_holdout = col("departure_date") >= lit(split_date)
    training = examples.withColumnRenamed("is_high_load", "label").where(
        ~is_holdout & all_not_null("label")
    )

    positive_count, total_count = training.agg(count_if("label"), count("*")).first()
    probability = lit((positive_count + 1) / (total_count + 2))
    if 0 < positive_count < total_count:
        probability = 1 / (1 + exp(-fit_linear(training, "binomial")))
    predictions = examples.where(is_holdout).select(
        "listing_id", "early_load", "is_high_load", probability.alias("probability")
    )
    return Evaluation(predictions, area_under_curve)
