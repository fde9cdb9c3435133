"""A market price model trained on competitor offers, for pricing listings that have no comparables."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    greatest,
    lit,
    log,
    sin,
    weekday,
    when,
)

from peerprice.config import MatchRules
from peerprice.functions.dates import MINUTES_PER_DAY, days_ahead
from peerprice.functions.numeric import clamp
from peerprice.functions.products import SEAT_CATEGORIES, category_of
from peerprice.models.holdout import WEIGHT_DECIMALS, Evaluation, fit_linear, one_hot
from peerprice.operators.normalize import has_plausible_load
from peerprice.operators.offers import focal_and_offers
from peerprice.operators.quantiles import exact_quantiles
from peerprice.operators.relational import block_join, all_not_null, union_by_name
from peerprice.workspace import materialize

# Grouping keys for the group effects. Each effect is fitted to the residuals of the previous ones.
LEVELS = (
    ("route_number",),
    ("operator_name",),
    ("route_number", "operator_name", "product"),
)

# Shrink each group effect towards zero as if the group had this many extra rows with zero residual.
_SHRINKAGE = 2

# Log price residuals beyond this incur linear rather than squared loss, limiting the influence of typos.
_HUBER_DELTA = 1.0
_IRLS_ITERATIONS = 2

# A log price beyond this magnitude would overflow a double or underflow to zero when exponentiated.
_MAX_LOG_PRICE = 700.0


def _huber_weight() -> Column:
    """Return the iteratively reweighted least squares (IRLS) weight for Huber loss at the current `score`."""
    return _HUBER_DELTA / greatest(
        F.abs(col("label") - col("score")), lit(_HUBER_DELTA)
    )


def _build_features() -> Column:
    angle = col("dep_min") * (2 * math.pi / MINUTES_PER_DAY)
    load = when(has_plausible_load(), col("load_factor"))
    rating = when(col("rating").between(1, 5), col("rating"))
    log_duration = log("duration")
    numeric_features = [
        load,
        load * load,
        rating,
        log_duration,
        asinh(days_ahead() / 14),
        sin(angle),
        cos(angle),
    ]
    return array(
        *[coalesce(feature, lit(0.0)) for feature in numeric_features],
        *[feature.isNull().cast("double") for feature in (load, rating, log_duration)],
        col("product").startswith("AC").cast("double"),
        *one_hot(category_of(col("product")), SEAT_CATEGORIES),
        *one_hot(weekday("departure_date"), range(1, 7)),
    )


def _build_examples(
    listings: DataFrame, split_date: dt.date, rules: MatchRules
) -> DataFrame:
    """Build features for all offers and the holdout focal rows. Only training offers get a `label`."""
    dated = listings.where(all_not_null("departure_date"))
    focal, offers = focal_and_offers(
        dated, rules, carry=("is_focal", "load_factor", "extracted_at")
    )
    is_holdout = col("departure_date") >= lit(split_date)
    return union_by_name([focal.where(is_holdout), offers]).select(
        "listing_id",
        "is_focal",
        "price",
        *LEVELS[-1],
        is_holdout.alias("is_later"),
        when(~is_holdout, log("price")).alias("label"),
        _build_features().alias("inputs"),
    )


def _add_group_effect(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's robust mean residual to `score`. Groups without labelled rows are unchanged."""
    weight = _huber_weight()
    effect = F.sum(weight * (col("label") - col("score"))) / (
        F.sum(weight) + _SHRINKAGE
    )
    group_effects = (
        df.where(all_not_null("label", *keys))
        .groupBy(*keys)
        .agg(F.round(effect, WEIGHT_DECIMALS).alias("level"))
        .transform(materialize, "levels")
    )
    adjusted_score = col("score") + coalesce("level", lit(0.0))
    return (
        block_join(df, group_effects, keys, "left")
        .withColumn("score", adjusted_score)
        .drop("level")
    )


def _compute_error_metrics(predictions: DataFrame, baseline: float | None) -> DataFrame:
    """Return one row with the errors of the model and of a constant `baseline` on priced competitor offers."""

    def mean_abs_log_error(prediction: Column) -> Column:
        return avg(F.abs(log(prediction / col("price"))))

    return predictions.where(~col("is_focal") & (col("price") > 0)).agg(
        count("*").alias("held_out_offers"),
        mean_abs_log_error(col("fair_price")).alias("mean_abs_log_error"),
        mean_abs_log_error(lit(baseline).cast("double")).alias("baseline_error"),
    )


def _median_price(df: DataFrame) -> float | None:
    return exact_quantiles(
        df.where(col("price") > 0), [], "price", {"median": 0.5}
    ).first()[0]


def predict_fair_prices(
    listings: DataFrame,
    split_date: dt.date,
    rules: MatchRules = MatchRules(),
    default_price: float = 500.0,
) -> Evaluation:
    """Train on offers departing before `split_date`, and predict prices for offers and focal rows from then on.

    Log price is regressed on product, timing, load and rating, plus the group effects in `LEVELS`,
    using Huber loss. Group effects are stored as tables, so the model grows with routes and operators.

    If there are no priced training offers, every row falls back to the median price of all earlier
    listings, or to `default_price` if none of those has a price.
    """
    examples = materialize(_build_examples(listings, split_date, rules), "features")
    has_label = all_not_null("label")
    median = _median_price(examples.where(has_label))
    if median is None:
        training_listings = listings.where(col("departure_date") < lit(split_date))
        fair_price = lit(_median_price(training_listings) or float(default_price))
    else:
        examples = examples.withColumn("score", lit(math.log(median)))
        for _ in range(_IRLS_ITERATIONS):
            score = fit_linear(examples.where(has_label), "gaussian", _huber_weight())
            examples = examples.withColumn("score", score)
        for keys in LEVELS:
            examples = _add_group_effect(examples, keys)
        fair_price = exp(clamp(col("score"), -_MAX_LOG_PRICE, _MAX_LOG_PRICE))
    holdout = examples.where(col("is_later"))
    predictions = holdout.select(
        "listing_id", "is_focal", "price", fair_price.alias("fair_price")
    )
    return Evaluation(predictions, partial(_compute_error_metrics, baseline=median))
