"""Predict the seat category from the bus type text for listings with missing seat indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
)

from peerprice.functions.numeric import fraction_where
from peerprice.functions.products import SEAT_CATEGORIES, UNKNOWN, category_of
from peerprice.models.holdout import Evaluation
from peerprice.operators.relational import block_join, where_parsed
from peerprice.workspace import materialize

_HASH_BUCKETS = 2**15


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the unigrams and bigrams of `bus_type`. Bigrams distinguish 'semi sleeper' from 'sleeper'."""
    casefolded = lower(upper(coalesce("bus_type", lit(""))))
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    tokenized = df.withColumn(
        "words", regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}]+|[0-9]+"), 0)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        tokenized.withColumn("terms", concat("words", array_compact(bigrams)))
    )


def _compute_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.where(col("category") != UNKNOWN).agg(
        count("*").alias("held_out_rows"),
        fraction_where(col("predicted") == col("category")).alias("accuracy"),
    )


def predict_seat_categories(listings: DataFrame, split_date: dt.date) -> Evaluation:
    """Predict the seat category of listings that lack one or depart on or after `split_date`.

    Trains a naive Bayes model on known categories before `split_date`. Texts are deduplicated for
    both training and scoring, with row counts used as training weights.
    """
    is_known = col("category") != UNKNOWN
    date = col("departure_date")
    needs_prediction = ~is_known | (date >= lit(split_date))
    categorized = listings.withColumn("category", category_of(col("product")))
    texts = categorized.groupBy("bus_type", "category").agg(
        count_if(is_known & (date < lit(split_date))).alias("weight"),
        bool_or(needs_prediction).alias("is_wanted"),
    )
    texts = materialize(texts, "texts")
    training = texts.where(col("weight") > 0)
    classes = sorted(
        row.category for row in training.select("category").distinct().collect()
    )

    texts_to_score = texts.where(col("is_wanted")).select("bus_type").distinct()
    if len(classes) < 2:
        text_predictions = texts_to_score.withColumn(
            "predicted", lit((classes or SEAT_CATEGORIES)[0])
        )
    else:
        labelled = training.withColumn(
            "label", array_position(lit(classes), col("category")) - 1.0
        )
        scored = (
            NaiveBayes(weightCol="weight", smoothing=0.01)
            .fit(_with_features(labelled))
            .transform(_with_features(texts_to_score))
        )
        text_predictions = scored.select(
            "bus_type", lit(classes)[col("prediction").cast("int")].alias("predicted")
        )
    predictions = block_join(
        where_parsed(categorized, needs_prediction), text_predictions, ["bus_type"]
    )
    return Evaluation(
        predictions.select("listing_id", "category", "predicted"), _compute_accuracy
    )
