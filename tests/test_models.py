"""Tests that validate models against exact solutions, holdout data and synthetic patterns."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from peerprice.models.anomalies import price_anomaly_scores
from peerprice.models.fair_price import predict_fair_prices
from peerprice.models.high_load import area_under_curve, predict_high_load
from peerprice.models.seat_category import predict_seat_categories
from peerprice.models.segments import k_means, operator_segments
from peerprice.plans.reports import store_evaluation
from peerprice.queries import inputs, modelling
from peerprice.queries.modelling import HOLDOUT_START
from tests.support import (
    assert_same_rows,
    collect_by_id,
    run_reference_query,
    listing,
    make_normalized_df,
    collect_dicts,
)


def is_later(row):
    return row["departure_date"] is not None and row["departure_date"] >= HOLDOUT_START


def test_premiums_are_within_half_a_percent_of_exact_solution(spark, messy_dir):
    listings_pdf = pd.DataFrame(run_reference_query("normalize_listings", messy_dir))
    listings_pdf = listings_pdf[listings_pdf.price > 0].dropna(
        subset=["operator_name", "route_number", "departure_date"]
    )
    operator_dummies = pd.get_dummies(listings_pdf.operator_name, dtype=float)
    block_dummies = pd.get_dummies(
        listings_pdf.groupby(["route_number", "departure_date", "product"]).ngroup(),
        dtype=float,
    )
    design = np.hstack([operator_dummies, block_dummies])
    penalty = np.diag(
        [1.0] * operator_dummies.shape[1] + [0.0] * block_dummies.shape[1]
    )
    exact_coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(listings_pdf.price)
    )

    effects = collect_by_id(
        modelling.operator_price_effects(spark, messy_dir), "operator_name"
    )
    assert {
        name: row["row_count"] for name, row in effects.items()
    } == operator_dummies.sum().to_dict()
    premiums = {name: row["premium"] for name, row in effects.items()}
    assert premiums == pytest.approx(
        dict(zip(operator_dummies.columns, np.exp(exact_coefficients))), rel=0.005
    )


def test_fair_price_model_beats_median_baseline_without_target_leakage(
    spark, medium_dir, tmp_path
):
    listings_df = inputs.listings(spark, medium_dir)
    predictions = collect_by_id(
        store_evaluation(predict_fair_prices(listings_df, HOLDOUT_START), str(tmp_path))
    )
    offers = [
        row
        for row in run_reference_query("competitor_offers", medium_dir)
        if row["departure_date"] and (row["price"] or 0) > 0
    ]
    train_median = np.median([row["price"] for row in offers if not is_later(row)])
    holdout_rows = [predictions[row["listing_id"]] for row in offers if is_later(row)]
    model_error = np.mean(
        [abs(np.log(row["fair_price"] / row["price"])) for row in holdout_rows]
    )
    baseline_error = np.mean(
        [abs(np.log(train_median / row["price"])) for row in holdout_rows]
    )
    assert model_error <= 0.6 * baseline_error
    assert tuple(
        spark.read.parquet(str(tmp_path / "metrics")).first()
    ) == pytest.approx((len(holdout_rows), model_error, baseline_error))

    masked_df = listings_df.withColumn(
        "price", when(col("departure_date") < HOLDOUT_START, col("price"))
    ).repartition(3)
    masked_predictions = collect_by_id(
        predict_fair_prices(masked_df, HOLDOUT_START).predictions
    )
    assert {n: row["fair_price"] for n, row in masked_predictions.items()} == {
        n: row["fair_price"] for n, row in predictions.items()
    }


def test_fair_price_model_scores_all_holdout_rows_despite_missing_features(
    spark, messy_dir
):
    predictions = collect_by_id(modelling.fair_price_model(spark, messy_dir))
    focal_rows = [
        row
        for row in run_reference_query("normalize_listings", messy_dir)
        if row["is_focal"]
    ]
    assert set(predictions) == {
        row["listing_id"]
        for row in focal_rows + run_reference_query("competitor_offers", messy_dir)
        if is_later(row)
    }
    assert all(0 < row["fair_price"] < np.inf for row in predictions.values())


def test_fair_price_model_handles_expensive_routes_and_is_robust_to_outliers(spark):
    prices = {1: [100] * 300 + [1e9], 2: [20_000] * 200}
    train_rows = [
        listing(1000 * route + n, str(n), price, route_number=route)
        for route in prices
        for n, price in enumerate(prices[route])
    ]
    holdout_rows = [
        listing(n, "Focal", route_number=n, departure_date=HOLDOUT_START)
        for n in prices
    ]
    predictions = collect_by_id(
        predict_fair_prices(
            make_normalized_df(spark, train_rows + holdout_rows), HOLDOUT_START
        ).predictions
    )
    assert [predictions[n]["fair_price"] for n in prices] == pytest.approx(
        [100, 20_000], rel=0.2
    )


@pytest.mark.parametrize(
    ("earlier", "wanted"), [([], 500), ([listing(2, "Focal", 640)], 640)]
)
def test_fair_price_model_uses_positive_fallback_without_training_offers(
    spark, earlier, wanted
):
    rows = [listing(1, price=9999, departure_date=HOLDOUT_START), *earlier]
    assert (
        predict_fair_prices(make_normalized_df(spark, rows), HOLDOUT_START)
        .predictions.first()
        .fair_price
        == wanted
    )


def test_high_loads_are_predicted_from_early_snapshots(spark, medium_dir):
    keys = ("operator_name", "route_number", "departure_date", "departure_time")
    valid_rows = [
        row
        for row in run_reference_query("normalize_listings", medium_dir)
        if all(row[name] is not None for name in (*keys, "extracted_at", "load_factor"))
        and 0 <= row["load_factor"] <= 1
    ]
    early_snapshots, labels = {}, {}
    for row in sorted(
        filter(is_later, valid_rows),
        key=lambda row: (row["extracted_at"], row["listing_id"]),
    ):
        departure = tuple(row[name] for name in keys)
        lead_days = (row["departure_date"] - row["extracted_at"].date()).days
        if lead_days >= 3:
            early_snapshots[departure] = {
                "listing_id": row["listing_id"],
                "early_load": row["load_factor"],
            }
        elif lead_days == 0:
            labels[departure] = row["load_factor"] > 0.8
    result_df = modelling.high_load_model(spark, medium_dir)
    assert_same_rows(
        result_df.drop("probability"),
        [
            {**row, "is_high_load": labels.get(key)}
            for key, row in early_snapshots.items()
        ],
    )

    rows = collect_dicts(result_df)
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in rows if row["is_high_load"] is label])
        for label in (True, False)
    )
    auc = np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    assert auc >= 0.75
    assert area_under_curve(result_df).first().area_under_curve == pytest.approx(
        auc, abs=1e-12
    )


def test_high_load_model_has_no_leakage_from_later_snapshots(spark):
    def make_snapshot(listing_id, operator, day, lead_days, available_seats):
        extracted_at = dt.datetime.combine(
            day - dt.timedelta(days=lead_days), dt.time(23, 59)
        )
        fields = {
            "departure_date": day,
            "extracted_at": extracted_at,
            "available_seats": str(available_seats),
        }
        return listing(listing_id, str(operator), **fields)

    train_date = HOLDOUT_START - dt.timedelta(days=7)
    rows = [
        make_snapshot(seats, seats, train_date, 3, seats) for seats in range(10, 40)
    ]
    rows += [
        make_snapshot(100 + seats, seats, train_date, 0, seats - 10)
        for seats in range(10, 40)
    ]
    holdout_cases = [
        ("fills up", 3, 35),
        ("fills up", 3, 12),
        ("fills up", 0, 0),
        ("empties", 3, 12),
        ("empties", 2, 40),
        ("empties", 0, 8),
        ("unknown", 3, 38),
        ("unknown", 0, "Few left"),
        ("seen too late", 2, 1),
    ]
    rows += [
        make_snapshot(1000 + n, operator, HOLDOUT_START, *rest)
        for n, (operator, *rest) in enumerate(holdout_cases)
    ]
    predictions = collect_by_id(
        predict_high_load(make_normalized_df(spark, rows), HOLDOUT_START).predictions
    )
    labels = {
        listing_id: row["is_high_load"] for listing_id, row in predictions.items()
    }
    assert labels == {1001: True, 1003: False, 1006: None}
    assert (
        predictions[1001]["probability"]
        == predictions[1003]["probability"]
        > 0.5
        > predictions[1006]["probability"]
    )


def test_seat_category_model_is_accurate_on_holdout_rows(spark, medium_dir):
    predictions = collect_by_id(modelling.seat_category_model(spark, medium_dir))
    expected = [
        row
        for row in run_reference_query("normalize_listings", medium_dir)
        if is_later(row) or "Unknown" in row["product"]
    ]
    assert set(predictions) == {row["listing_id"] for row in expected}
    assert (
        np.mean(
            [
                row["predicted"] == row["category"]
                for row in predictions.values()
                if row["category"] != "Unknown"
            ]
        )
        >= 0.9
    )
    categories_by_bus_type = defaultdict(set)
    for row in expected:
        categories_by_bus_type[(row["bus_type"] or "").lower()].add(
            predictions[row["listing_id"]]["predicted"]
        )
    assert all(
        len(categories) == 1 and categories <= {"Seater", "Sleeper", "Mixed"}
        for categories in categories_by_bus_type.values()
    )


def test_seat_category_model_handles_unusual_text_and_missing_class(spark):
    seater = {"is_seater": "1", "is_sleeper": None}
    labelled_rows = [
        listing(0, bus_type="AC Sleeper"),
        listing(1, bus_type="AC Semi Sleeper", **seater),
    ]
    texts = [
        "ac SLEEPER",
        "SEMI-sleeper",
        None,
        "",
        "🚌",
        "filler " * 500 + "semi sleeper",
    ]
    unlabelled_rows = [
        listing(10 + n, bus_type=text, is_sleeper=None) for n, text in enumerate(texts)
    ]
    predictions = (
        predict_seat_categories(
            make_normalized_df(spark, labelled_rows + unlabelled_rows), HOLDOUT_START
        )
        .predictions.orderBy("listing_id")
        .collect()
    )
    assert [predictions[n].predicted for n in (0, 1, 5)] == [
        "Sleeper",
        "Seater",
        "Seater",
    ]
    assert len(predictions) == len(texts) and {
        row.predicted for row in predictions
    } == {"Seater", "Sleeper"}


def test_segments_are_compact_ordered_by_price_and_converged(spark, medium_dir):
    result_df = modelling.operator_segments(spark, medium_dir)
    price_levels = [
        row
        for row in run_reference_query("operator_price_levels", medium_dir)
        if row["offers"] >= 5 and row["rating"] is not None
    ]
    assert_same_rows(result_df.drop("segment"), price_levels)
    operators_pdf = pd.DataFrame(collect_dicts(result_df))
    scaled_features = operators_pdf[["price_index", "rating"]].apply(
        lambda values: (values - values.mean()) / values.std()
    )
    centroids = scaled_features.groupby(operators_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids.price_index.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == operators_pdf.segment).all()
    assert (
        squared_distances.min(axis=1).sum() <= (scaled_features**2).to_numpy().sum() / 2
    )


def test_segments_recover_synthetic_clusters_and_exclude_operators_with_insufficient_data(
    spark,
):
    operators = [
        (f"{segment}-{n}", 300 + 250 * segment + 5 * n, str(3 + 0.8 * segment), 5)
        for segment in range(3)
        for n in range(4)
    ]
    ineligible_operators = [
        ("few", 500, "4", 4),
        ("unrated", 500, "New", 5),
        ("free", 0, "4", 5),
        (None, 500, "4", 5),
    ]
    rows = [
        listing(100 * n + route, name, price, total_ratings=rating, route_number=route)
        for n, (name, price, rating, num_routes) in enumerate(
            operators + ineligible_operators
        )
        for route in range(num_routes)
    ]
    result_df = operator_segments(make_normalized_df(spark, rows)).select(
        "operator_name", "segment"
    )
    assert dict(result_df.collect()) == {name: int(name[0]) for name, *_ in operators}


def test_k_means_separates_three_distinct_points_even_when_close(spark):
    points_df = spark.createDataFrame(
        [(0.0, 0.0)] * 5 + [(1e-6, 0.0), (3.0, 1.0)], "x double, y double"
    )
    assert sorted(set(k_means(points_df, 3).select("x", "segment").collect())) == [
        (0.0, 0),
        (1e-6, 1),
        (3.0, 2),
    ]


def test_injected_anomalies_score_highest_and_report_main_signal(spark):
    rng, rows = random.Random(0), []
    for n in range(600):
        seats_sold = rng.randint(4, 36)
        fields = {
            "available_seats": str(40 - seats_sold),
            "total_ratings": str(rng.gauss(4.2, 0.2)),
        }
        rows.append(
            listing(
                n,
                price=500 + 10 * seats_sold + rng.gauss(0, 10),
                srp_rank=f"{rng.randint(1, 99)}/100",
                **fields,
            )
        )
    anomalies = [
        listing(1001, price=70_000),
        listing(1002, price=700, total_ratings="0"),
        listing(1003, price=850, available_seats="35"),
    ]
    null_row = {"listing_id": 2000}
    scores = collect_by_id(
        price_anomaly_scores(make_normalized_df(spark, [*rows, *anomalies, null_row]))
    )
    assert set(sorted(scores, key=lambda n: -scores[n]["anomaly_score"])[:3]) == {
        1001,
        1002,
        1003,
    }
    assert [scores[n]["main_signal"] for n in (1001, 1002, 2000)] == [
        "price",
        "rating",
        None,
    ]
    assert (
        scores[1003]["is_anomaly"]
        and sum(row["is_anomaly"] for row in scores.values()) <= 9
    )


def test_invalid_prices_are_anomalies_even_with_null_route_or_date(spark):
    rows = [listing(n, price=450 + n % 100) for n in range(300)]
    invalid_rows = [
        listing(1001, price=0),
        listing(1002, price=-5, total_seats="0"),
        listing(1003, price=5e7, route_number=None),
        listing(1004, price=5e9, departure_date=None),
    ]
    scores = collect_by_id(
        price_anomaly_scores(make_normalized_df(spark, rows + invalid_rows)).where(
            "is_anomaly"
        )
    )
    assert {n: row["main_signal"] for n, row in scores.items()} == dict.fromkeys(
        range(1001, 1005), "price"
    )
    assert [scores[n]["relative_price"] for n in (1001, 1004)] == pytest.approx(
        [0, 1e7], rel=0.01
    )
    assert scores[1003]["anomaly_score"] < scores[1004]["anomaly_score"]


@pytest.mark.parametrize(
    "query",
    [
        modelling.fair_price_model,
        modelling.high_load_model,
        modelling.seat_category_model,
        modelling.operator_segments,
        modelling.operator_price_effects,
        modelling.price_anomaly_scores,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
