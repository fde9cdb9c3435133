"""Edge-case tests for the column functions. The invalid values are synthetic."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from peerprice.functions import dates, numeric, parsing, products
from tests.support import configured

INF = math.inf
SEP_5 = dt.date(2025, 9, 5)


def evaluate_column_function(spark, function, inputs, data_types):
    """Return the column function's result for each input. Use tuples for multi-column inputs."""
    column_names = [f"c{index}" for index in range(len(data_types))]
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(
        rows,
        ", ".join(
            f"{name} {data_type}" for name, data_type in zip(column_names, data_types)
        ),
    )
    return [row[0] for row in df.select(function(*map(col, column_names))).collect()]


def make_null_cases(*inputs):
    return dict.fromkeys((*inputs, None))


CASES = {
    "rank": (
        parsing.parse_rank,
        ["string"],
        {
            "12/105": 12,
            "#3/9": 3,
            "5/": 5,
            "7 8/9": 8,
            **make_null_cases("x", "", "12", "99999999999/3"),
        },
    ),
    "rank and total": (
        lambda text: array(*parsing.parse_rank_total(text)),
        ["string"],
        {"12/105": [12, 105], "5/": [None, None], "5/ 6/7/8": [6, 7]},
    ),
    "minute": (
        parsing.minute_of_day,
        ["string"],
        {
            **dict.fromkeys(
                ["09:55", "9:55", "09:55:30", " 9 : 55 ", "9:55:00 PM"], 595
            ),
            "25:70": 1570,
            "-1:30": -30,
            **make_null_cases("9", "9:55 PM", "9.0:55", ":", "99999999:00"),
        },
    ),
    "strict minute": (
        lambda text: parsing.minute_of_day(text, strict=True),
        ["string"],
        {"09:55": 595, "09:55:00": None},
    ),
    "minute of a timestamp": (
        parsing.minute_of_day,
        ["timestamp_ntz"],
        {dt.datetime(2025, 9, 5, 9, 55, 30): 595},
    ),
    "time key": (
        parsing.time_key,
        ["string"],
        {"09:55:30": "09:55", "9:55:00": "9:55:", " 09:55": " 09:5", None: None},
    ),
    "time key of a timestamp": (
        parsing.time_key,
        ["timestamp_ntz"],
        {dt.datetime(2025, 9, 5, 9, 5, 30): "09:05"},
    ),
    "indicator text": (
        parsing.indicator,
        ["string"],
        {
            "1": True,
            "1.0": True,
            " 1e0 ": True,
            **dict.fromkeys(["0", "2", "true", "1d", "nan", None], False),
        },
    ),
    "indicator number": (
        parsing.indicator,
        ["double"],
        {1.0: True, 2.0: False, math.nan: False, None: False},
    ),
    "indicator boolean": (
        parsing.indicator,
        ["boolean"],
        {True: True, False: False, None: False},
    ),
    "number": (
        parsing.coerce_numeric,
        ["string"],
        {
            "50.0": 50,
            " -5. ": -5,
            "+.5e1": 5,
            **make_null_cases(
                "1,200", "n/a", "nan", "Infinity", "1d", "0x1p3", "1e999", "", ".", "५"
            ),
        },
    ),
    "whole number": (
        parsing.whole_number,
        ["string"],
        {
            "7": 7,
            "7.0": 7,
            "7e1": 70,
            "9007199254740993": 9007199254740993,
            **make_null_cases("7.5", "R-7", "1e19", "1e999"),
        },
    ),
    "folded name": (
        parsing.fold_name,
        ["string"],
        {" ÉLAN\u00a0 \tTours\u2003": "élan tours"},
    ),
    "product": (
        lambda is_ac, is_seater, is_sleeper: products.product_key(
            is_ac, products.seat_category(is_seater, is_sleeper)
        ),
        ["boolean"] * 3,
        {
            (True, True, True): "AC_Mixed",
            (True, False, True): "AC_Sleeper",
            (False, True, False): "NonAC_Seater",
            (False, False, False): "NonAC_Unknown",
        },
    ),
    "load": (
        numeric.load_factor,
        ["double"] * 2,
        {
            (40.0, 8.0): 0.8,
            (40.0, 50.0): -0.25,
            (0.0, 5.0): -INF,
            (0.0, -5.0): INF,
            (0.0, 0.0): None,
            (None, 1.0): None,
        },
    ),
    "delivered date": (
        dates.delivered_date,
        ["string"],
        {
            **dict.fromkeys(
                ["2025-09-05", "2025-09-05 00:00:00", "05 Sep 2025", "45905"], SEP_5
            ),
            **make_null_cases(
                "2025-09-31", "2025-9-5", "to be announced", "4590", "2025-09-05x", ""
            ),
        },
    ),
    "serial": (
        lambda serial: dates.format_display_date(dates.serial_to_date(serial)),
        ["double"],
        {
            46106.0: "25 Mar 2026",
            45905.99: "05 Sep 2025",
            **make_null_cases(1e300, -1e9, math.nan),
        },
    ),
    "day fraction": (
        dates.fraction_to_time,
        ["double"],
        {
            0.0: "00:00:00",
            0.975694444444444: "23:25:00",
            0.90659722: "21:45:30",
            45905.5: "12:00:00",
            None: None,
        },
    ),
    "epoch seconds": (
        dates.epoch_seconds,
        ["timestamp_ntz"],
        {dt.datetime(1970, 1, 2, 0, 0, 0, 250_000): 86400.25},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case, ansi):
    function, data_types, expected = CASES[case]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                zip(
                    expected,
                    evaluate_column_function(spark, function, expected, data_types),
                )
            )
            == expected
        )


def test_rounding_matches_numpy_on_every_half_cent(spark):
    rounded_df = spark.range(-20_000, 20_000).select(
        numeric.round_scaled(col("id") * 0.005, 2)
    )
    assert np.array_equal(
        rounded_df.toArrow()[0].to_numpy(),
        np.round(np.arange(-20_000, 20_000) * 0.005, 2),
    )


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(
            evaluate_column_function(
                spark, lambda value: numeric.round_scaled(value, 1), [-0.04], ["double"]
            )
        )
        == "[0.0]"
    )


def test_mean_is_exact_and_does_not_overflow(spark):
    rows = [
        ("cents", 0.1, 1),
        ("cents", 0.2, 1),
        ("cents", None, 9),
        ("huge", 1e300, 1),
        ("huge", 0.0, 3),
    ]
    grouped = spark.createDataFrame(
        rows, "name string, value double, weight long"
    ).groupBy("name")
    assert dict(
        grouped.agg(numeric.exact_mean(col("value"), col("weight"))).collect()
    ) == {"cents": 0.15, "huge": 2.5e299}
