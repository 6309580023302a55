import math
from datetime import datetime

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from latewatch.functions import dates, decisions, geo, numbers, text
from latewatch.session import create_local_dataframe


@pytest.fixture
def apply(spark):
    def evaluate(expression, schema, *inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            row[0]
            for row in create_local_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate


def test_distance_bands_include_upper_bound(apply):
    bands = apply(
        geo.distance_band("km"),
        "km double",
        0.0,
        50.0,
        50.1,
        1000.0,
        1000.1,
        -1.0,
        math.nan,
        None,
    )
    assert bands == ["0-50", "0-50", "50-150", "600-1000", "1000+", None, None, None]


def test_great_circle_distances(apply):
    pairs = [
        (0, 0, 0, 1),
        (0, 179.5, 0, -179.5),
        (60, 0, 60, 1),
        (0, 0, 0, 180),
        (12.5, 7, -12.5, -173),
    ]
    pairs += [(5, 6, 5, 6), (0, 0, None, 0)]
    distance = geo.great_circle_km("a", "b", "c", "d")
    *actual, same_point_km, null_input_km = apply(
        distance, "a double, b double, c double, d double", *pairs
    )
    assert actual == pytest.approx(
        [111.195080, 111.195080, 55.597011, 20015.114442, 20015.114442], rel=1e-7
    )
    assert (same_point_km, null_input_km) == (0, None)


def test_parse_zip_keeps_all_ascii_digits(apply):
    raw_zips = [" 01037 ", "01037-010", "0" * 30 + "7", "9" * 19, "١٢", "abc", "", None]
    assert apply(text.parse_zip("t"), "t string", *raw_zips) == [
        1037,
        1037010,
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_normalize_city_only_lowercases_and_trims(apply):
    raw_cities = ["\tSão  Tal\xa0", "\u3000ÁGUA\u2009", "Sa\u0303o", " ", None]
    assert apply(text.normalize_city("t"), "t string", *raw_cities) == [
        "são  tal",
        "água",
        "sa\u0303o",
        "",
        None,
    ]


def test_format_fixed_point_rounds_half_to_even(apply):
    formatted = apply(
        numbers.format_fixed_point(F.col("x"), 2),
        "x double",
        0.125,
        0.375,
        -0.001,
        12345.0,
        None,
    )
    assert formatted == ["0.12", "0.38", "-0.00", "12345.00", None]


def test_non_finite_values_become_null(apply):
    assert apply(
        numbers.finite_or_null("x"), "x double", -1e308, math.nan, math.inf, -math.inf
    ) == [-1e308, None, None, None]


def test_durations_ignore_daylight_saving(apply):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    intervals = [
        (datetime(2024, 3, 9, 2, 30), dst_gap_time),
        (dst_gap_time, datetime(2024, 3, 9, 20, 30)),
    ]
    assert apply(
        dates.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", *intervals
    ) == [1.0, -0.25]


def test_easter_sunday_matches_dateutil(apply):
    years = range(1600, 2600)
    assert apply(dates.easter_sunday(F.col("y")), "y int", *years) == [
        easter(year) for year in years
    ]


def test_decision_threshold_is_inclusive(apply):
    decision = F.concat_ws("/", *decisions.decision_columns(0.66).values())
    actual = apply(
        decision, "probability double", 0.25, 0.5, 0.66, 0.75, math.nan, 1.01, None
    )
    assert actual == [
        "0/On time/High",
        "0/On time/Medium",
        "1/Delayed/Medium",
        "1/Delayed/High",
        "",
        "",
        "",
    ]
