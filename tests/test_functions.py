"""Edge-case tests for column functions. The malformed values are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerotally.functions import conversion, temporal
from aerotally.functions.geodesy import geo_point, geodesic_km
from aerotally.functions.money import MONEY_TYPE, unit_price
from aerotally.functions.text import fold_text, is_email, is_longer_than, normal_code


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each tuple of arguments."""

    def apply(function, arguments):
        tuples = [args if isinstance(args, tuple) else (args,) for args in arguments]
        table = pa.Table.from_pylist(
            [{f"c{i}": v for i, v in enumerate(row)} for row in tuples]
        )
        result_df = spark.createDataFrame(table).select(
            function(*map(F.col, table.column_names))
        )
        return dict(
            zip(arguments, result_df.toArrow().column(0).to_pylist(), strict=True)
        )

    return apply


def distance(lat1, lon1, lat2, lon2):
    return geodesic_km(geo_point(lat1, lon1), geo_point(lat2, lon2))


def with_timestamp_args(function):
    return lambda *cols: function(*(col.cast("timestamp_ntz") for col in cols))


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (conversion.to_tiny, {" 255": 255, "-0": 0}, ["256", "-1", "", "1.0"]),
        (conversion.to_smallint, {"-32768": -32768}, ["32768", "1\n", "\t1", "٣"]),
        (
            conversion.to_bigint,
            {"+" + "0" * 99 + "7": 7},
            ["9223372036854775808", "NULL", "1L"],
        ),
        (conversion.to_bit, {"1 ": True, "0": False}, ["01", "true", "+1"]),
        (
            conversion.to_money,
            {"-1.2345": Decimal("-1.2345")},
            ["1.23456", "1.", ".5", "1" * 16],
        ),
        (
            conversion.to_latitude,
            {"-90": -90.0, "1.0000001": 1.0000001},
            ["90.01", "NaN", "1e1"],
        ),
        (
            conversion.to_date,
            {
                "20240229": date(2024, 2, 29),
                "2004-6-8": date(2004, 6, 8),
                "00010101": date.min,
            },
            ["20230229", "00000101", "2024-06", "2024-06-01T", "240601"],
        ),
        (
            conversion.to_time,
            {
                "20240310 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-1-2": datetime(2024, 1, 2),
            },
            [
                "20240101 24:00:00",
                "20240101 10:00",
                "2024-01-01 10:00:00",
                "20240101 10:00:00Z",
            ],
        ),
    ],
)
def test_conversions_parse_valid_input_and_return_null_otherwise(
    evaluate, function, accepted, refused
):
    expected = {**accepted, **dict.fromkeys([*refused, None])}
    assert evaluate(function, expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        pytest.param(normal_code, {" n1\t ": " N1\t"}, id="only trailing blanks go"),
        pytest.param(fold_text, {"ZOÉ  ": "zoé"}, id="accents stay"),
        pytest.param(
            lambda text: is_longer_than(text, 4),
            {"éééé": False, "𠃆𠃆": False, "𠃆𠃆a": True, "abcde": True},
            id="length is in UTF-16 units",
        ),
        pytest.param(
            is_email,
            {
                "a@bc.de": True,
                "a b@@c.de": True,
                "a@b.de": False,
                "@bc.de": False,
                "a@bc.d": False,
            },
            id="e-mail",
        ),
        pytest.param(
            with_timestamp_args(temporal.minutes_crossed),
            {
                ("2024-01-01 10:00:59", "2024-01-01 10:01:00"): 1,
                ("2024-01-01 10:00:00", "2024-01-01 10:00:59"): 0,
                ("1969-12-31 23:59:30", "1969-12-31 23:58:45"): -1,
                ("2024-03-10 01:30:59", "2024-03-10 02:30:00"): 60,
                ("0001-01-01 00:00:00", "9999-12-31 23:59:00"): 5_258_964_959,
            },
            id="minute boundaries",
        ),
        pytest.param(
            with_timestamp_args(temporal.months_crossed),
            {("2024-01-31", "2024-02-01"): 1, ("2024-06-30", "2024-06-01"): 0},
            id="month boundaries",
        ),
        pytest.param(
            with_timestamp_args(temporal.year_before),
            {"2024-02-29 10:30:00": datetime(2023, 2, 28, 10, 30)},
            id="a year before a leap day",
        ),
        pytest.param(
            with_timestamp_args(temporal.completed_years),
            {("2004-02-29", "2023-02-28"): 18, ("2004-02-29", "2023-03-01"): 19},
            id="a leap-day birthday",
        ),
        pytest.param(
            lambda total, quantity: unit_price(
                total.cast(MONEY_TYPE), quantity.cast("int")
            ),
            {
                ("2", 3): Decimal("0.6666"),
                ("-2", 3): Decimal("-0.6666"),
                ("2", 0): None,
                ("214748.3646", 2**31 - 1): Decimal(0),
                ("999999999999999.9999", -1): Decimal("-999999999999999.9999"),
            },
            id="money division cuts",
        ),
    ],
)
def test_column_function_returns_expected_values(evaluate, function, expected):
    assert evaluate(function, expected) == expected


def test_is_email_matches_sql_like_on_all_short_strings(spark):
    digits = F.substring(F.conv(F.col("id").cast("string"), 10, 3), 2, 99)
    texts_df = spark.range(2 * 3**10).select(
        F.translate(digits, "012", "a@.").alias("text")
    )
    text = F.col("text")
    assert texts_df.where(is_email(text) != text.like("%_@__%.__%")).isEmpty()


def test_distances_match_published_geodesics(evaluate):
    expected = {
        (0.0, 179.5, 0.0, -179.5): 111.319490793,
        (0.0, 0.0, 90.0, 0.0): 10001.965729313,
        (0.0, 0.0, 0.0, 180.0): 20003.931458625,
        # The short-distance and nearly antipodal examples from Karney (2013).
        (-30.12345, 0.0, -30.12344, 0.00005): 0.004944208,
        (-30.0, 0.0, 29.9, 179.8): 19989.832827610,
        (1e-9, 0.0, -1e-9, 100.0): 11131.949079327,
    }
    assert evaluate(distance, expected) == pytest.approx(expected, abs=1e-6)


def test_distance_is_zero_for_coincident_points_and_null_for_invalid_coordinates(
    evaluate,
):
    coincident = [
        (5.0, 6.0, 5.0, 6.0),
        (90.0, 3.0, 90.0, 7.0),
        (10.0, 180.0, 10.0, -180.0),
    ]
    invalid = [
        (91.0, 0.0, 0.0, 0.0),
        (0.0, math.nan, 1.0, 0.0),
        (0.0, 0.0, math.nan, math.inf),
    ]
    expected = {**dict.fromkeys(coincident, 0.0), **dict.fromkeys(invalid)}
    assert evaluate(distance, expected) == expected


def test_distance_is_symmetric_and_close_to_great_circle(spark):
    ranges = {"lat1": 90, "lon1": 180, "lat2": 90, "lon2": 180}
    points_df = spark.range(2000).withColumns(
        {
            name: (F.rand(seed) * 2 - 1) * span
            for seed, (name, span) in enumerate(ranges.items())
        }
    )
    lat1, lon1, lat2, lon2 = map(F.col, ranges)
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    delta_lon = F.radians(lon1 - lon2)
    great_circle = 6371 * F.acos(
        F.sin(phi1) * F.sin(phi2) + F.cos(phi1) * F.cos(phi2) * F.cos(delta_lon)
    )
    forward = distance(lat1, lon1, lat2, lon2)
    reverse = distance(lat2, lon2, lat1, lon1)
    for forward_km, reverse_km, great_circle_km in points_df.select(
        forward, reverse, great_circle
    ).collect():
        assert forward_km == reverse_km == pytest.approx(great_circle_km, rel=0.006)


def integrate_geodesic(lat, azimuth, km, steps=2000):
    """Return the endpoint of a geodesic from longitude 0, using RK4 integration on the ellipsoid."""
    axes = 6378.137 * np.array([[1], [1], [1 - 1 / 298.257223563]])
    up = np.array([np.cos(lat), 0 * lat, np.sin(lat)])
    north = np.cos(azimuth)
    heading = np.array([-np.sin(lat) * north, np.sin(azimuth), np.cos(lat) * north])
    state = np.array([axes**2 * up / np.linalg.norm(axes * up, axis=0), heading])

    def derivative(position, velocity):
        normal = position / axes**2
        curvature_factor = ((velocity / axes) ** 2).sum(axis=0) / (normal**2).sum(
            axis=0
        )
        return np.array([velocity, -curvature_factor * normal]) * km / steps

    for _ in range(steps):
        k1 = derivative(*state)
        k2 = derivative(*(state + k1 / 2))
        k3 = derivative(*(state + k2 / 2))
        state = state + (k1 + 2 * k2 + 2 * k3 + derivative(*(state + k3))) / 6
    x, y, z = state[0] / axes**2
    return np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)


def test_distance_matches_integrated_geodesics_within_one_millimetre(evaluate):
    rng, num_samples = np.random.default_rng(0), 3000
    scales = 10.0 ** -rng.choice([0, 0, 3, 6, 9, 12], size=(2, num_samples))
    lat = rng.uniform(-1, 1, num_samples) * scales[0] * math.pi / 2
    azimuth = math.pi / 2 + rng.uniform(-1, 1, num_samples) * scales[1] * math.pi
    # Every geodesic under 19,970 km is the shortest path between its endpoints.
    km = np.concatenate(
        [rng.uniform(19_900, 19_969, 1000), 10 ** rng.uniform(-3, 4.3, 2000)]
    )
    endpoints = np.degrees(
        [lat, 0 * lat, *integrate_geodesic(lat, azimuth, km)]
    ).T.tolist()
    expected = dict(zip(map(tuple, endpoints), km.tolist(), strict=True))
    assert evaluate(distance, expected) == pytest.approx(expected, abs=1e-6)
