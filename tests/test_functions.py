"""Edge-case tests for column expressions."""

import math
import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from order_insights.functions import cells, delivery, display
from order_insights.functions.geo import great_circle_km
from order_insights.functions.times import days_between, epoch_seconds, parse_time
from tests.support import make_df

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMERIC_STRING_CASES = [
    "".join(chars) for size in range(6) for chars in product("015.e- ", repeat=size)
] + [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "9223372036854775807.0",
    "9.223372036854775807E+18",
    "1.00000000000000000000000000000000000000001",
    "0" * 60 + "7." + "0" * 60,
    "1e999",
    "0e999",
    "1e-999",
    "1d",
    "1f",
    "0x1p3",
    "1\n",
    "\t1",
    "1_000",
    "٣",
    "Infinity",
]


def apply(spark, column_fn, dtype, values):
    df = make_df(spark, f"place int, value {dtype}", list(enumerate(values)))
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def test_parse_integer_accepts_only_whole_numbers_in_int64_range(spark):
    def parse_int64(text):
        value = Decimal(text) if NUMBER_PATTERN.fullmatch(text) else None
        is_int64 = (
            value is not None and -(2**63) <= value < 2**63 and value == int(value)
        )
        return int(value) if is_int64 else None

    assert apply(spark, cells.parse_integer, "string", NUMERIC_STRING_CASES) == list(
        map(parse_int64, NUMERIC_STRING_CASES)
    )


def test_parse_finite_float_accepts_only_finite_decimal_numbers(spark):
    expected = [
        (
            float(text)
            if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in NUMERIC_STRING_CASES
    ]
    assert (
        apply(spark, cells.parse_finite_float, "string", NUMERIC_STRING_CASES)
        == expected
    )


def test_parse_float_accepts_infinity(spark):
    values = ["Infinity", "-inf", "1.5", "infinite"]
    assert apply(spark, cells.parse_float, "string", values) == [
        math.inf,
        -math.inf,
        1.5,
        None,
    ]


def test_missing_markers_require_exact_case_sensitive_match(spark):
    non_markers = ["na", " NA", "none", " ", "NA "]
    result = apply(
        spark,
        cells.marker_to_null,
        "string",
        [*cells.MISSING_MARKERS, None, *non_markers],
    )
    assert result == [None] * 20 + non_markers


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00Z",
        None,
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert apply(spark, parse_time, "string", valid + invalid) == expected


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    start = parse_time(F.lit("2024-03-09 02:30:00"))
    end = parse_time(F.lit("2024-03-10 02:30:00"))
    row = spark.range(1).select(days_between(start, end), epoch_seconds(end)).first()
    assert tuple(row) == (1.0, 1710037800.0)


def test_promise_bands_include_upper_bound(spark):
    bands = {
        -1.0: None,
        0.0: None,
        0.5: "Até 7",
        7.0: "Até 7",
        7.01: "8–14",
        14.0: "8–14",
        21.0: "15–21",
        30.0: "22–30",
        30.01: "Mais de 30",
        math.nan: None,
        None: None,
    }

    def get_band_label(days):
        return delivery.promise_band_label(delivery.promise_band_number(days))

    assert apply(spark, get_band_label, "double", list(bands)) == list(bands.values())


def test_lateness_seller_group_and_count_labels(spark):
    assert apply(spark, delivery.lateness_label, "int", [0, 1, None]) == [
        "No prazo",
        "Atrasado",
        None,
    ]
    seller_groups = apply(spark, delivery.seller_group, "bigint", [None, 1, 2])
    assert seller_groups == ["Um vendedor", "Um vendedor", "Mais de um"]
    count_labels = apply(
        spark,
        lambda n: display.group_count_label(F.lit("a"), n),
        "bigint",
        [87, 1234567],
    )
    assert count_labels == ["a\n(n=87)", "a\n(n=1.234.567)"]


def test_rounds_half_to_even(spark):
    assert apply(spark, display.two_decimals, "double", [0.125, 1.015, 2.345]) == [
        0.12,
        1.01,
        2.35,
    ]
    ratios = apply(
        spark,
        lambda n: display.ratio_to_two_decimals(n, F.lit(200)),
        "bigint",
        [203, 205],
    )
    assert ratios == [1.02, 1.02]


def test_great_circle_distance(spark):
    def distance_from_origin(lng):
        def make_equator_point(longitude):
            return F.struct(F.lit(0.0).alias("lat"), longitude.alias("lng"))

        return great_circle_km(make_equator_point(F.lit(0.0)), make_equator_point(lng))

    antipodal_km = math.pi * 6371
    distances = apply(spark, distance_from_origin, "double", [0.0, 90.0, 180.0, None])
    assert distances == [
        0.0,
        pytest.approx(antipodal_km / 2),
        pytest.approx(antipodal_km),
        None,
    ]
