"""Tests for validating tables whose types and columns differ from the declared schema."""

import pytest

from order_insights.errors import ValidationError
from order_insights.operators.shaping import override_cells
from order_insights.operators.validation import (
    failure_summary,
    find_failures,
    build_scorecard,
    validated,
)
from order_insights.rules import (
    FLOAT,
    INTEGER,
    Field,
    greater_than,
    between,
    table_schema,
)
from order_insights.schemas import GEOLOCATION
from tests.support import get_executed_plan, make_df, make_raw_df, collect_sorted_rows

PARCELS_SCHEMA = table_schema(
    "parcels",
    Field("number", INTEGER, between(1, 9), unique=True),
    Field("weight", FLOAT, (greater_than(0),), nullable=True),
)


def make_string_df(spark, rows):
    numbered_rows = [(*row, row_no) for row_no, row in enumerate(rows)]
    return make_df(spark, "number string, weight string, row_no bigint", numbered_rows)


def findings(failures_df):
    return set(
        collect_sorted_rows(
            failures_df.select(
                "index", "column", "check", "check_number", "failure_case"
            )
        )
    )


def test_strings_are_coerced_before_checks_run(spark):
    df = make_string_df(
        spark,
        [
            ("01", "1"),
            ("1.0", None),
            ("1.5", "x"),
            ("10", "0"),
            (None, "2"),
            (None, "2"),
        ],
    )
    assert findings(find_failures(df, PARCELS_SCHEMA)) == {
        (0, "number", "field_uniqueness", None, "1"),
        (1, "number", "field_uniqueness", None, "1"),
        (2, "number", "coerce_dtype('int64')", None, "1.5"),
        (2, "weight", "coerce_dtype('float64')", None, "x"),
        (3, "number", "less_than_or_equal_to(9)", 1, "10"),
        (3, "weight", "greater_than(0)", 0, "0.0"),
        (4, "number", "not_nullable", None, None),
        (5, "number", "not_nullable", None, None),
    }


def test_numeric_type_coercion_is_lossless(spark):
    rows = [(2.0, 3, 0), (2.5, 3, 1), (float("nan"), 3, 2)]
    df = make_df(spark, "number double, weight int, row_no bigint", rows)
    assert findings(find_failures(df, PARCELS_SCHEMA)) == {
        (1, "number", "coerce_dtype('int64')", None, "2.5"),
        (2, "number", "not_nullable", None, None),
    }


def test_extra_and_missing_columns_are_each_reported_once(spark):
    df = make_df(spark, "colour string, row_no bigint", [("red", 0), ("blue", 1)])
    failures_df = find_failures(df, PARCELS_SCHEMA)
    assert findings(failures_df) == {
        (None, None, "column_in_schema", None, "colour"),
        (None, None, "column_in_dataframe", None, "number"),
        (None, None, "column_in_dataframe", None, "weight"),
    }
    assert list(map(tuple, failure_summary(failures_df).collect())) == [
        ("parcels", None, "column_in_dataframe", 2),
        ("parcels", None, "column_in_schema", 1),
    ]
    assert collect_sorted_rows(build_scorecard({"parcels": df}, failures_df)) == [
        ("parcels", 2, 3, 0, False)
    ]


def test_failure_summary_is_sorted_without_range_partitioning(spark):
    failures_df = spark.range(10, numPartitions=4).selectExpr(
        "'parcels' AS `table`",
        "IF(id < 3, NULL, 'kg') AS `column`",
        "'isin' AS `check`",
    )
    summary_df = failure_summary(failures_df)
    assert [(row.column, row.ocorrencias) for row in summary_df.collect()] == [
        ("kg", 7),
        (None, 3),
    ]
    assert "rangepartitioning" not in get_executed_plan(summary_df)


def test_coordinate_bounds_are_inclusive_and_checked_per_axis(spark):
    location = {
        "geolocation_zip_code_prefix": 1000,
        "geolocation_city": "",
        "geolocation_state": "VK",
    }
    points = [
        {**location, "geolocation_lat": lat, "geolocation_lng": lng}
        for lat, lng in [(42, -8), (6, -32)]
    ]
    assert findings(
        find_failures(make_raw_df(spark, GEOLOCATION.name, points), GEOLOCATION)
    ) == {
        (0, "geolocation_lat", "less_than_or_equal_to(6.0)", 1, "42.0"),
        (0, "geolocation_lng", "less_than_or_equal_to(-32.0)", 1, "-8.0"),
    }


def test_valid_table_is_cast_to_schema_types(spark):
    typed_df = validated(
        make_string_df(spark, [("1", "2.5"), ("2.0", None)]), PARCELS_SCHEMA
    )
    assert collect_sorted_rows(typed_df) == [(1, 2.5, 0), (2, None, 1)]


def test_invalid_table_raises_validation_error_with_all_failures(spark):
    valid_df = make_string_df(spark, [("1", "1"), ("2", "1"), ("3", "1")])
    invalid_df = override_cells(
        valid_df, "row_no", {(0, "weight"): -1, (1, "number"): "3"}
    )
    with pytest.raises(
        ValidationError, match="parcels has 3 validation failure"
    ) as exc_info:
        validated(invalid_df, PARCELS_SCHEMA)
    assert collect_sorted_rows(exc_info.value.failures.select("index")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert validated(valid_df, PARCELS_SCHEMA).count() == 3
