"""Tests for table profile sections and their shared table scans."""

import pytest

from order_insights.operators.table_profile import column_kinds, get_section_builders
from order_insights.session import run_in_parallel
from tests.support import assert_same_rows, with_read_counter, make_df

ROW_SCHEMA = "size string, sent string, label string, nothing string"
# Synthetic data: one number in three string formats, a duplicate row and an all-null row.
ROWS = [
    ("1", "1970-01-01 00:00:00", "a", None),
    ("1.0", "1970-01-01 00:00:50", "a", None),
    ("01", "1970-01-01 00:01:40", "", None),
    ("51", None, "a", None),
    ("51", None, "a", None),
    (None, None, None, None),
]


def collect_profile_sections(df):
    builders = get_section_builders("t", df)
    return dict(
        zip(
            builders,
            run_in_parallel(lambda build: build().collect(), builders.values()),
        )
    )


@pytest.fixture(scope="module")
def profiled(spark):
    df, read_counter = with_read_counter(make_df(spark, ROW_SCHEMA, ROWS))
    return collect_profile_sections(df), read_counter.value


def test_sections_share_table_scans(profiled):
    _, rows_read = profiled
    assert rows_read <= 6 * len(ROWS)


def test_sections_count_nulls_duplicates_and_numeric_formats(profiled):
    profile, _ = profiled
    assert_same_rows(
        [row[1:10] for row in profile["columns"]],
        [
            ("size", "numeric", 6, 1, 2, 3, 1.0, 21.0, 51.0),
            ("sent", "datetime", 6, 3, 3, 1, None, None, None),
            ("label", "categorical", 6, 1, 2, 4, None, None, None),
            ("nothing", "empty", 6, 6, 0, 0, None, None, None),
        ],
    )
    assert_same_rows(
        [row[1:] for row in profile["top_values"] if row.column_name != "sent"],
        [
            ("size", 1, "51", 2, 40.0),
            ("size", 2, "01", 1, 20.0),
            ("size", 3, "1", 1, 20.0),
            ("size", 4, "1.0", 1, 20.0),
            ("label", 1, "a", 4, 80.0),
            ("label", 2, "", 1, 20.0),
        ],
    )
    assert len(profile["histograms"]) == 100
    assert_same_rows(
        [row for row in profile["histograms"] if row.n_values],
        [
            ("size", 0, 1.0, 3),
            ("size", 49, 50.0, 2),
            ("sent", 0, 0.0, 1),
            ("sent", 25, 50.0, 1),
            ("sent", 49, 98.0, 1),
        ],
    )
    assert [(row.missing_cells, row.duplicate_rows) for row in profile["overview"]] == [
        (11, 1)
    ]
    assert {
        ("kind", "size", None, "numeric", 4.0),
        ("kind", "nothing", None, "empty", 0.0),
        ("alert", None, None, "duplicate_rows", 1.0),
    } <= set(map(tuple, profile["findings"]))


def test_empty_table_profile_lists_columns_and_has_no_findings(spark):
    profile = collect_profile_sections(make_df(spark, ROW_SCHEMA, []))
    assert [row[2:7] for row in profile["columns"]] == [("empty", 0, 0, 0, 0)] * 4
    assert profile["top_values"] == profile["histograms"] == profile["findings"] == []


def test_equivalent_numeric_strings_are_merged_only_in_numeric_columns(spark):
    df = make_df(
        spark, "a string, b string", [("0", "1"), ("-0.0", "1.0"), ("0e5", "x")]
    )
    cardinality_df = column_kinds(df).select("column_name", "n_distinct", "top_count")
    assert_same_rows(cardinality_df.collect(), [("a", 1, 3), ("b", 3, 1)])
