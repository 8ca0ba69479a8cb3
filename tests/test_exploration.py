"""Tests for exploratory profiling, using synthetic columns with known semantic types."""

import numpy as np
import pandas as pd
import pytest

from order_insights.operators import association
from order_insights.operators.association import cramers_v
from order_insights.operators.exploration import explore
from order_insights.operators.profiling import column_summary
from order_insights.plans.profiling import profile_explorative_findings
from order_insights.sources.storage import materialize


def group_by_section(findings_df):
    sections = {"kind": {}, "association": {}, "alert": {}}
    for section, column, other_column, finding, value in findings_df.collect():
        sections[section][column, other_column, finding] = value
    return sections


def test_reports_column_types_associations_and_alerts(spark):
    df = spark.range(600).selectExpr(
        "md5(CAST(id AS STRING)) AS key",
        "IF(id IN (7, 592), 'n.d.', CAST(id DIV 10 AS STRING)) AS `size.cm`",
        "CAST(TIMESTAMP_NTZ '2024-01-01' - make_dt_interval(CAST(id AS INT)) AS STRING) AS time",
        "IF(id < 300, 'low', 'high') AS half",
        "id % 30 = 0 AS rare",
        "IF(id % 2 = 0, concat('about ', id), NULL) AS note",
        "'x' AS same",
        "CAST(NULL AS DOUBLE) AS nothing",
    )
    findings = group_by_section(explore(df))
    assert {column: kind for column, _, kind in findings["kind"]} == {
        "key": "identifier",
        "size.cm": "numeric",
        "time": "datetime",
        "half": "categorical",
        "rare": "boolean",
        "note": "text",
        "same": "constant",
        "nothing": "empty",
    }
    assert findings["association"] == pytest.approx(
        {
            ("size.cm", "time", "spearman"): -1,
            ("size.cm", "half", "cramers_v"): 1,
            ("time", "half", "cramers_v"): 1,
            ("size.cm", "rare", "cramers_v"): 0,
            ("time", "rare", "cramers_v"): 0,
            ("half", "rare", "cramers_v"): 0,
        },
        abs=0.02,
    )
    entropy = -sum(p * np.log2(p) for p in (1 / 30, 29 / 30))
    single_column_alerts = {
        (column, alert): value
        for (column, other_column, alert), value in findings["alert"].items()
        if not other_column
    }
    assert single_column_alerts == pytest.approx(
        {
            ("key", "unique"): 600,
            ("key", "high_cardinality"): 600,
            ("size.cm", "unreadable_values"): 2,
            ("size.cm", "zeros_pct"): 1.5,
            ("time", "unique"): 600,
            ("rare", "imbalance"): 1 - entropy,
            ("note", "missing_pct"): 50,
            ("note", "high_cardinality"): 300,
            ("same", "constant"): 1,
            ("nothing", "missing_pct"): 100,
        }
    )
    correlated_pairs = {
        key[:2] for key in findings["alert"] if key[2] == "high_correlation"
    }
    assert correlated_pairs == {
        ("size.cm", "time"),
        ("size.cm", "half"),
        ("time", "half"),
    }


def test_categorical_column_with_many_rare_values_keeps_alert_and_associations(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 200 THEN concat('typo', id) WHEN id < 500 THEN 'lost' ELSE 'done' END AS a",
        "id < 500 AS b",
    )
    findings = group_by_section(explore(df))
    assert findings["kind"]["a", None, "categorical"] == 202
    assert ("a", None, "imbalance") in findings["alert"]
    assert findings["association"]["a", "b", "cramers_v"] > 0.9


def test_flags_columns_with_more_than_one_percent_missing(spark):
    df = spark.range(200).selectExpr(
        "IF(id < 2, NULL, id) AS a", "IF(id < 3, NULL, id) AS b"
    )
    flags_df = column_summary({"table": df}).select("column_name", "is_high_missing")
    assert dict(flags_df.collect()) == {"a": False, "b": True}


def test_cramers_v_matches_bias_corrected_formula(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 4, 400)
    pandas_df = pd.DataFrame({"x": x, "y": (x + rng.integers(0, 3, 400)) // 2})
    observed = pd.crosstab(pandas_df.x, pandas_df.y).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 400
    row_dof, col_dof = np.array(observed.shape) - 1
    phi2 = ((observed - expected) ** 2 / expected).sum() / 400 - row_dof * col_dof / 399
    corrected_v = np.sqrt(
        phi2 / min(row_dof - row_dof**2 / 399, col_dof - col_dof**2 / 399)
    )
    result = cramers_v(spark.createDataFrame(pandas_df), [("x", "y")]).first()
    assert result.correlation == pytest.approx(corrected_v)


def test_cramers_v_treats_null_as_category_in_either_column(spark):
    df = spark.range(60).selectExpr(
        "nullif(id % 2, 0) AS x", "nullif(id % 6, 1) AS y", "1 AS z"
    )
    pairs = [("x", "y"), ("y", "x"), ("z", "y")]
    actual = {
        (a, b): correlation for a, b, correlation in cramers_v(df, pairs).collect()
    }
    expected = pytest.approx(np.sqrt((1 - 5 / 59) / (1 - 1 / 59)))
    assert actual == {("x", "y"): expected, ("y", "x"): expected, ("z", "y"): None}
    assert cramers_v(df.limit(0), [("x", "y")]).isEmpty()


def test_cramers_v_materializes_categories_but_not_their_combinations(
    spark, monkeypatch
):
    materialized_counts = []

    def materialize_spy(input_df):
        materialized_counts.append(input_df.count())
        return materialize(input_df)

    monkeypatch.setattr(association, "materialize", materialize_spy)
    df = spark.range(1001).selectExpr("id % 7 AS x", "id % 11 AS y", "id % 13 AS z")
    assert cramers_v(df, [("x", "y"), ("x", "z"), ("y", "z")]).count() == 3
    assert materialized_counts == [7 + 11 + 13]


def test_profiles_sample_and_empty_orders(spark, sample, empty):
    findings = group_by_section(profile_explorative_findings(spark, sample))
    kinds = sorted(kind for _, _, kind in findings["kind"])
    assert kinds == ["categorical"] + ["datetime"] * 5 + ["identifier"] * 2
    assert len(findings["association"]) == 15
    assert {("order_status", None, "imbalance"), ("order_id", None, "unique")} <= set(
        findings["alert"]
    )
    assert profile_explorative_findings(spark, empty).isEmpty()
