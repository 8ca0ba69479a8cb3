"""Tests for running totals, ranks and exact quantiles when groups span many partitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from order_insights.cli import get_available_plans
from order_insights.operators.association import rank_correlations
from order_insights.operators.ordering import with_running_totals, with_rank
from order_insights.operators.statistics import describe, compute_histogram
from order_insights.plans.sql import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def many_slices(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_running_totals_accumulate_across_partitions(spark):
    rng = np.random.default_rng(1)
    groups = rng.choice(["hot"] * 12 + [None] * 5 + list("abcdefg"), 900)
    rows = [
        (group, index, int(rng.integers(-3, 9))) for index, group in enumerate(groups)
    ]
    df = make_df(spark, "g string, place int, amount int", rows)
    totals_df = with_running_totals(
        df, ["g"], [F.desc("place")], {"sum": F.col("amount")}
    )

    def sum_amounts(group, start_index):
        return sum(
            amount for g, index, amount in rows if g == group and index >= start_index
        )

    expected = [
        (*row, sum_amounts(row[0], row[1]), sum_amounts(row[0], 0)) for row in rows
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_ranks_are_global_across_partitions(spark):
    ranked_df = with_rank(spark.range(1000), [], [F.desc("id")], "rank")
    assert collect_sorted_rows(ranked_df) == [
        (row_id, 1000 - row_id, 1000) for row_id in range(1000)
    ]


def test_quantiles_are_exact_for_groups_large_enough_to_use_bracketing(spark):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.lognormal(size=200_001),
        "sorted": np.arange(60_000.0),
        "barely": rng.normal(size=10_000),
        "tied": rng.choice([1.0, 1.0, 1.0, 2.0, 5.0], 50_002),
        "gap at the median": np.repeat([-1.0, 1e6], 20_000),
        "constant": np.full(30_000, 0.1),
        "few": np.array([1.0, 2.0, 3.0, 10.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"g": name, "value": data}) for name, data in groups.items()
    )
    quantiles = {
        "low": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "near": 0.5001,
        "p75": 0.75,
        "high": 1.0,
    }
    stats_df = describe(spark.createDataFrame(pdf).repartition(23), ["g"], quantiles)
    expected = [
        (
            name,
            len(data),
            data.mean(),
            data.std(ddof=1),
            *np.quantile(data, list(quantiles.values())),
        )
        for name, data in groups.items()
    ]
    columns = ["g", "n_values", "mean_value", "std_value", *quantiles]
    assert_same_rows(stats_df.select(*columns).collect(), expected)


def test_describe_handles_single_value_and_all_null_groups(spark):
    rows = [("none", None), (None, 4.0), (None, None), ("endless", math.inf)]
    stats_df = describe(make_df(spark, "g string, value double", rows), ["g"])
    assert set(
        collect_sorted_rows(
            stats_df.select("g", "n_values", "n_missing", "std_value", "p50")
        )
    ) == {
        ("none", 0, 1, None, None),
        (None, 1, 1, None, 4.0),
        ("endless", 1, 0, None, math.inf),
    }


def test_histogram_ignores_non_finite_values(spark):
    rows = [("a", value) for value in (0.0, 3.0, 3.0, math.inf, math.nan, None)] + [
        ("b", math.inf)
    ]
    bins_df = compute_histogram(make_df(spark, "g string, value double", rows), "g", 3)
    assert collect_sorted_rows(bins_df) == [
        ("a", 0, 0.0, 1),
        ("a", 1, 1.0, 0),
        ("a", 2, 2.0, 2),
    ]


def test_rank_correlations_match_pandas(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=500)
    pdf = pd.DataFrame(
        {"a": base, "b": np.rint(base + rng.normal(size=500)), "c.d": -np.exp(base)}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    expected = pdf.corr("spearman")
    for a, b, n_rows, correlation in rank_correlations(
        spark.createDataFrame(pdf)
    ).collect():
        assert n_rows == len(pdf[[a, b]].dropna())
        assert correlation == pytest.approx(expected.loc[a, b])


@pytest.mark.parametrize(
    "name", ["seller_history_at_approval", "state_load_at_approval"]
)
def test_point_in_time_features_handle_timestamp_ties_across_partitions(
    spark, odd, name
):
    assert_matches_sql(get_available_plans()[name](spark, odd), load_sql(name), odd)
