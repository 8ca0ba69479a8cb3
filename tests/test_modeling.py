"""Tests for the late-risk model: holdout performance, leakage prevention and alerting."""

import logging
import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from order_insights import jobs
from order_insights.errors import ConvergenceError, DataError, LeakageError
from order_insights.modeling import alerts
from order_insights.modeling.evaluation import compute_feature_drift, quality
from order_insights.modeling.model import (
    FACTORS,
    TERMS,
    Coefficient,
    LateRiskModel,
    fit_model,
)
from order_insights.plans import prediction
from order_insights.plans.sql import expand_subqueries
from tests.support import (
    configured,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    write_data_dir,
)

CUTOFF_DATE = "2024-07-01"
MODEL_INPUT_SCHEMA = (
    "is_late tinyint, promised_days double, purchase_month int, customer_state string, "
    "item_count bigint, seller_count bigint, total_price double, total_freight double"
)


def area_under_curve(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def load_order_history(data_dir):
    with connect_duckdb(data_dir) as connection:
        history = connection.sql(
            expand_subqueries("FROM {{order_analysis_table}}")
        ).df()
    known_at = history[["order_approved_at", "order_delivered_customer_date"]].max(
        axis=1
    )
    return history.assign(known_at=known_at, is_late=history.is_late.astype(int))


@pytest.fixture(scope="module")
def history(sample):
    return load_order_history(sample)


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        output_dir,
        prediction.train_late_risk_model(spark, sample, output_dir).toPandas(),
    )


def test_model_outperforms_promised_days_baseline_on_holdout(trained, history):
    holdout = history[history.order_approved_at >= CUTOFF_DATE]
    scores = holdout.merge(
        trained[1], on=["order_id", "is_late"], validate="one_to_one"
    )
    assert len(scores) == len(holdout) == len(trained[1])
    assert scores.late_probability.between(0, 1).all()
    baseline_auc = area_under_curve(scores.is_late, -scores.promised_days)
    assert area_under_curve(scores.is_late, scores.late_probability) > baseline_auc
    late_rate = history[history.known_at < CUTOFF_DATE].is_late.mean()
    assert late_rate / 2 < scores.late_probability.mean() < late_rate * 2


def test_post_cutoff_outcomes_do_not_affect_predictions(
    spark, sample, trained, tmp_path
):
    names = ("raw_orders", "raw_order_items", "raw_customers")
    tables = {
        name: pq.read_table(Path(sample) / f"{name}.parquet").to_pylist()
        for name in names
    }
    for order in tables["raw_orders"]:
        if CUTOFF_DATE <= (order["order_delivered_customer_date"] or "") < "2026":
            order["order_delivered_customer_date"] = "2026-01-01 00:00:00"
            order["order_delivered_carrier_date"] = None
    rescored = prediction.train_late_risk_model(
        spark, write_data_dir(tmp_path, **tables)
    ).toPandas()
    merged = trained[1].merge(rescored, on="order_id")
    assert len(merged) == len(trained[1]) and merged.is_late_y.mean() > 0.99
    np.testing.assert_allclose(
        merged.late_probability_x, merged.late_probability_y, atol=1e-6
    )


def test_saved_model_reproduces_original_predictions(spark, trained, tmp_path):
    output_dir, scores = trained
    for _ in range(2):
        jobs.score(
            spark,
            output_dir / "features",
            output_dir / "model",
            tmp_path / "predictions",
        )
    saved_scores = pd.concat(
        map(pd.read_csv, (tmp_path / "predictions").glob("part-*"))
    )
    merged = scores.merge(saved_scores, on="order_id", validate="one_to_one")
    assert len(merged) == len(scores)
    np.testing.assert_allclose(merged.late_probability_x, merged.late_probability_y)


def test_training_logs_model_and_baseline_metrics(spark, trained, caplog):
    output_dir, _ = trained
    with caplog.at_level(logging.INFO, "order_insights"):
        jobs.train(
            spark, output_dir / "features", output_dir / "labels", output_dir / "model"
        )
    assert "baseline_accuracy" in caplog.text and "roc_auc" in caplog.text


@pytest.mark.parametrize(
    "leak",
    [
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_status",
        "review_score",
        "label_known_at",
        "delivered_at",
        "delivery_date",
        "situacao",
    ],
)
def test_post_approval_features_raise_leakage_error(spark, tmp_path, leak):
    orders_df = make_df(
        spark, f"order_id string, promised_days double, {leak} string", []
    )
    with pytest.raises(LeakageError, match=leak):
        jobs.publish_features(orders_df, tmp_path / "features", ["promised_days", leak])
    assert not (tmp_path / "features").exists()
    orders_df.write.parquet(str(tmp_path / "features"))
    with pytest.raises(LeakageError, match=leak):
        jobs.train(
            spark, *(tmp_path / name for name in ("features", "labels", "model"))
        )


def test_allowlist_accepts_custom_features_but_rejects_known_leakage(spark, tmp_path):
    orders_df = make_df(
        spark, "order_id string, distance_km double, label_known_at string", []
    )
    jobs.publish_features(
        orders_df, tmp_path, ["distance_km"], also_safe=["distance_km"]
    )
    with pytest.raises(LeakageError):
        jobs.publish_features(
            orders_df, tmp_path, ["label_known_at"], also_safe=["label_known_at"]
        )


def test_saved_model_stores_term_names_and_rejects_arbitrary_sql(
    spark, trained, tmp_path
):
    assert set(pq.read_table(trained[0] / "model")["term"].to_pylist()) == set(TERMS)
    LateRiskModel(0.0, [Coefficient("order_size", "1 + 1", None, 0.0, 1.0)]).save(
        spark, tmp_path
    )
    with pytest.raises(DataError, match="unknown term"):
        LateRiskModel.load(spark, tmp_path)


def test_fit_learns_all_state_and_long_promise_effects_or_raises_convergence_error(
    spark,
):
    rows = [
        (
            int(order < late_count + 20 * (state % 2)),
            days,
            3,
            "S" * state,
            1,
            1,
            5.0,
            1.0,
        )
        for state in range(150)
        for days, late_count in [(50.0, 15), (90.0, 5)]
        for order in range(40)
    ]
    train_df = make_df(spark, MODEL_INPUT_SCHEMA, rows)
    model = fit_model(train_df)
    effects = {
        c.level: c.weight for c in model.coefficients if c.factor == "customer_state"
    }
    assert [effects["S" * state] > 0 for state in range(150)] == [False, True] * 75
    rates_df = (
        model.score(train_df)
        .groupBy("promised_days")
        .avg("is_late", "late_probability")
    )
    for _, observed, predicted in rates_df.collect():
        assert predicted == pytest.approx(observed, abs=1e-3)
    with pytest.raises(ConvergenceError):
        fit_model(train_df, max_iterations=2)


def test_detects_drift_between_large_feature_values(spark):
    rows = [
        (0, days, 3, "VK", 1, 1, price, 1.0, datetime(2024, month, 1))
        for days, price, month in [(50.0, 1e7, 1), (90.0, 1e9, 8)] * 10
    ]
    drift_df = compute_feature_drift(
        make_df(spark, f"{MODEL_INPUT_SCHEMA}, order_approved_at timestamp_ntz", rows)
    )
    # Two bins swap their smoothed order counts (10.5 and 0.5) between the periods.
    expected_psi = pytest.approx(2 * 10 / 11 * math.log(21))
    assert collect_sorted_rows(drift_df.where("stability_index > 1e-12")) == [
        ("promised_days", 10, 10, expected_psi),
        ("total_price", 10, 10, expected_psi),
    ]


@pytest.mark.parametrize("labels", [[], [0, 0], [1], [0, 1]])
def test_probabilities_are_valid_for_degenerate_training_data_and_extreme_inputs(
    spark, labels
):
    model = fit_model(
        make_df(
            spark,
            MODEL_INPUT_SCHEMA,
            [(label, 9.0, 3, "VK", 1, 1, 5.0, 1.0) for label in labels],
        )
    )
    orders = [
        (0, *[None] * 7),
        (0, 1e300, 13, "new", 10**15, 0, math.inf, math.nan),
        (0, -9.0, 1, "", 0, 0, -5.0, 0.0),
    ]
    scores = model.score(make_df(spark, MODEL_INPUT_SCHEMA, orders)).collect()
    assert len(scores) == 3 and all(0 < row.late_probability < 1 for row in scores)


def test_evaluation_metrics_match_brute_force(spark):
    rng = np.random.default_rng(6)
    scores = rng.integers(0, 40, 700) / 40
    labels = (rng.random(700) < scores).astype(int)
    scored_df = make_df(
        spark, "is_late int, late_probability double", list(zip(labels, scores))
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        metrics = quality(scored_df).first().asDict()
    assert metrics == pytest.approx(
        {
            "test_orders": 700,
            "test_late": labels.sum(),
            "baseline_accuracy": 1 - labels.mean(),
            "accuracy": ((scores >= 0.5) == labels).mean(),
            "roc_auc": area_under_curve(labels, scores),
            "brier": ((scores - labels) ** 2).mean(),
        }
    )


def test_backtest_reports_quarterly_counts_and_outperforms_chance(
    spark, data_dir, sample
):
    history = load_order_history(data_dir)
    quarters = history.order_approved_at.dt.to_period("Q").dt.start_time
    rows = sorted(prediction.late_risk_backtest(spark, data_dir).collect())
    expected = sorted(start.date() for start in set(quarters) if start.year == 2024)
    assert [row.quarter_start for row in rows] == expected
    for row in rows:
        start = pd.Timestamp(row.quarter_start)
        train = history.is_late[history.known_at < start]
        test = history.is_late[quarters == start]
        assert row[1:5] == (
            len(train),
            len(test),
            test.sum(),
            pytest.approx(1 - test.mean()),
        )
        has_both_classes = train.nunique() == test.nunique() == 2
        assert (row.roc_auc is not None) == (row.brier is not None) == has_both_classes
        if data_dir == sample:
            assert row.roc_auc > 0.6 and row.brier < 0.1


def test_calibration_compares_predicted_and_observed_rates_by_decile(
    spark, sample, empty, trained
):
    scores = trained[1].sort_values(["late_probability", "order_id"])
    deciles = scores.groupby(np.ceil(np.arange(1, len(scores) + 1) * 10 / len(scores)))
    expected = [
        (
            decile,
            len(group),
            100 * group.is_late.mean(),
            100 * group.late_probability.mean(),
        )
        for decile, group in deciles
    ]
    rows = collect_sorted_rows(prediction.late_risk_calibration(spark, sample))
    np.testing.assert_allclose(rows, expected, rtol=1e-4)
    assert prediction.late_risk_calibration(spark, empty).isEmpty()


def test_cost_curve_matches_brute_force(spark):
    scores = [
        (late, percent / 100) for percent in range(101) for late in [0, percent > 56]
    ]
    scores += [(1, 0.5699999), (0, 0.07000001)]
    scored_df = make_df(
        spark, "is_late int, late_probability double", [(int(y), p) for y, p in scores]
    )
    late_orders = sum(late for late, _ in scores)
    expected = []
    for threshold in range(101):
        flagged = [late for late, score in scores if score >= threshold / 100]
        cost = len(flagged) + 10 * (late_orders - sum(flagged))
        expected.append(
            (threshold, len(scores), late_orders, len(flagged), sum(flagged), cost)
        )
    best = min(expected, key=lambda row: row[-1])
    assert collect_sorted_rows(alerts.cost_curve(scored_df)) == [
        (*row, row == best) for row in expected
    ]


def test_optimal_threshold_costs_less_than_flagging_all_or_no_orders(
    spark, sample, empty
):
    [best] = prediction.alert_cost_curve(spark, sample).where("is_best").collect()
    assert best.total_cost < min(best.pedidos, 10 * best.late_orders)
    zero_cost_curve = [
        (threshold, 0, 0, 0, 0, 0, threshold == 0) for threshold in range(101)
    ]
    assert (
        collect_sorted_rows(prediction.alert_cost_curve(spark, empty))
        == zero_cost_curve
    )


def test_alerts_flag_top_risk_decile_per_day(spark, data_dir, sample, tmp_path):
    rows = prediction.capacity_limited_alerts(spark, data_dir, tmp_path).collect()
    history = load_order_history(data_dir)
    assert sorted(row.order_id for row in rows) == sorted(
        history.order_id[history.order_approved_at >= CUTOFF_DATE]
    )
    for day, order_count in Counter(row.approval_date for row in rows).items():
        ranked = sorted(
            (row for row in rows if row.approval_date == day),
            key=lambda row: (-row.late_probability, row.order_id),
        )
        capacity = math.ceil(order_count / 10)
        expected = [(capacity, index < capacity) for index in range(order_count)]
        assert [(row.day_capacity, row.flagged) for row in ranked] == expected
        saved_ids = pq.read_table(tmp_path / "work_list" / f"approval_date={day}")[
            "order_id"
        ]
        assert sorted(saved_ids.to_pylist()) == sorted(
            row.order_id for row in ranked[:capacity]
        )
    if data_dir == sample:
        precision = np.mean([row.is_late for row in rows if row.flagged])
        assert precision > np.mean([row.is_late for row in rows])
        assert min(row.approval_date for row in rows) == date.fromisoformat(CUTOFF_DATE)


def test_ranks_all_open_orders_by_risk(spark, data_dir):
    rows = prediction.score_open_orders(spark, data_dir).collect()
    with connect_duckdb(data_dir) as connection:
        sql = expand_subqueries(
            "SELECT order_id, promised_days FROM {{open_order_features}}"
        )
        assert sorted(row[:2] for row in rows) == sorted(connection.sql(sql).fetchall())
    ranked = sorted(rows, key=lambda row: (-row.late_probability, row.order_id))
    assert [row.risk_rank for row in ranked] == list(range(1, len(rows) + 1))
    if rows:
        ratio = (
            np.mean([row.late_probability for row in rows])
            / load_order_history(data_dir).is_late.mean()
        )
        assert 1 / 3 < ratio < 3


def test_contributions_sum_to_log_odds_per_order(spark, sample, empty):
    rows = prediction.explain_order_risk(spark, sample).toPandas()
    orders, overall = (rows[rows.scope == scope] for scope in ("order", "overall"))
    by_order = orders.sort_values("factor_rank").groupby("order_id")
    assert (by_order.factor.nunique() == len(FACTORS)).all()
    assert by_order.contribution.is_monotonic_decreasing.all()
    probability = by_order.late_probability.first()
    baselines = np.log(probability / (1 - probability)) - by_order.contribution.sum()
    assert np.ptp(baselines) < 1e-9
    importances = orders.contribution.abs().groupby(orders.factor).mean()
    assert dict(zip(overall.factor, overall.contribution)) == pytest.approx(
        importances.to_dict()
    )
    assert by_order.factor.first()[probability.idxmax()] == "promised_days"
    assert prediction.explain_order_risk(spark, empty).isEmpty()


def test_odds_ratios_match_newton_raphson_reference(spark, data_dir):
    feature_cols = [
        "promised_days",
        "item_count",
        "seller_count",
        "total_price",
        "total_freight",
    ]
    history = load_order_history(data_dir)
    expected = {}
    if len(history):
        features = history[feature_cols].astype(float).fillna(0)
        design_matrix = ((features - features.mean()) / features.std()).assign(
            intercept=1.0
        )
        x = design_matrix.to_numpy()
        penalty = np.diag([0.01] * 5 + [0])
        weights = np.zeros(6)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (p - history.is_late) / len(x) + penalty @ weights
            weights -= np.linalg.solve(
                (x.T * p * (1 - p)) @ x / len(x) + penalty, gradient
            )
        expected = dict(zip(design_matrix.columns, np.exp(weights)))
    result = dict(prediction.late_risk_odds_ratios(spark, data_dir).collect())
    assert result == pytest.approx(expected, rel=1e-4)
