"""Late-delivery prediction at payment approval: training, scoring, evaluation and alerting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from order_insights import jobs
from order_insights.functions.delivery import APPROVED
from order_insights.modeling import alerts, evaluation, explanation
from order_insights.modeling.model import INPUTS, fit_model
from order_insights.operators.orders import (
    labeled_history,
    open_orders,
    with_features,
    with_item_summary,
    with_time_features,
)
from order_insights.operators.rollups import ITEM_MEASURES
from order_insights.plans.features import leakage_safe_features
from order_insights.schemas import ITEMS, ORDER_UPDATES, ORDERS
from order_insights.sources.storage import (
    Path,
    child,
    exists,
    materialize,
    resolve_output_dir,
    releases_scratch,
)
from order_insights.sources.tables import (
    read_order_tables,
    read_table,
    table_path,
    write_table,
)

FEED_START = date(2024, 11, 1)


def train_late_risk_model(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Publish features and labels, train and save the ``model``, and score the holdout set."""
    base_dir = resolve_output_dir(spark, output_dir)
    leakage_safe_features(spark, data_dir, base_dir, (APPROVED, *INPUTS))
    return jobs.train(
        spark, *(child(base_dir, name) for name in ("features", "labels", "model"))
    )


def open_order_features(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Publish the features of open orders to the ``open_orders`` table."""
    path = child(resolve_output_dir(spark, output_dir), "open_orders")
    return jobs.publish_features(_load_open_orders(spark, data_dir), path)


def score_open_orders(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Save a ``model`` trained on all history and rank open orders in the ``predictions`` CSV."""
    base_dir = resolve_output_dir(spark, output_dir)
    fit_model(_load_history(spark, data_dir)).save(spark, child(base_dir, "model"))
    open_order_features(spark, data_dir, base_dir)
    return jobs.score(
        spark,
        *(child(base_dir, name) for name in ("open_orders", "model", "predictions")),
    )


def stream_order_risk(
    spark: SparkSession,
    data_dir: Path,
    output_dir: Path | None = None,
    start: date = FEED_START,
) -> DataFrame:
    """Maintain each order's late probability once its approval appears in the change feed.

    The first run saves a ``feed_model`` trained on orders delivered before ``start``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = child(base_dir, "feed_model")
    if not exists(spark, child(model_path, "_SUCCESS")):
        history = evaluation.with_label_time(_load_history(spark, data_dir))
        fit_model(history.filter(evaluation.is_label_known_before(start))).save(
            spark, model_path
        )
    feed_path = table_path(data_dir, ORDER_UPDATES.name)
    return jobs.score_feed(
        spark, feed_path, data_dir, model_path, child(base_dir, "order_risk")
    )


@releases_scratch
def late_risk_backtest(
    spark: SparkSession, data_dir: Path, year: int = 2024
) -> DataFrame:
    """Backtest the model by quarter against the accuracy of an always-on-time baseline."""
    return evaluation.quarterly_backtest(_materialize_history(spark, data_dir), year)


@releases_scratch
def late_risk_calibration(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compare predicted and observed late rates for each decile of the holdout set."""
    return evaluation.compute_calibration(
        evaluation.score_holdout(_materialize_history(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Measure the drift of each model feature between earlier orders and the holdout set."""
    return evaluation.compute_feature_drift(_load_history(spark, data_dir))


def alert_cost_curve(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find the lowest-cost alert threshold when a missed late order costs as much as ten alerts."""
    return alerts.cost_curve(
        evaluation.score_holdout(_materialize_history(spark, data_dir))
    )


@releases_scratch
def capacity_limited_alerts(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Flag the riskiest 10% of holdout orders per day; write ``work_list`` partitioned by date."""
    orders = alerts.flag_within_capacity(
        evaluation.score_holdout(_materialize_history(spark, data_dir))
    )
    work_list = orders.filter("flagged").select(
        "order_id", "late_probability", "approval_date"
    )
    write_table(
        work_list,
        child(resolve_output_dir(spark, output_dir), "work_list"),
        "approval_date",
    )
    return orders


def explain_order_risk(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Rank the risk factors for each open order and across all open orders."""
    return explanation.explain(
        _load_open_orders(spark, data_dir), fit_model(_load_history(spark, data_dir))
    )


def late_risk_odds_ratios(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Jointly estimate late-delivery odds ratios for promised days, order size and value."""
    history = with_time_features(labeled_history(read_table(spark, data_dir, ORDERS)))
    history_with_items = with_item_summary(history, read_table(spark, data_dir, ITEMS))
    return explanation.odds_ratios(
        history_with_items, ["promised_days", *ITEM_MEASURES]
    )


def _load_history(spark: SparkSession, data_dir: Path) -> DataFrame:
    orders, items, customers = read_order_tables(spark, data_dir)
    return with_features(labeled_history(orders), items, customers)


def _materialize_history(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Materialize the labeled history for plans that use it for both training and scoring."""
    columns = ["order_id", APPROVED, evaluation.LABEL_KNOWN_AT, "is_late", *INPUTS]
    return materialize(
        evaluation.with_label_time(_load_history(spark, data_dir)).select(*columns)
    )


def _load_open_orders(spark: SparkSession, data_dir: Path) -> DataFrame:
    orders, items, customers = read_order_tables(spark, data_dir)
    return with_features(open_orders(orders), items, customers)
