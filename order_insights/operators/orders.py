"""Derive labels and features from raw orders, preserving one row per order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.errors import LeakageError
from order_insights.functions.delivery import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    SHIPPED,
    ORDER_TIMES,
    PURCHASED,
    IN_PROGRESS_STATUSES,
    has_known_outcome,
    has_delivery_estimate,
    late_flag,
    promised_days,
)
from order_insights.functions.times import parse_time
from order_insights.operators.joins import join_lookup, require_unique
from order_insights.operators.rollups import (
    ITEM_MEASURES,
    item_summary,
    aggregate_item_totals,
)
from order_insights.operators.shaping import with_columns_no_pushdown
from order_insights.schemas import ROW_NO
from order_insights.session import run_in_parallel

TIME_FEATURES = ("promised_days", "purchase_month", "purchase_weekday", "purchase_hour")

KNOWN_AT_APPROVAL = (
    PURCHASED,
    APPROVED,
    ESTIMATED,
    *TIME_FEATURES,
    "customer_state",
    "customer_city",
    *ITEM_MEASURES,
)

_POST_APPROVAL_COLUMNS = (
    SHIPPED,
    DELIVERED,
    "order_status",
    "is_late",
    "target",
    "label_known_at",
)


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Parse any of the five order timestamp columns that are present and still strings."""
    parsed_cols = {
        name: parse_time(F.col(name))
        for name, dtype in orders.dtypes
        if name in ORDER_TIMES and dtype == "string"
    }
    # Nearly every job filters on the other three; keep these two eligible for column pruning.
    prunable_cols = {
        name: parsed_cols.pop(name)
        for name in (PURCHASED, SHIPPED)
        if name in parsed_cols
    }
    return with_columns_no_pushdown(orders, parsed_cols).withColumns(prunable_cols)


def filter_delivered_cohort(orders: DataFrame) -> DataFrame:
    """Return the delivered orders with a known late or on-time outcome."""
    return parse_order_times(orders.drop(ROW_NO)).filter(has_known_outcome())


def labeled_history(orders: DataFrame) -> DataFrame:
    """Return the delivered cohort with the ``is_late`` label."""
    return filter_delivered_cohort(orders).withColumn("is_late", late_flag())


def with_target(orders: DataFrame) -> DataFrame:
    """Add the ``target`` label to every order. Undelivered orders count as not late."""
    return parse_order_times(orders.drop(ROW_NO)).withColumn("target", late_flag())


def open_orders(orders: DataFrame) -> DataFrame:
    """Return approved orders that have a delivery estimate and are still in progress."""
    is_in_progress = (
        F.col("order_status").isin(*IN_PROGRESS_STATUSES) & F.col(DELIVERED).isNull()
    )
    return parse_order_times(orders.drop(ROW_NO)).filter(
        is_in_progress & has_delivery_estimate()
    )


def with_time_features(orders: DataFrame) -> DataFrame:
    """Add the promised lead time and the month, weekday (Monday is 0) and hour of the purchase."""
    return parse_order_times(orders).withColumns(
        {
            "promised_days": promised_days(),
            "purchase_month": F.month(PURCHASED),
            "purchase_weekday": F.weekday(PURCHASED),
            "purchase_hour": F.hour(PURCHASED),
        }
    )


def with_customer(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Add the given customer ``columns`` to each order, null if no customer matches."""
    return join_lookup(orders, customers.select("customer_id", *columns), "customer_id")


def with_item_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the item summary, null for an order without items.

    Items are aggregated first, so the join is one-to-one and reuses the aggregation's shuffle.
    """
    return orders.join(item_summary(items), "order_id", "left")


def with_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the item, customer location and time features available at approval."""
    enriched_orders = with_item_summary(orders, items)
    return with_time_features(
        with_customer(enriched_orders, customers, "customer_state", "customer_city")
    )


def require_unique_order_keys(orders: DataFrame, customers: DataFrame) -> int:
    """Return the order count, or raise if duplicate order or customer ids would cause fan-out."""
    checks = [(orders, "order_id", "orders"), (customers, "customer_id", "customers")]
    n_orders, _ = run_in_parallel(lambda args: require_unique(*args), checks)
    return n_orders


def build_order_dataset(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return orders of every status with their target, item totals and customer location."""
    require_unique_order_keys(orders, customers)
    enriched_orders = with_target(orders).join(
        aggregate_item_totals(items), "order_id", "left"
    )
    return with_customer(enriched_orders, customers, "customer_city", "customer_state")


def require_no_leakage(features: Sequence[str], allowlist: Sequence[str] = ()) -> None:
    """Raise unless every feature is the order id, known at approval, or in ``allowlist``.

    Shipping, delivery, status, label and review columns are rejected even if allowlisted.
    """
    allowed_cols = [
        name
        for name in allowlist
        if name.lower() not in _POST_APPROVAL_COLUMNS
        and not name.lower().startswith("review_")
    ]
    leaky_features = [
        name
        for name in features
        if name not in ("order_id", *KNOWN_AT_APPROVAL, *allowed_cols)
    ]
    if leaky_features:
        raise LeakageError(
            f"Not known at payment approval: {', '.join(leaky_features)}"
        )
