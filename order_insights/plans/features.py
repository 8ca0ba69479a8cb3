"""Features for predicting late deliveries, all available at payment approval time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights import jobs
from order_insights.functions.delivery import (
    APPROVED,
    ESTIMATED,
    lateness_label,
    promise_band_label,
    promise_band_number,
    seller_group,
)
from order_insights.operators.history import seller_history, state_load
from order_insights.operators.orders import (
    KNOWN_AT_APPROVAL,
    labeled_history,
    with_features,
    with_item_summary,
    with_time_features,
)
from order_insights.operators.rollups import summarize_order_products
from order_insights.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, ROW_NO
from order_insights.session import run_in_parallel
from order_insights.sources.storage import Path, child, resolve_output_dir
from order_insights.sources.tables import read_order_tables, read_table


def leakage_safe_features(
    spark: SparkSession,
    data_dir: Path,
    output_dir: Path | None = None,
    columns: Sequence[str] = KNOWN_AT_APPROVAL,
) -> DataFrame:
    """Publish the order history's ``features`` and ``labels`` tables and return them joined."""
    output_root = resolve_output_dir(spark, output_dir)
    orders, items, customers = read_order_tables(spark, data_dir)
    history = labeled_history(orders)
    enriched_orders = with_features(history, items, customers)
    write_tasks = [
        lambda: jobs.publish_features(
            enriched_orders, child(output_root, "features"), columns
        ),
        lambda: jobs.publish_labels(history, child(output_root, "labels")),
    ]
    features, labels = run_in_parallel(lambda task: task(), write_tasks)
    return features.join(labels.select("order_id", "is_late"), "order_id")


def order_time_features(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Add promised lead time and purchase month, weekday and hour to each order."""
    return with_time_features(read_table(spark, data_dir, ORDERS).drop(ROW_NO))


def order_promises(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return each order's approval time, estimated delivery time and promised lead time."""
    return order_time_features(spark, data_dir).select(
        "order_id", APPROVED, ESTIMATED, "promised_days"
    )


def orders_per_month(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count all orders per purchase month, to gauge the sample size of monthly late rates."""
    return _count_orders_by(spark, data_dir, "purchase_month")


def orders_per_weekday(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count all orders per purchase weekday (Monday = 0)."""
    return _count_orders_by(spark, data_dir, "purchase_weekday")


def orders_per_hour(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count all orders per purchase hour."""
    return _count_orders_by(spark, data_dir, "purchase_hour")


def order_promise_bands(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Assign each order a promised lead time band; null unless the lead time is positive."""
    band_label = promise_band_label(promise_band_number(F.col("promised_days")))
    return order_time_features(spark, data_dir).select(
        "order_id", "promised_days", band_label.alias("promised_days_group")
    )


def positive_promises(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return labeled orders with a positive promised lead time."""
    history = with_time_features(labeled_history(read_table(spark, data_dir, ORDERS)))
    return history.filter(F.col("promised_days") > 0).select(
        "order_id", "promised_days", "is_late"
    )


def order_lateness_labels(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return each labeled order's ``is_late`` flag and its display label."""
    history = labeled_history(read_table(spark, data_dir, ORDERS))
    return history.select(
        "order_id", "is_late", lateness_label(F.col("is_late")).alias("situacao")
    )


def order_seller_groups(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Classify each order as single-seller or multi-seller."""
    orders = with_item_summary(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ITEMS)
    )
    return orders.select(
        "order_id",
        "seller_count",
        seller_group(F.col("seller_count")).alias("seller_group"),
    )


def order_product_features(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute product weight, volume and main category per order."""
    return summarize_order_products(
        read_table(spark, data_dir, ITEMS), read_table(spark, data_dir, PRODUCTS)
    )


def seller_history_at_approval(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late delivery history of each order's sellers as of its approval time."""
    return seller_history(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ITEMS)
    )


def state_load_at_approval(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count approvals and deliveries in each order's customer state in the week before approval."""
    return state_load(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, CUSTOMERS)
    )


def _count_orders_by(spark: SparkSession, data_dir: Path, group_col: str) -> DataFrame:
    return (
        order_time_features(spark, data_dir)
        .groupBy(group_col)
        .agg(F.count("*").alias("pedidos"))
    )
