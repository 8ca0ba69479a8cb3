"""Order-level tables: the labeled history, item aggregates and the datasets that join them."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.functions.delivery import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    is_delivered,
    late_flag,
)
from order_insights.functions.display import percent
from order_insights.functions.times import time_literal
from order_insights.operators import joins, rollups
from order_insights.operators.orders import (
    filter_delivered_cohort,
    labeled_history,
    build_order_dataset,
    parse_order_times,
    with_features,
    with_target,
)
from order_insights.operators.rates import count_by_category
from order_insights.operators.updates import merge_updates
from order_insights.schemas import CUSTOMERS, EXPORTED_AT, ITEMS, ORDERS, ROW_NO
from order_insights.sources.storage import Path, child, resolve_output_dir
from order_insights.sources.tables import read_order_tables, read_table, read_updates

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def preview_orders(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return the first rows of the orders export."""
    return read_table(spark, data_dir, ORDERS).orderBy(ROW_NO).limit(PREVIEW_ROWS)


def delivered_orders(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return delivered orders with non-null approval, estimated and actual delivery times."""
    return filter_delivered_cohort(read_table(spark, data_dir, ORDERS))


def labeled_orders(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Label each delivered order as late or on time."""
    return labeled_history(read_table(spark, data_dir, ORDERS))


def labeled_order_history(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Log the labeled, total and per-label order counts, and return the labeled orders."""
    orders = read_table(spark, data_dir, ORDERS)
    count_rows = label_counts(spark, data_dir).collect()
    labeled_count = sum(row.pedidos for row in count_rows)
    logger.info(
        "%d of %d orders are in the labeled history", labeled_count, orders.count()
    )
    for row in count_rows:
        logger.info("is_late %d: %d orders", *row)
    return labeled_history(orders)


def label_counts(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count the labeled orders per label, most frequent first."""
    counts = (
        labeled_orders(spark, data_dir)
        .groupBy("is_late")
        .agg(F.count("*").alias("pedidos"))
    )
    return counts.orderBy(F.desc("pedidos"), "is_late")


def orders_with_target(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Label all orders regardless of status; undelivered orders are labeled not late."""
    return with_target(read_table(spark, data_dir, ORDERS))


def cohort_counts(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count all orders by outcome: late, on time, or the first matching exclusion reason."""
    conditions = {
        "not_delivered": ~is_delivered(),
        "no_delivery_time": F.col(DELIVERED).isNull(),
        "no_estimate": F.col(ESTIMATED).isNull(),
        "no_approval": F.col(APPROVED).isNull(),
        "late": late_flag() == 1,
        "on_time": F.lit(True),
    }
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    orders = parse_order_times(read_table(spark, data_dir, ORDERS)).withColumn(
        "outcome", outcome
    )
    return count_by_category(orders, "outcome", list(conditions)).select(
        "outcome",
        "pedidos",
        percent(F.col("pedidos"), F.col("total")).alias("percentual"),
    )


def label_policy_by_status(
    spark: SparkSession, data_dir: Path, exported_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Report, per status, how many unknown outcomes the all-orders target labels as on time."""
    delivered = F.col(DELIVERED)
    estimated = F.col(ESTIMATED)
    return (
        with_target(read_table(spark, data_dir, ORDERS))
        .groupBy("order_status")
        .agg(
            F.count("*").alias("pedidos"),
            F.sum("target").alias("target_late"),
            F.count_if(delivered <= estimated).alias("known_on_time"),
            F.count_if(delivered.isNull() | estimated.isNull()).alias(
                "unknown_outcome"
            ),
            F.count_if(
                delivered.isNull() & (estimated < time_literal(exported_at))
            ).alias("overdue"),
        )
    )


def order_item_summary(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Aggregate items into item count, seller count, price and freight per order."""
    return rollups.item_summary(read_table(spark, data_dir, ITEMS))


def order_item_totals(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Aggregate items into the three per-order totals used by the all-orders dataset."""
    return rollups.aggregate_item_totals(read_table(spark, data_dir, ITEMS))


def order_value_totals(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Aggregate items into value, freight and item count per order."""
    return rollups.aggregate_value_totals(read_table(spark, data_dir, ITEMS))


def preview_item_summary(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return the item summary for the lowest order ids, without aggregating the other orders."""
    items = read_table(spark, data_dir, ITEMS)
    order_ids = (
        items.select("order_id")
        .dropna()
        .distinct()
        .orderBy("order_id")
        .limit(PREVIEW_ROWS)
    )
    return rollups.item_summary(
        items.join(F.broadcast(order_ids), "order_id", "left_semi")
    )


def customer_location(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return the state and city of each customer record."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return customers.select("customer_id", "customer_state", "customer_city")


def orders_with_items(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Join the item summary to every raw order, enforcing one-to-one cardinality."""
    orders = read_table(spark, data_dir, ORDERS).drop(ROW_NO)
    return joins.join_one_to_one(
        orders, order_item_summary(spark, data_dir), "order_id"
    )


def orders_with_location(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Join the customer location to every raw order, enforcing many-to-one cardinality."""
    orders = read_table(spark, data_dir, ORDERS).drop(ROW_NO)
    return joins.join_many_to_one(
        orders, customer_location(spark, data_dir), "customer_id"
    )


def all_orders_dataset(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Build one row per order, with its target, item totals and customer location."""
    return build_order_dataset(*read_order_tables(spark, data_dir))


def order_analysis_table(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Build one row per labeled order with items, location and time features; check its grain."""
    orders, items, customers = read_order_tables(spark, data_dir)
    history = labeled_history(orders)
    joins.require_unique(customers, "customer_id", "customers")
    table = with_features(history, items, customers)
    joins.require_grain(table, "order_id", history.count(), "the analysis table")
    return table


def analysis_table_grain(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report whether the analysis table has one row per labeled order, without raising."""
    orders, items, customers = read_order_tables(spark, data_dir)
    history = labeled_history(orders)
    has_valid_grain = (F.col("n_rows") == F.col("cohort_rows")) & (
        F.col("repeated_rows") == 0
    )
    return (
        joins.compute_key_stats(with_features(history, items, customers), "order_id")
        .withColumn("cohort_rows", history.agg(F.count("*")).scalar())
        .withColumn("one_row_per_order", has_valid_grain)
    )


def merge_order_updates(
    spark: SparkSession,
    data_dir: Path,
    output_dir: Path | None = None,
    exported_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Upsert the change feed into the stored ``orders`` table and return the merged table."""
    target_path = child(resolve_output_dir(spark, output_dir), "orders")
    snapshot = read_table(spark, data_dir, ORDERS)
    return merge_updates(
        snapshot, read_updates(spark, data_dir), target_path, exported_at
    )
