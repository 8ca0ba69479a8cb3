"""Tables maintained by streaming queries. Each call processes data added since the previous run.

Pass the same ``output_dir`` on every call: it stores the tables and the streaming checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from order_insights.schemas import CUSTOMERS, ITEMS, ORDER_UPDATES
from order_insights.sources.storage import Path, child, resolve_output_dir
from order_insights.sources.tables import (
    ORDER_UPDATES_SCHEMA,
    build_export_schema,
    read_tables,
    table_path,
)
from order_insights.streaming import orders
from order_insights.streaming.items import live_item_summary
from order_insights.streaming.runner import read_parquet_stream


def stream_latest_order_state(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Maintain each order's latest status and late label."""
    path = child(resolve_output_dir(spark, output_dir), "order_state")
    return orders.latest_order_state(
        _read_update_stream(spark, data_dir), path
    ).catch_up()


def stream_daily_late_rate(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Maintain the late rate per delivery date, updating dates whose deliveries change."""
    path = child(resolve_output_dir(spark, output_dir), "daily_late_rate")
    return orders.daily_late_rate(_read_update_stream(spark, data_dir), path).catch_up()


def stream_overdue_orders(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Maintain a table of open orders that are past their promised delivery date."""
    path = child(resolve_output_dir(spark, output_dir), "overdue_orders")
    return orders.overdue_orders(_read_update_stream(spark, data_dir), path).catch_up()


def stream_validation_summary(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Validate incoming order updates and maintain daily failure counts."""
    path = child(resolve_output_dir(spark, output_dir), "update_validation")
    return orders.validation_summary(
        _read_update_stream(spark, data_dir), path
    ).catch_up()


def stream_approval_features(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Maintain each order's prediction features once its approval appears in the change feed."""
    path = child(resolve_output_dir(spark, output_dir), "approval_features")
    items, customers = read_tables(spark, data_dir, (ITEMS, CUSTOMERS)).values()
    return orders.approval_features(
        _read_update_stream(spark, data_dir), items, customers, path
    ).catch_up()


def stream_item_summary(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Maintain the per-order item summary as new item files arrive."""
    path = child(resolve_output_dir(spark, output_dir), "item_summary")
    items = read_parquet_stream(
        spark, table_path(data_dir, ITEMS.name), build_export_schema(ITEMS)
    )
    return live_item_summary(items, path).catch_up()


def _read_update_stream(spark: SparkSession, data_dir: Path) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, ORDER_UPDATES.name), ORDER_UPDATES_SCHEMA
    )
