"""Incrementally update the per-order item summary from item rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.operators.rollups import (
    get_distinct_order_sellers,
    group_by_order,
    total,
)
from order_insights.sources.keyed_table import KeyedTable
from order_insights.sources.storage import Path
from order_insights.streaming.runner import LiveTable


def live_item_summary(items_df: DataFrame, path: Path) -> LiveTable:
    """Maintain a table equivalent to ``item_summary`` over all rows streamed so far.

    Structured Streaming does not support distinct counts, and collecting a set of sellers per order
    would create an unbounded state value. Instead, each (order, seller) pair is its own state key
    and increments the order's seller count when first seen.
    """
    line_items_df = items_df.select(
        "order_id", "order_item_id", "price", "freight_value"
    )
    changes_df = group_by_order(
        line_items_df.unionByName(
            get_distinct_order_sellers(items_df), allowMissingColumns=True
        )
    ).agg(
        F.count("order_item_id").alias("item_count"),
        F.count("seller_id").alias("seller_count"),
        total("price").alias("total_price"),
        total("freight_value").alias("total_freight"),
    )
    table = KeyedTable(items_df.sparkSession, path, changes_df.schema, ["order_id"])
    return LiveTable(
        table, changes_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
