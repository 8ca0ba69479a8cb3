"""Aggregate item rows to order grain. Rows with a null order id are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from order_insights.functions.cells import nan_to_null
from order_insights.operators.joins import first_per_key, join_lookup
from order_insights.schemas import ROW_NO

ITEM_MEASURES = ("item_count", "seller_count", "total_price", "total_freight")


def group_by_order(df: DataFrame) -> GroupedData:
    """Group rows by their non-null order id."""
    return df.filter(F.col("order_id").isNotNull()).groupBy("order_id")


def total(amount_col: str) -> Column:
    """Return an aggregate that sums a column, ignoring null and NaN and defaulting to 0."""
    return F.coalesce(F.sum(nan_to_null(amount_col)), F.lit(0.0))


def item_summary(items: DataFrame) -> DataFrame:
    """Compute item count, distinct seller count, total price and total freight per order."""
    return group_by_order(items).agg(
        F.count("order_item_id").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        total("price").alias("total_price"),
        total("freight_value").alias("total_freight"),
    )


def aggregate_item_totals(items: DataFrame) -> DataFrame:
    """Compute per-order totals for the all-orders dataset.

    Omitting the distinct seller count keeps this to a single shuffle.
    """
    return group_by_order(items).agg(
        F.count("order_item_id").alias("item_count"),
        total("price").alias("total_price"),
        total("freight_value").alias("total_freight_value"),
    )


def aggregate_value_totals(items: DataFrame) -> DataFrame:
    """Return the per-order price, freight and item totals under their order-value column names."""
    return aggregate_item_totals(items).select(
        "order_id",
        F.col("total_price").alias("total_order_value"),
        "total_freight_value",
        F.col("item_count").alias("total_items"),
    )


def get_distinct_order_sellers(items: DataFrame) -> DataFrame:
    """Return the distinct non-null (order, seller) pairs."""
    return items.select("order_id", "seller_id").dropna().distinct()


def deduplicate_catalogue(catalogue: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate a catalogue by ``key``, keeping the first row in export order."""
    return first_per_key(catalogue, key, ROW_NO, columns)


def summarize_order_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate product weight, volume and categories per order.

    Missing and non-positive measures are ignored. The main category is that of the highest-priced
    item, with ties broken by the lowest row number.
    """

    def positive_or_null(measure: str) -> Column:
        return F.when(nan_to_null(measure) > 0, F.col(measure))

    volume = (
        positive_or_null("product_length_cm")
        * positive_or_null("product_height_cm")
        * positive_or_null("product_width_cm")
    )
    enriched_products = products.withColumns(
        {
            "known": F.lit(True),
            "category": F.col("product_category_name"),
            "weight": positive_or_null("product_weight_g"),
            "volume": volume,
        }
    )
    catalogue = deduplicate_catalogue(
        enriched_products, "product_id", "known", "category", "weight", "volume"
    )
    price = nan_to_null("price")
    price_desc_key = F.struct(price.isNull(), -price, ROW_NO)
    return group_by_order(join_lookup(items, catalogue, "product_id")).agg(
        F.count_if(F.col("known").isNull()).alias("unknown_items"),
        F.count_distinct("category").alias("category_count"),
        F.sum("weight").alias("total_weight_g"),
        F.sum("volume").alias("total_volume_cm3"),
        F.min_by("category", price_desc_key).alias("main_category"),
    )
