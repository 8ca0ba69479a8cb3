"""Zip prefix coordinates, shipping distances and late rates by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.operators.geography import (
    PREFIX,
    filter_valid_points,
    build_zip_prefix_lookup,
    with_shipping_distances,
)
from order_insights.operators.geometric_median import geometric_medians
from order_insights.operators.orders import labeled_history
from order_insights.operators.rates import compute_late_rates
from order_insights.schemas import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, SELLERS
from order_insights.sources.storage import Path
from order_insights.sources.tables import read_table, read_tables

DISTANCE_BAND_KM = 250


def zip_centroids(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Build a lookup with one row per zip prefix, so address joins do not fan out."""
    return build_zip_prefix_lookup(read_table(spark, data_dir, GEOLOCATION))


def zip_geometric_medians(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the geometric median of each zip prefix's points, which is robust to outliers."""
    points = filter_valid_points(read_table(spark, data_dir, GEOLOCATION))
    return geometric_medians(points, PREFIX, "lat", "lng")


def order_shipping_distance(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the maximum and mean seller-to-customer distance for each order."""
    orders_with_distances = _with_distances(
        read_table(spark, data_dir, ORDERS), data_dir
    )
    return orders_with_distances.select(
        "order_id", "seller_count", "located_sellers", "max_km", "mean_km"
    )


def late_rate_by_distance(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the late rate per band of distance to the farthest seller; -1 means unknown."""
    orders_with_distances = _with_distances(
        labeled_history(read_table(spark, data_dir, ORDERS)), data_dir
    )
    band_start_km = F.floor(F.col("max_km") / DISTANCE_BAND_KM) * DISTANCE_BAND_KM
    orders_with_band = orders_with_distances.withColumn(
        "from_km", F.coalesce(band_start_km.cast("int"), F.lit(-1))
    )
    return compute_late_rates(orders_with_band, "from_km")


def _with_distances(orders: DataFrame, data_dir: Path) -> DataFrame:
    tables = read_tables(
        orders.sparkSession, data_dir, (ITEMS, CUSTOMERS, SELLERS, GEOLOCATION)
    )
    return with_shipping_distances(orders, *tables.values())
