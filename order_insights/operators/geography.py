"""Geocoding of zip code prefixes and calculation of shipping distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.geo import great_circle_km, is_within_country_bounds
from order_insights.operators.joins import join_lookup
from order_insights.operators.orders import with_customer
from order_insights.operators.rollups import (
    deduplicate_catalogue,
    get_distinct_order_sellers,
)
from order_insights.sources.storage import materialize

PREFIX = "zip_code_prefix"


def filter_valid_points(geolocation: DataFrame) -> DataFrame:
    """Return the prefix, ``lat`` and ``lng`` of in-country points with a non-null prefix."""
    points_df = _prepare_geolocation_points(geolocation).filter(
        is_within_country_bounds(F.col("lat"), F.col("lng"))
    )
    return points_df.select(PREFIX, "lat", "lng")


def build_zip_prefix_lookup(geolocation: DataFrame) -> DataFrame:
    """Build one row per prefix with point counts, the centroid of in-country points, state and city.

    State and city are the most frequent spellings; ties go to the first in code point order.
    """
    is_in_bounds = is_within_country_bounds(F.col("lat"), F.col("lng"))
    grouped_df = (
        _prepare_geolocation_points(geolocation)
        .groupingSets([(PREFIX, "state"), (PREFIX, "city")], PREFIX, "state", "city")
        .agg(
            (F.grouping("state") == 0).alias("by_state"),
            F.count("*").alias("n_points"),
            F.count_if(is_in_bounds).alias("n_inside"),
            F.sum(F.when(is_in_bounds, F.col("lat"))).alias("lat"),
            F.sum(F.when(is_in_bounds, F.col("lng"))).alias("lng"),
        )
    )

    def sum_over_states(name: str) -> Column:
        # Every point is in both grouping sets, so sum only one of them to avoid double counting.
        return F.sum(F.when(F.col("by_state"), F.col(name)))

    def most_frequent(name: str) -> Column:
        return F.min_by(
            name, F.when(F.col(name).isNotNull(), F.struct(-F.col("n_points"), name))
        )

    return grouped_df.groupBy(PREFIX).agg(
        sum_over_states("n_points").alias("n_points"),
        sum_over_states("n_inside").alias("n_inside"),
        F.try_divide(sum_over_states("lat"), sum_over_states("n_inside")).alias("lat"),
        F.try_divide(sum_over_states("lng"), sum_over_states("n_inside")).alias("lng"),
        most_frequent("state").alias("main_state"),
        most_frequent("city").alias("main_city"),
    )


def with_shipping_distances(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Add each order's seller count, geocoded seller count, and max and mean distance in km.

    Customers and sellers are geocoded to the centroid of their zip code prefix.
    """
    centroid = F.struct(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    # Materialize so both lookups get bit-identical centroids and same-prefix distances are exactly 0 km.
    centroids_df = materialize(
        filter_valid_points(geolocation).groupBy(PREFIX).agg(centroid.alias("centre"))
    )

    def geocode(df: DataFrame, prefix_col: str, output_col: str) -> DataFrame:
        return join_lookup(
            df, centroids_df.toDF(prefix_col, output_col), prefix_col
        ).drop(prefix_col)

    seller_prefix = "seller_zip_code_prefix"
    customer_prefix = "customer_zip_code_prefix"
    origins_df = geocode(
        deduplicate_catalogue(sellers, "seller_id", seller_prefix),
        seller_prefix,
        "origin",
    )
    order_prefixes_df = with_customer(orders, customers, customer_prefix).select(
        "order_id", customer_prefix
    )
    destinations_df = geocode(order_prefixes_df, customer_prefix, "destination")

    routes_df = join_lookup(
        join_lookup(get_distinct_order_sellers(items), origins_df, "seller_id"),
        destinations_df,
        "order_id",
    )
    distance_km = great_circle_km(F.col("origin"), F.col("destination"))
    distances_df = routes_df.groupBy("order_id").agg(
        F.count("*").alias("seller_count"),
        F.count("origin").alias("located_sellers"),
        F.max(distance_km).alias("max_km"),
        F.avg(distance_km).alias("mean_km"),
    )
    return orders.join(distances_df, "order_id", "left").fillna(
        0, ["seller_count", "located_sellers"]
    )


def _prepare_geolocation_points(geolocation: DataFrame) -> DataFrame:
    column_names = [name.removeprefix("geolocation_") for name in geolocation.columns]
    return geolocation.toDF(*column_names).filter(F.col(PREFIX).isNotNull())
