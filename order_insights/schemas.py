"""Schemas, validation rules and foreign keys for the marketplace's nine raw tables.

To validate and profile a new table, declare it here and add it to ``RAW_TABLES``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from order_insights.functions.geo import LATITUDE_RANGE, LONGITUDE_RANGE
from order_insights.rules import (
    FLOAT,
    INTEGER,
    Field,
    Relationship,
    greater_than,
    at_least,
    between,
    length_between,
    one_of,
    table_schema,
)

# Row position in the source export. It identifies the row and is not a data column.
ROW_NO = "row_no"

# Export timestamp of the raw tables; jobs that depend on it take it as an argument.
EXPORTED_AT = datetime(2025, 1, 1)

# Allowed values for the two enumerated columns.
ORDER_STATUSES = (
    "delivered",
    "invoiced",
    "shipped",
    "processing",
    "unavailable",
    "canceled",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

_ZIP_PREFIX_CHECKS = between(1000, 99999)
_STATE_CODE_CHECKS = (length_between(2, 2),)
_POSITIVE_CHECKS = (greater_than(0),)
_NON_NEGATIVE_CHECKS = (at_least(0),)
_AT_LEAST_ONE_CHECKS = (at_least(1),)

ORDERS = table_schema(
    "raw_orders",
    Field("order_id", unique=True),
    Field("customer_id"),
    Field("order_status", checks=(one_of(*ORDER_STATUSES),)),
    Field("order_purchase_timestamp"),
    Field("order_approved_at", nullable=True),
    Field("order_delivered_carrier_date", nullable=True),
    Field("order_delivered_customer_date", nullable=True),
    Field("order_estimated_delivery_date"),
)

CUSTOMERS = table_schema(
    "raw_customers",
    Field("customer_id", unique=True),
    Field("customer_unique_id"),
    Field("customer_zip_code_prefix", INTEGER, _ZIP_PREFIX_CHECKS),
    Field("customer_city"),
    Field("customer_state", checks=_STATE_CODE_CHECKS),
)

ITEMS = table_schema(
    "raw_order_items",
    Field("order_id"),
    Field("order_item_id", INTEGER, _AT_LEAST_ONE_CHECKS),
    Field("product_id"),
    Field("seller_id"),
    Field("shipping_limit_date"),
    Field("price", FLOAT, _POSITIVE_CHECKS),
    Field("freight_value", FLOAT, _NON_NEGATIVE_CHECKS),
)

PAYMENTS = table_schema(
    "raw_payments",
    Field("order_id"),
    Field("payment_sequential", INTEGER, _AT_LEAST_ONE_CHECKS),
    Field("payment_type", checks=(one_of(*PAYMENT_TYPES),)),
    Field("payment_installments", INTEGER, between(0, 24)),
    Field("payment_value", FLOAT, _NON_NEGATIVE_CHECKS),
)

REVIEWS = table_schema(
    "raw_reviews",
    Field("review_id"),
    Field("order_id"),
    Field("review_score", INTEGER, between(1, 5)),
    Field("review_comment_title", nullable=True),
    Field("review_comment_message", nullable=True),
    Field("review_creation_date"),
    Field("review_answer_timestamp"),
)

# "lenght" is how the source system spells it.
PRODUCTS = table_schema(
    "raw_products",
    Field("product_id", unique=True),
    Field("product_category_name", nullable=True),
    Field("product_name_lenght", FLOAT, _NON_NEGATIVE_CHECKS, nullable=True),
    Field("product_description_lenght", FLOAT, _NON_NEGATIVE_CHECKS, nullable=True),
    Field("product_photos_qty", FLOAT, _NON_NEGATIVE_CHECKS, nullable=True),
    Field("product_weight_g", FLOAT, _POSITIVE_CHECKS, nullable=True),
    Field("product_length_cm", FLOAT, _POSITIVE_CHECKS, nullable=True),
    Field("product_height_cm", FLOAT, _POSITIVE_CHECKS, nullable=True),
    Field("product_width_cm", FLOAT, _POSITIVE_CHECKS, nullable=True),
)

SELLERS = table_schema(
    "raw_sellers",
    Field("seller_id", unique=True),
    Field("seller_zip_code_prefix", INTEGER, _ZIP_PREFIX_CHECKS),
    Field("seller_city"),
    Field("seller_state", checks=_STATE_CODE_CHECKS),
)

GEOLOCATION = table_schema(
    "raw_geolocation",
    Field("geolocation_zip_code_prefix", INTEGER, _ZIP_PREFIX_CHECKS),
    Field("geolocation_lat", FLOAT, between(*LATITUDE_RANGE)),
    Field("geolocation_lng", FLOAT, between(*LONGITUDE_RANGE)),
    Field("geolocation_city"),
    Field("geolocation_state", checks=_STATE_CODE_CHECKS),
)

TRANSLATIONS = table_schema(
    "raw_category_translation",
    Field("product_category_name", unique=True),
    Field("product_category_name_english"),
)

RAW_TABLES = (
    ORDERS,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    TRANSLATIONS,
)

# The order columns of the change feed. An order appears once per change, so its id is not unique.
ORDER_UPDATES = replace(
    ORDERS.amended(lambda field: replace(field, unique=False)), name="order_updates"
)

_ZIP_COLUMN = "geolocation_zip_code_prefix"
_CATEGORY_COLUMN = "product_category_name"

RELATIONSHIPS = (
    Relationship(
        "orders -> customers", ORDERS, "customer_id", CUSTOMERS, "customer_id"
    ),
    Relationship("items -> orders", ITEMS, "order_id", ORDERS, "order_id"),
    Relationship("items -> products", ITEMS, "product_id", PRODUCTS, "product_id"),
    Relationship("items -> sellers", ITEMS, "seller_id", SELLERS, "seller_id"),
    Relationship("payments -> orders", PAYMENTS, "order_id", ORDERS, "order_id"),
    Relationship("reviews -> orders", REVIEWS, "order_id", ORDERS, "order_id"),
    Relationship(
        "customers -> geolocation (zip)",
        CUSTOMERS,
        "customer_zip_code_prefix",
        GEOLOCATION,
        _ZIP_COLUMN,
    ),
    Relationship(
        "sellers -> geolocation (zip)",
        SELLERS,
        "seller_zip_code_prefix",
        GEOLOCATION,
        _ZIP_COLUMN,
    ),
    Relationship(
        "products -> category_translation",
        PRODUCTS,
        _CATEGORY_COLUMN,
        TRANSLATIONS,
        _CATEGORY_COLUMN,
        optional=True,
    ),
)

UPDATES_TO_ORDERS = Relationship(
    "updates -> orders", ORDER_UPDATES, "order_id", ORDERS, "order_id"
)
