"""Integrity checks for the raw tables: key uniqueness, orphan rows, join fan-out and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_insights.functions.delivery import PURCHASED
from order_insights.functions.display import percent
from order_insights.functions.times import parse_time
from order_insights.operators import integrity, screening
from order_insights.operators.joins import compute_key_stats, join_lookup
from order_insights.operators.shaping import merge_single_rows, union_all
from order_insights.operators.validation import validated
from order_insights.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    RELATIONSHIPS,
    REVIEWS,
    ROW_NO,
    SELLERS,
    TRANSLATIONS,
    UPDATES_TO_ORDERS,
)
from order_insights.sources.storage import Path, child, materialize, resolve_output_dir
from order_insights.sources.tables import (
    read_table,
    read_tables,
    read_updates,
    write_table,
)

# Left joins commonly run by analysts: (name, left table, left key, right table, right key).
COMMON_JOINS = (
    ("orders -> items", ORDERS, "order_id", ITEMS, "order_id"),
    ("orders -> payments", ORDERS, "order_id", PAYMENTS, "order_id"),
    ("orders -> reviews", ORDERS, "order_id", REVIEWS, "order_id"),
    ("orders -> customers", ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    ("items -> products", ITEMS, "product_id", PRODUCTS, "product_id"),
    ("items -> sellers", ITEMS, "seller_id", SELLERS, "seller_id"),
    (
        "customers -> geolocation",
        CUSTOMERS,
        "customer_zip_code_prefix",
        GEOLOCATION,
        "geolocation_zip_code_prefix",
    ),
)

# Expected unique keys of tables without a primary key: a string column and an optional numeric one.
NATURAL_KEYS = (
    (ITEMS, "order_id", "order_item_id"),
    (PAYMENTS, "order_id", "payment_sequential"),
    (REVIEWS, "review_id"),
    (PRODUCTS, "product_id"),
    (SELLERS, "seller_id"),
    (TRANSLATIONS, "product_category_name"),
)


def relationship_report(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Audit the nine foreign keys for orphan rows and duplicate child keys."""
    tables = read_tables(spark, data_dir)
    return union_all(
        integrity.audit_relationship(tables, relationship)
        for relationship in RELATIONSHIPS
    )


def feed_coverage(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Audit the change feed against the export; orphans are updates to orders not in the export."""
    tables = {
        UPDATES_TO_ORDERS.child.name: read_updates(spark, data_dir),
        ORDERS.name: read_table(spark, data_dir, ORDERS),
    }
    return integrity.audit_relationship(tables, UPDATES_TO_ORDERS)


def orphan_rows(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List child rows with no matching parent, for all nine foreign keys."""
    tables = read_tables(spark, data_dir)
    return union_all(
        integrity.find_orphans(tables, relationship).select(
            F.lit(relationship.name).alias("relacao"),
            ROW_NO,
            F.col(relationship.child_key).cast("string").alias("child_key"),
        )
        for relationship in RELATIONSHIPS
    )


def duplicate_key_count(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count duplicates in each column declared unique, excluding each value's first occurrence."""
    return union_all(
        compute_key_stats(read_table(spark, data_dir, schema), field.name).select(
            F.lit(schema.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            "*",
        )
        for schema in RAW_TABLES
        for field in schema.fields
        if field.unique
    )


def key_uniqueness(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return one row indicating whether order IDs and customer IDs are unique."""
    is_unique = F.col("repeated_rows") == 0
    return merge_single_rows(
        compute_key_stats(read_table(spark, data_dir, schema), key).select(
            is_unique.alias(f"{key}_unique")
        )
        for schema, key in ((ORDERS, "order_id"), (CUSTOMERS, "customer_id"))
    )


def fanout_stats(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return one row with the mean item and payment counts and maximum review count per order."""
    metrics = (
        (ITEMS, "mean_rows", "mean_items"),
        (PAYMENTS, "mean_rows", "mean_payments"),
        (REVIEWS, "max_rows", "max_reviews"),
    )
    return merge_single_rows(
        integrity.compute_fanout_stats(read_table(spark, data_dir, schema)).select(
            F.col(metric_col).alias(output_col)
        )
        for schema, metric_col, output_col in metrics
    )


def cardinality_report(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return one row with key uniqueness, fan-out per order and the returning customer count."""
    returning_customer_stats = integrity.count_returning_customers(
        read_table(spark, data_dir, CUSTOMERS)
    )
    return merge_single_rows(
        [
            key_uniqueness(spark, data_dir),
            fanout_stats(spark, data_dir),
            returning_customer_stats,
        ]
    )


def order_fanout_distribution(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Compute the distribution of item, payment and review counts per order, including zero."""
    orders = read_table(spark, data_dir, ORDERS)
    counts = union_all(
        integrity.compute_fanout_distribution(orders, child_df).select(
            F.lit(name).alias("child_table"), "*"
        )
        for name, child_df in read_tables(
            spark, data_dir, (ITEMS, PAYMENTS, REVIEWS)
        ).items()
    )
    total_orders = F.sum("pedidos").over(Window.partitionBy("child_table"))
    return counts.withColumn("percentual", percent(F.col("pedidos"), total_orders))


def join_grain_check(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report each common left join's output row count and whether it preserves the grain."""
    return union_all(
        integrity.compute_join_cardinality(
            read_table(spark, data_dir, left_schema),
            left_key,
            read_table(spark, data_dir, right_schema),
            right_key,
        ).select(F.lit(name).alias("join_name"), "*")
        for name, left_schema, left_key, right_schema, right_key in COMMON_JOINS
    )


def duplicate_key_groups(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find duplicate natural keys; ``variants`` > 1 means the rows have conflicting values."""
    return union_all(
        integrity.find_duplicate_keys(
            read_table(spark, data_dir, schema), string_key, *numeric_keys
        ).select(
            F.lit(schema.name).alias("table_name"),
            F.col(string_key).alias("key_text"),
            F.coalesce(*numeric_keys, F.lit(None).cast("bigint")).alias("key_number"),
            "extra_rows",
            "variants",
            "first_row_no",
        )
        for schema, string_key, *numeric_keys in NATURAL_KEYS
    )


def repeat_customers(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List customers with multiple records, with their order counts and purchase date ranges."""
    purchase_stats = (
        read_table(spark, data_dir, ORDERS)
        .withColumn(PURCHASED, parse_time(F.col(PURCHASED)))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min(PURCHASED).alias("first"),
            F.max(PURCHASED).alias("last"),
        )
    )
    return (
        read_table(spark, data_dir, CUSTOMERS)
        .dropna(subset="customer_unique_id")
        .join(purchase_stats, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count("*").alias("customer_ids"),
            F.count_distinct("customer_state").alias("states"),
            F.zeroifnull(F.sum("orders")).alias("pedidos"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
        )
        .filter(F.col("customer_ids") > 1)
    )


def categorised_products(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return products with a non-null category."""
    return read_table(spark, data_dir, PRODUCTS).dropna(subset="product_category_name")


def untranslated_categories(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List categories with no translation row, with their product row counts and units sold."""
    category_col = "product_category_name"
    translated_categories = (
        read_table(spark, data_dir, TRANSLATIONS).select(category_col).distinct()
    )
    listing_counts = (
        join_lookup(
            categorised_products(spark, data_dir),
            translated_categories,
            category_col,
            "left_anti",
        )
        .groupBy(category_col, "product_id")
        .agg(F.count("*").alias("listings"))
    )
    units_sold = (
        read_table(spark, data_dir, ITEMS)
        .groupBy("product_id")
        .agg(F.count("*").alias("units"))
    )
    return (
        join_lookup(listing_counts, units_sold, "product_id")
        .groupBy(category_col)
        .agg(
            F.sum("listings").alias("product_rows"),
            F.zeroifnull(F.sum("units")).alias("item_rows"),
        )
    )


def order_time_anomalies(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find orders whose timestamps are unparseable, out of sequence or inconsistent with status."""
    return screening.find_time_anomalies(read_table(spark, data_dir, ORDERS))


def payment_reconciliation(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find orders whose payment total does not match the total item price plus freight."""
    tables = read_tables(spark, data_dir, (ORDERS, ITEMS, PAYMENTS))
    return screening.find_payment_mismatches(*tables.values())


def quarantine_order_items(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Write valid item rows to ``clean`` and invalid rows, with failure reasons, to ``quarantine``.

    Returns the validation result for each row, read back from the two tables.
    """
    output_root = resolve_output_dir(spark, output_dir)
    flagged_items = materialize(_load_flagged_items(spark, data_dir))
    is_valid = F.col("reasons").isNull()
    valid_items = write_table(
        flagged_items.filter(is_valid).drop("reasons"), child(output_root, "clean")
    )
    quarantined_items = write_table(
        flagged_items.filter(~is_valid), child(output_root, "quarantine")
    )
    return valid_items.unionByName(quarantined_items, allowMissingColumns=True).select(
        ROW_NO, "order_id", is_valid.alias("accepted"), "reasons"
    )


def clean_order_items(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Return item rows that pass the data quality checks, validated against the schema rules."""
    valid_items = (
        _load_flagged_items(spark, data_dir)
        .filter(F.col("reasons").isNull())
        .drop("reasons")
    )
    return validated(materialize(valid_items), ITEMS)


def _load_flagged_items(spark: SparkSession, data_dir: Path) -> DataFrame:
    tables = read_tables(spark, data_dir, (ITEMS, ORDERS, PRODUCTS, SELLERS))
    return screening.flag_invalid_items(*tables.values())
