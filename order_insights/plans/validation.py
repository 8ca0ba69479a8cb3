"""Schema validation of the raw tables: failure reports and their summaries.

A failure report lists the table, column, check, failing value and row identifier (``index``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights import schemas
from order_insights.operators import validation
from order_insights.operators.shaping import union_all
from order_insights.rules import TableSchema
from order_insights.session import run_in_parallel
from order_insights.sources.csv_files import write_csv
from order_insights.sources.storage import (
    Path,
    child,
    materialize,
    resolve_output_dir,
    releases_scratch,
)
from order_insights.sources.tables import read_with_inferred_schema, read_tables


def validate_orders(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in orders: nulls, duplicate ids and unknown statuses."""
    return _validate_tables(spark, data_dir, [schemas.ORDERS])


def validate_customers(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in customers: nulls, duplicate ids, and invalid zip prefixes and states."""
    return _validate_tables(spark, data_dir, [schemas.CUSTOMERS])


def validate_order_items(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in order items: nulls and invalid line numbers, prices and freight."""
    return _validate_tables(spark, data_dir, [schemas.ITEMS])


def validate_payments(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in payments: nulls, unknown payment types and out-of-range values."""
    return _validate_tables(spark, data_dir, [schemas.PAYMENTS])


def validate_reviews(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in reviews: nulls and out-of-range scores."""
    return _validate_tables(spark, data_dir, [schemas.REVIEWS])


def validate_products(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in products: null or duplicate ids and out-of-range measures."""
    return _validate_tables(spark, data_dir, [schemas.PRODUCTS])


def validate_sellers(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in sellers: nulls, duplicate ids, and invalid zip prefixes and states."""
    return _validate_tables(spark, data_dir, [schemas.SELLERS])


def validate_geolocation(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in the geolocation table, including out-of-bounds coordinates."""
    return _validate_tables(spark, data_dir, [schemas.GEOLOCATION])


def validate_category_translation(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in category translations: nulls and duplicate categories."""
    return _validate_tables(spark, data_dir, [schemas.TRANSLATIONS])


def validate_order_updates(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report deduplicated failures in the change feed received so far, indexed by update id."""
    updates = read_with_inferred_schema(spark, data_dir, schemas.ORDER_UPDATES).drop(
        "changed_at", "received_at"
    )
    return validation.find_failures(
        updates, schemas.ORDER_UPDATES, "update_id"
    ).distinct()


def validate_all_tables(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report failures in all nine raw tables."""
    return _validate_tables(spark, data_dir)


@releases_scratch
def validation_failure_report(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Write the failures of all nine raw tables to the ``failures`` CSV and return them."""
    failures = materialize(validate_all_tables(spark, data_dir))
    write_csv(
        failures,
        child(resolve_output_dir(spark, output_dir), "failures"),
        create_parent=True,
    )
    return failures


def validation_summary(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count failures per table, column and check, most frequent first."""
    return validation.failure_summary(validate_all_tables(spark, data_dir))


def top_validation_errors(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Rank the ten most frequent failure types."""
    return validation.rank_top_errors(validate_all_tables(spark, data_dir))


@releases_scratch
def validation_scorecard(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report each table's pass/fail status and its counts of failing cells and rows."""
    return validation.build_scorecard(
        read_tables(spark, data_dir), validate_all_tables(spark, data_dir)
    )


def missing_required_values(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List nulls in non-nullable columns."""
    return _validate_tables(spark, data_dir, only=validation.NOT_NULLABLE)


def uniqueness_violations(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List rows with duplicate values in a unique key column."""
    return _validate_tables(spark, data_dir, only=validation.UNIQUENESS)


def unknown_codes(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List statuses and payment types that are not among the allowed values."""
    return _validate_tables(spark, data_dir, only="isin")


def values_below_minimum(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List values below their column's allowed minimum."""
    return _validate_tables(spark, data_dir, only="greater_than_or_equal_to(")


def values_not_positive(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List prices and product measures that are zero or negative."""
    return _validate_tables(spark, data_dir, only="greater_than(")


def values_above_maximum(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List values above their column's allowed maximum."""
    return _validate_tables(spark, data_dir, only="less_than_or_equal_to(")


def invalid_length_state_codes(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List state codes that are not exactly two characters long."""
    return _validate_tables(spark, data_dir, only="str_length(")


def coordinates_out_of_bounds(spark: SparkSession, data_dir: Path) -> DataFrame:
    """List latitudes and longitudes outside the country's bounding box."""
    is_coordinate = F.col("column").isin("geolocation_lat", "geolocation_lng")
    return validate_geolocation(spark, data_dir).filter(
        is_coordinate & F.col("check_number").isNotNull()
    )


def _validate_tables(
    spark: SparkSession,
    data_dir: Path,
    table_schemas: Sequence[TableSchema] = schemas.RAW_TABLES,
    only: str = "",
) -> DataFrame:
    def validate_table(schema: TableSchema) -> DataFrame:
        return validation.find_failures(
            read_with_inferred_schema(spark, data_dir, schema), schema, only=only
        )

    return union_all(run_in_parallel(validate_table, table_schemas))
