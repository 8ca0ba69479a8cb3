"""Ingestion and validation of CSV drops from external shops, and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.functions.delivery import ORDER_TIMES
from order_insights.operators import drop_checks
from order_insights.operators.orders import labeled_history, parse_order_times
from order_insights.operators.validation import coerce_types
from order_insights.rules import TableSchema
from order_insights.schemas import CUSTOMERS, ITEMS, ORDERS, RAW_TABLES, REVIEWS
from order_insights.sources import csv_drops
from order_insights.sources.csv_files import read_saved_csv, write_csv
from order_insights.sources.storage import Path, child, materialize, resolve_output_dir
from order_insights.sources.tables import read_csv_drops, read_table, write_table


def csv_load_status(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report whether each incoming file is loadable, empty or malformed."""
    return csv_drops.get_load_status(_read_parsed_drops(spark, data_dir))


def csv_duplicate_files(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Find duplicate files, whose records would otherwise be loaded twice."""
    return drop_checks.find_duplicate_files(read_csv_drops(spark, data_dir))


def csv_inferred_types(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Infer the column types of each incoming file from all values, without sampling."""
    return csv_drops.infer_column_types(_read_parsed_drops(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report extra and missing columns in each incoming file."""
    return drop_checks.find_header_failures(
        _read_parsed_drops(spark, data_dir, *RAW_TABLES), RAW_TABLES
    )


def csv_header_summary(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Count incoming files per header validation failure, as feedback for the shops."""
    failures = csv_header_check(spark, data_dir).groupBy(
        "target_table", "check", "failure_case"
    )
    return failures.agg(F.count("*").alias("n_files"))


def csv_coercion_failures(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Report values in incoming files that cannot be cast to their declared numeric type."""
    schemas = (CUSTOMERS, REVIEWS, ITEMS)
    return drop_checks.find_coercion_failures(
        _read_parsed_drops(spark, data_dir, *schemas), schemas
    )


def csv_orders_typed(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Load valid order files as typed rows and record invalid files in ``rejected_files``."""
    missing_cols = csv_drops.find_missing_columns(ORDER_TIMES)
    header_error = F.when(
        F.size(missing_cols) > 0,
        F.concat(F.lit("lacks "), F.array_join(missing_cols, ", ")),
    )
    files = materialize(
        _read_parsed_drops(spark, data_dir, ORDERS).withColumn(
            "problem", F.coalesce("problem", header_error)
        )
    )
    rejected_files = files.dropna(subset="problem").select(
        "drop_id", F.col("problem").alias("reason")
    )
    write_table(
        rejected_files, child(resolve_output_dir(spark, output_dir), "rejected_files")
    )
    valid_files = files.filter(F.col("problem").isNull())
    return parse_order_times(csv_drops.explode_records(valid_files, ORDERS.columns))


def csv_customers_typed(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Load customer files with their declared types; unparseable zip prefixes become null."""
    records = csv_drops.explode_records(
        _read_parsed_drops(spark, data_dir, CUSTOMERS), CUSTOMERS.columns
    )
    return coerce_types(records, CUSTOMERS)


def csv_reviews_text(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Load comments from incoming review files verbatim, including line breaks."""
    columns = [
        "review_id",
        "order_id",
        "review_comment_title",
        "review_comment_message",
    ]
    return csv_drops.explode_records(
        _read_parsed_drops(spark, data_dir, REVIEWS), columns
    )


def csv_items_validated(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Return rows from fully valid item files and write failures to ``item_file_failures``."""
    files = materialize(_read_parsed_drops(spark, data_dir, ITEMS))
    report_path = child(resolve_output_dir(spark, output_dir), "item_file_failures")
    failures = write_table(drop_checks.find_file_failures(files, ITEMS), report_path)
    return drop_checks.get_accepted_records(files, failures, ITEMS)


def reviews_csv_round_trip(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Export reviews, including free text, to the ``reviews`` CSV and read them back."""
    return _round_trip_csv(read_table(spark, data_dir, REVIEWS), output_dir, "reviews")


def export_labeled_history(
    spark: SparkSession, data_dir: Path, output_dir: Path | None = None
) -> DataFrame:
    """Export labeled orders to the ``labeled_history`` CSV and read them back."""
    history = labeled_history(read_table(spark, data_dir, ORDERS))
    return _round_trip_csv(history, output_dir, "labeled_history")


def _read_parsed_drops(
    spark: SparkSession, data_dir: Path, *target_schemas: TableSchema
) -> DataFrame:
    drops = read_csv_drops(spark, data_dir)
    if target_schemas:
        drops = drops.filter(
            F.col("target_table").isin([schema.name for schema in target_schemas])
        )
    return csv_drops.parse_drops(drops)


def _round_trip_csv(df: DataFrame, output_dir: Path | None, name: str) -> DataFrame:
    spark = df.sparkSession
    path = child(resolve_output_dir(spark, output_dir), name)
    write_csv(df, path)
    return read_saved_csv(spark, path, df.schema)
