"""Load the marketplace tables from CSV exports instead of Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from order_insights.functions.delivery import ORDER_TIMES
from order_insights.rules import TableSchema
from order_insights.schemas import CUSTOMERS, ITEMS, ORDERS, RAW_TABLES
from order_insights.session import run_in_parallel
from order_insights.sources.csv_files import CsvText, open_csv, read_csv
from order_insights.sources.storage import Path, child, require_input
from order_insights.sources.tables import OrderTables

# Named differently from the row number column, so a file containing that column is still reported.
POSITION = "_position"


def load_order_tables(
    spark: SparkSession, orders_path: Path, items_path: Path, customers_path: Path
) -> OrderTables:
    """Load orders, items and customers with their declared types and parsed order timestamps."""
    inputs = [
        (orders_path, ORDERS, ORDER_TIMES),
        (items_path, ITEMS),
        (customers_path, CUSTOMERS),
    ]
    for path, *_ in inputs:
        require_input(spark, path)
    return OrderTables(*run_in_parallel(lambda spec: read_csv(spark, *spec), inputs))


def load_raw_export(
    spark: SparkSession, export_dir: Path, file_names: Mapping[str, str] | None = None
) -> dict[str, CsvText]:
    """Open all nine tables from ``resolve_export_paths`` with ``open_raw_table``."""
    paths = resolve_export_paths(spark, export_dir, file_names)
    tables = run_in_parallel(
        lambda schema: open_raw_table(spark, paths[schema.name], schema), RAW_TABLES
    )
    return dict(zip(paths, tables))


def resolve_export_paths(
    spark: SparkSession, export_dir: Path, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the file path for each of the nine tables, raising if any is missing.

    File names default to ``<table>.csv`` and can be overridden with ``file_names``.
    """
    names = {schema.name: f"{schema.name}.csv" for schema in RAW_TABLES}
    unknown_tables = sorted(set(file_names or ()) - set(names))
    if unknown_tables:
        raise ValueError(f"No such table: {', '.join(unknown_tables)}")
    names.update(file_names or {})
    return {
        table: require_input(spark, child(export_dir, name))
        for table, name in names.items()
    }


def open_raw_table(spark: SparkSession, path: Path, schema: TableSchema) -> CsvText:
    """Load a table as string columns, adding each record's 0-based index as ``POSITION``."""
    return open_csv(spark, path, schema.fields, POSITION)
