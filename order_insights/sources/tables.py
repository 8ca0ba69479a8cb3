"""Raw Parquet tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import os
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from order_insights.rules import TableSchema
from order_insights.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    RAW_TABLES,
    ROW_NO,
)
from order_insights.sources.storage import (
    Path,
    child,
    require_input,
    require_replaceable,
)

ORDER_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *ORDER_UPDATES.struct,
    ]
)
CSV_DROPS_SCHEMA = "drop_id bigint, target_table string, csv_text string"


class OrderTables(NamedTuple):
    """The three source tables of the order dataset."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame


def table_path(data_dir: Path, name: str) -> str:
    """Return the path of a table in the data directory."""
    return child(data_dir, f"{name}.parquet")


def build_export_schema(schema: TableSchema) -> StructType:
    """Return a raw table's declared schema with the row number column appended."""
    return schema.struct.add(ROW_NO, LongType())


def read_table(spark: SparkSession, data_dir: Path, schema: TableSchema) -> DataFrame:
    """Read a raw table with its declared schema, skipping schema inference."""
    return _read(spark, data_dir, schema.name, build_export_schema(schema))


def read_tables(
    spark: SparkSession, data_dir: Path, schemas: Iterable[TableSchema] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read the given raw tables (all nine by default), raising if any is missing."""
    return {schema.name: read_table(spark, data_dir, schema) for schema in schemas}


def read_order_tables(spark: SparkSession, data_dir: Path) -> OrderTables:
    """Read orders, items and customers."""
    return OrderTables(
        *read_tables(spark, data_dir, (ORDERS, ITEMS, CUSTOMERS)).values()
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: Path, schema: TableSchema
) -> DataFrame:
    """Read a raw table with the schema stored in its files, so the schema can be validated."""
    return spark.read.parquet(require_input(spark, table_path(data_dir, schema.name)))


def read_updates(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Read all order change feed records received so far."""
    return _read(spark, data_dir, ORDER_UPDATES.name, ORDER_UPDATES_SCHEMA)


def read_csv_drops(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Read the CSV files submitted by external shops, one whole file per row."""
    return _read(spark, data_dir, "csv_drops", CSV_DROPS_SCHEMA)


def write_table(
    df: DataFrame, path: Path, partition_col: str | None = None
) -> DataFrame:
    """Write Parquet to ``path``, overwriting any previous output, and return the stored copy.

    If ``partition_col`` is given, partition by that column and rebalance for evenly sized files.
    """
    spark, path = df.sparkSession, os.fspath(path)
    if partition_col:
        require_replaceable(spark, path, f"{partition_col}=*")
        writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    else:
        require_replaceable(spark, path)
        writer = df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _read(
    spark: SparkSession, data_dir: Path, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        require_input(spark, table_path(data_dir, name))
    )
