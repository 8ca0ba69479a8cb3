"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from order_insights.schemas import RAW_TABLES, ROW_NO
from order_insights.sources.tables import (
    CSV_DROPS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    build_export_schema,
)

TABLE_NAMES = [*(schema.name for schema in RAW_TABLES), "order_updates", "csv_drops"]

# Physical operators that evaluate Python UDFs per row or compute a Cartesian product.
_FORBIDDEN_OPERATORS = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

# String columns that may contain floats, which Spark and DuckDB format differently.
_NUMERIC_STRING_COLUMNS = {"failure_case", "min_value", "max_value"}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    """Return the generated data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def get_table_schema(table_name: str) -> StructType:
    """Return the storage schema of a table in a data directory."""
    raw_schemas = {schema.name: build_export_schema(schema) for schema in RAW_TABLES}
    return {**raw_schemas, "order_updates": ORDER_UPDATES_SCHEMA}.get(
        table_name
    ) or StructType.fromDDL(CSV_DROPS_SCHEMA)


def make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table, defaulting row numbers to a sequence and other missing columns to null."""
    numbered_rows = [{ROW_NO: row_no, **row} for row_no, row in enumerate(rows)]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema))


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_NAMES:
        table = make_arrow_table(get_table_schema(name), tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(get_table_schema(table_name), rows),
        get_table_schema(table_name),
    )


def make_df(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of ``sql`` run in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(
            *(
                _normalize_numeric_strings(rows, df.columns)
                for rows in (df.collect(), expected.fetchall())
            )
        )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan of ``df`` contains no forbidden operators."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plan], plan


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    exact_values = [
        (0, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    tiebreakers = [
        f"{value:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return [[(type(value).__name__, value) for _, value in exact_values], tiebreakers]


def _normalize_numeric_strings(
    rows: Sequence[Sequence], columns: Sequence[str]
) -> list[list]:
    def normalize_value(column: str, value: object) -> object:
        if column in _NUMERIC_STRING_COLUMNS and isinstance(value, str):
            try:
                return value if value.lstrip("-").isdigit() else repr(float(value))
            except ValueError:
                pass
        return value

    return [list(map(normalize_value, columns, row)) for row in rows]
