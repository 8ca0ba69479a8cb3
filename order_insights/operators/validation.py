"""Validate a table against its declared schema and report every failing cell.

A failure report has one row per failing cell and check. It can be as large as the table, so it
stays a DataFrame throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from order_insights.errors import ValidationError
from order_insights.functions.cells import SOURCE_FORMAT_KEY, any_of, cell, column
from order_insights.operators.joins import join_lookup
from order_insights.operators.ordering import rank_top_n
from order_insights.operators.shaping import (
    create_literal_df,
    stack_rows,
    union_all,
    with_columns_no_pushdown,
)
from order_insights.rules import Field, TableSchema
from order_insights.schemas import ROW_NO
from order_insights.sources.storage import materialize, releases_scratch

FAILURE_REPORT_SCHEMA = (
    "table string, schema_context string, column string, check string, check_number int, "
    "failure_case string, index bigint"
)

# Names of the built-in checks that apply to every schema.
NOT_NULLABLE = "not_nullable"
UNIQUENESS = "field_uniqueness"
UNDECLARED_COLUMN = "column_in_schema"
ABSENT_COLUMN = "column_in_dataframe"
WRONG_TYPE = "coerce_dtype"

# One or more check name prefixes.
Prefixes = str | tuple[str, ...]

_ERROR_GROUP_COLUMNS = ("table", "column", "check")
# The ``schema_context`` of failures that are not tied to a row.
_TABLE_LEVEL_CONTEXT = "DataFrameSchema"


class _Rule(NamedTuple):
    """A rule's failure condition and the values to include in the failure report."""

    fails: Column
    column: Column | str
    check: Column | str
    number: Column | int | None = None
    value: Column | None = None


def coerce_types(table: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast columns to their declared types; values that fail to cast become null."""
    return table.withColumns(
        {
            field.name: _cast_field(table, field)
            for field in _get_present_fields(table, schema)
        }
    )


def conform_to_schema(
    table: DataFrame,
    schema: TableSchema,
    row_id: str = ROW_NO,
    cast_observation: Observation | None = None,
) -> DataFrame:
    """Select and cast exactly the declared columns, followed by the row number.

    Missing columns and failed casts become null. Once the result has been written,
    ``cast_observation`` holds the ``first`` and ``last`` row ids with a failed cast. Both are None
    if every cast succeeded.
    """
    fields = _get_present_fields(table, schema)
    cast_cols = _build_cast_columns(table, fields)
    df = table.withColumns(cast_cols)
    if cast_observation is not None:
        cast_failed = any_of(
            rule.fails for rule in _select_rules(table, fields, cast_cols, WRONG_TYPE)
        )
        failed_row_id = F.when(cast_failed, column(row_id))
        df = df.observe(
            cast_observation,
            F.min(failed_row_id).alias("first"),
            F.max(failed_row_id).alias("last"),
        )
    typed_cols = {field.name: _value(table, field, cast_cols) for field in fields}
    columns = [
        F.lit(typed_cols.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema.struct
    ]
    return df.select(*columns, column(row_id).alias(ROW_NO))


def find_failures(
    table: DataFrame, schema: TableSchema, row_id: str = ROW_NO, only: Prefixes = ""
) -> DataFrame:
    """Report all cell failures, uniqueness violations and missing or undeclared columns.

    Pass ``only`` to evaluate just the checks whose names start with the given prefixes.
    """
    reports = [find_cell_failures(table, schema, row_id, only=only)]
    if UNIQUENESS.startswith(only):
        unique_fields = [
            field for field in _get_present_fields(table, schema) if field.unique
        ]
        reports += [
            _find_uniqueness_failures(table, schema, field, row_id)
            for field in unique_fields
        ]
    column_mismatches = [
        (schema.name, _TABLE_LEVEL_CONTEXT, None, check, None, name, None)
        for check, name in _find_column_mismatches(table.drop(row_id), schema)
        if check.startswith(only)
    ]
    if column_mismatches:
        reports.append(
            create_literal_df(
                table.sparkSession, FAILURE_REPORT_SCHEMA, column_mismatches
            )
        )
    return union_all(reports)


def filter_failures_by_row_range(
    failures: DataFrame, first: int | None, last: int | None
) -> DataFrame:
    """Keep table-level failures and those in rows ``first`` to ``last``, inclusive.

    Other rows are not checked. If both bounds are None, the table is not scanned at all.
    """
    in_range = F.col("index").between(first, last)
    return failures.filter((F.col("schema_context") == _TABLE_LEVEL_CONTEXT) | in_range)


@releases_scratch
def validated(table: DataFrame, schema: TableSchema, row_id: str = ROW_NO) -> DataFrame:
    """Return the table cast to its declared types, or raise ``ValidationError`` with all failures."""
    failures = materialize(find_failures(table, schema, row_id))
    failure_count = failures.count()
    if failure_count:
        raise ValidationError(schema.name, failures, failure_count)
    return coerce_types(table, schema)


def find_cell_failures(
    table: DataFrame,
    schema: TableSchema,
    row_id: str = ROW_NO,
    passthrough_cols: Sequence[str] = (),
    only: Prefixes = "",
) -> DataFrame:
    """Report failures of the row-level type, nullability and value checks.

    All rules share one scan, without a shuffle or state, so this also works on a stream.
    ``passthrough_cols`` are appended after the report columns.
    """
    fields = _get_present_fields(table, schema)
    cast_cols = _build_cast_columns(table, fields)
    rules = _select_rules(table, fields, cast_cols, only)
    failing_rows = with_columns_no_pushdown(table, cast_cols).filter(
        any_of(rule.fails for rule in rules)
    )
    rule_cols = [f"_{name}" for name in _Rule._fields]
    failures = failing_rows.select(
        row_id, *passthrough_cols, stack_rows(rule_cols, rules)
    ).filter("_fails")
    return failures.select(
        *_build_report_columns(schema, _Rule(*map(F.col, rule_cols)), row_id),
        *passthrough_cols,
    )


def failure_summary(failures: DataFrame) -> DataFrame:
    """Count failures as ``ocorrencias`` per table, column and check, most frequent first."""
    # Sort in one partition, as there is at most one row per rule. A global sort would run the
    # aggregation twice because it samples its input first.
    return (
        _count_errors(failures)
        .repartition(1)
        .sortWithinPartitions(*_error_sort_order())
    )


def rank_top_errors(failures: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rows of the failure summary, with a 1-based ``error_rank``."""
    return rank_top_n(_count_errors(failures), _error_sort_order(), limit, "error_rank")


def build_scorecard(tables: Mapping[str, DataFrame], failures: DataFrame) -> DataFrame:
    """Return each table's row count, failure count, failing row count and pass status."""
    row_counts = union_all(
        table.agg(F.lit(name).alias("table"), F.count("*").alias("n_rows"))
        for name, table in tables.items()
    )
    failure_counts = failures.groupBy("table").agg(
        F.count("*").alias("failures"), F.count_distinct("index").alias("failing_rows")
    )
    return row_counts.join(failure_counts, "table", "left").select(
        F.col("table").alias("table_name"),
        "n_rows",
        F.zeroifnull("failures").alias("failures"),
        F.zeroifnull("failing_rows").alias("failing_rows"),
        F.col("failures").isNull().alias("passed"),
    )


def _get_present_fields(table: DataFrame, schema: TableSchema) -> list[Field]:
    return [field for field in schema.fields if field.name in table.columns]


def _cast_field(table: DataFrame, field: Field) -> Column:
    source_field = table.schema[field.name]
    if source_field.dataType == field.type.stored_as:
        return cell(source_field)
    return field.type.parse(cell(source_field).cast("string"))


def _build_cast_columns(table: DataFrame, fields: Sequence[Field]) -> dict[str, Column]:
    """Build a cast column for each field whose source type differs from its declared type."""
    return {
        f"_typed_{field.name}": _cast_field(table, field)
        for field in fields
        if table.schema[field.name].dataType != field.type.stored_as
    }


def _value(table: DataFrame, field: Field, cast_cols: Mapping[str, Column]) -> Column:
    typed_name = f"_typed_{field.name}"
    return (
        column(typed_name)
        if typed_name in cast_cols
        else cell(table.schema[field.name])
    )


def _select_rules(
    table: DataFrame,
    fields: Sequence[Field],
    cast_cols: Mapping[str, Column],
    only: Prefixes,
) -> list[_Rule]:
    all_rules = (
        rule for field in fields for rule in _build_field_rules(table, field, cast_cols)
    )
    rules = [rule for rule in all_rules if rule.check.startswith(only)]
    return rules or [_Rule(F.lit(False), "", "")]


def _build_field_rules(
    table: DataFrame, field: Field, cast_cols: Mapping[str, Column]
) -> Iterator[_Rule]:
    raw_value = cell(table.schema[field.name])
    value = _value(table, field, cast_cols)
    if f"_typed_{field.name}" in cast_cols:
        cast_failed = raw_value.isNotNull() & value.isNull()
        check = f"{WRONG_TYPE}('{field.type.name}')"
        yield _Rule(cast_failed, field.name, check, value=raw_value.cast("string"))
    if not field.nullable:
        yield _Rule(raw_value.isNull(), field.name, NOT_NULLABLE)
    for check_number, check in enumerate(field.checks):
        check_failed = value.isNotNull() & ~check.passes(value)
        yield _Rule(
            check_failed, field.name, check.name, check_number, value.cast("string")
        )


def _find_uniqueness_failures(
    table: DataFrame, schema: TableSchema, field: Field, row_id: str
) -> DataFrame:
    """Report every row with a duplicate value in ``field``, including the first occurrence."""
    keys = table.select(_cast_field(table, field).alias("_value"), row_id)
    rule = _Rule(F.col("count") > 1, field.name, UNIQUENESS, value=F.col("_value"))
    # Materialize first so Spark can detect a small duplicate set and avoid reshuffling the keys.
    duplicate_keys = materialize(
        keys.dropna().groupBy("_value").count().filter(rule.fails)
    )
    return join_lookup(keys, duplicate_keys, "_value", "left_semi").select(
        *_build_report_columns(schema, rule, row_id)
    )


def _find_column_mismatches(
    table: DataFrame, schema: TableSchema
) -> list[tuple[str, str]]:
    undeclared = [
        (UNDECLARED_COLUMN, field.metadata.get(SOURCE_FORMAT_KEY, field.name))
        for field in table.schema
        if field.name not in schema.columns
    ]
    missing = [
        (ABSENT_COLUMN, name) for name in schema.columns if name not in table.columns
    ]
    return undeclared + missing


def _build_report_columns(
    schema: TableSchema, rule: _Rule, row_id: str
) -> list[Column]:
    return [
        F.lit(schema.name).alias("table"),
        F.lit("Column").alias("schema_context"),
        F.lit(rule.column).alias("column"),
        F.lit(rule.check).alias("check"),
        F.lit(rule.number).cast("int").alias("check_number"),
        F.lit(rule.value).cast("string").alias("failure_case"),
        column(row_id).cast("bigint").alias("index"),
    ]


def _count_errors(failures: DataFrame) -> DataFrame:
    return failures.groupBy(*_ERROR_GROUP_COLUMNS).agg(
        F.count("*").alias("ocorrencias")
    )


def _error_sort_order() -> list[Column | str]:
    return [F.desc("ocorrencias"), *_ERROR_GROUP_COLUMNS]
