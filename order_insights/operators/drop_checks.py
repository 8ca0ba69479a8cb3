"""Validation of incoming CSV files, each of which has its own header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.cells import marker_to_null
from order_insights.operators.joins import join_lookup
from order_insights.operators.shaping import with_columns_no_pushdown
from order_insights.operators.validation import (
    ABSENT_COLUMN,
    UNDECLARED_COLUMN,
    find_cell_failures,
    coerce_types,
)
from order_insights.rules import FINITE_FLOAT, FLOAT, INTEGER, TEXT, TableSchema
from order_insights.sources.csv_drops import find_missing_columns, explode_records
from order_insights.sources.storage import materialize

# Name of the check that fails for empty or malformed files.
LOADABLE = "loadable"


def find_header_failures(
    parsed_df: DataFrame, schemas: Sequence[TableSchema]
) -> DataFrame:
    """Return each file's undeclared and missing columns, relative to its target table's schema."""
    declared_columns = _lookup_by_target_table(
        {schema.name: F.lit(schema.columns) for schema in schemas}
    )

    def to_failures(check: str, names: Column) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                F.lit(check).alias("check"), name.alias("failure_case")
            ),
        )

    undeclared = to_failures(
        UNDECLARED_COLUMN, F.array_except("header", declared_columns)
    )
    missing = to_failures(ABSENT_COLUMN, F.array_except(declared_columns, "header"))
    return parsed_df.select(
        "drop_id", "target_table", F.inline(F.concat(undeclared, missing))
    )


def find_coercion_failures(
    parsed_df: DataFrame, schemas: Sequence[TableSchema]
) -> DataFrame:
    """Return values that cannot be coerced to the numeric type declared by their target table."""
    numeric_types = _lookup_by_target_table(
        {schema.name: _numeric_type_map(schema) for schema in schemas}
    )
    column_metadata = F.transform_values(
        numeric_types,
        lambda name, declared_type: F.struct(
            declared_type.alias("declared_type"),
            (F.array_position("header", name).cast("int") - 1).alias("place"),
        ),
    )
    exploded_df = (
        parsed_df.withColumn("located", column_metadata)
        .select("drop_id", "located", F.posexplode("records").alias("index", "fields"))
        .select(
            "drop_id", "index", "fields", F.explode("located").alias("column", "found")
        )
    )
    raw_value = F.col("failure_case")
    is_unparseable = F.when(
        F.col("found.declared_type") == INTEGER.name, INTEGER.parse(raw_value).isNull()
    ).otherwise(FINITE_FLOAT.parse(raw_value).isNull())
    values_df = with_columns_no_pushdown(
        exploded_df, {"failure_case": marker_to_null(F.get("fields", "found.place"))}
    )
    return values_df.filter(raw_value.isNotNull() & is_unparseable).select(
        "drop_id",
        F.col("index").cast("bigint"),
        "column",
        "found.declared_type",
        raw_value,
    )


def find_file_failures(parsed_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return all parsing, header and cell-level validation failures for each file."""
    load_failures_df = parsed_df.filter(F.col("problem").isNotNull()).select(
        "drop_id",
        F.lit(LOADABLE).alias("check"),
        F.col("problem").alias("failure_case"),
    )
    header_failures_df = find_header_failures(parsed_df, [schema]).drop("target_table")
    records_df = explode_records(
        parsed_df.withColumn("absent", find_missing_columns(schema.columns)),
        schema.columns,
        ["absent"],
    )
    # Report a missing column once, as a header failure, and not again for every record.
    cell_failures_df = (
        find_cell_failures(
            records_df, _disallow_infinities(schema), "record_no", ["drop_id", "absent"]
        )
        .filter(~F.array_contains("absent", F.col("column")))
        .select("drop_id", "index", "column", "check", "failure_case")
    )
    return cell_failures_df.unionByName(
        load_failures_df.unionByName(header_failures_df), allowMissingColumns=True
    )


def get_accepted_records(
    parsed_df: DataFrame, failures_df: DataFrame, schema: TableSchema
) -> DataFrame:
    """Return the typed records of files with no validation failures."""
    accepted_df = parsed_df.join(
        failures_df.select("drop_id").distinct(), "drop_id", "left_anti"
    )
    return coerce_types(
        explode_records(accepted_df, schema.columns), _disallow_infinities(schema)
    )


def find_duplicate_files(drops_df: DataFrame) -> DataFrame:
    """Return files with the same content and target table as an earlier one, with ``first_drop_id``.

    Only a digest of each file is shuffled. Empty files are not treated as duplicates.
    """
    dedup_keys = ["target_table", "digest"]
    hashed_df = drops_df.filter(F.col("csv_text") != "").withColumn(
        "digest", F.sha2("csv_text", 256)
    )
    digests_df = materialize(hashed_df.select("drop_id", *dedup_keys))
    duplicate_keys_df = (
        digests_df.groupBy(*dedup_keys)
        .agg(F.min("drop_id").alias("first_drop_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates_df = join_lookup(digests_df, duplicate_keys_df, dedup_keys, "inner")
    return duplicates_df.filter(F.col("drop_id") > F.col("first_drop_id")).drop(
        "digest", "copies"
    )


def _disallow_infinities(schema: TableSchema) -> TableSchema:
    """Restrict float fields to finite values, as external shops may not submit infinities."""
    return schema.amended(
        lambda field: (
            replace(field, type=FINITE_FLOAT) if field.type == FLOAT else field
        )
    )


def _numeric_type_map(schema: TableSchema) -> Column:
    pairs = [
        (field.name, field.type.name) for field in schema.fields if field.type != TEXT
    ]
    return F.create_map(*map(F.lit, chain.from_iterable(pairs))).cast(
        "map<string,string>"
    )


def _lookup_by_target_table(values_by_table: dict[str, Column]) -> Column:
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(values_by_table.items())))
    return F.try_element_at(lookup_map, "target_table")
