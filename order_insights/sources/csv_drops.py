"""CSV files from external shops, stored one file per row in a table's ``csv_text`` column.

Each file is parsed within its row using column expressions, so there is no shuffle and a malformed
file cannot affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions import csv_syntax
from order_insights.functions.cells import inferred_type, marker_to_null
from order_insights.operators.shaping import with_columns_no_pushdown

# Reasons a file fails to load.
EMPTY = "empty"
BROKEN_QUOTING = "broken quoting"
TOO_MANY_FIELDS = "a record has more fields than the header"


def parse_drops(drops: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``problem``, ``header`` and ``records`` (an array of field arrays).

    ``problem`` is null for valid files; ``header`` and ``records`` are null for invalid ones.
    """
    text, rows = F.col("csv_text"), F.col("rows")
    parsed_rows = F.transform(csv_syntax.split_records(text), csv_syntax.split_fields)
    without_bom = drops.withColumn("csv_text", csv_syntax.strip_byte_order_mark(text))
    tokenized = with_columns_no_pushdown(
        without_bom, {"rows": F.when(csv_syntax.has_valid_quoting(text), parsed_rows)}
    )

    header = F.get(rows, 0)
    parse_error = (
        F.when(rows.isNull(), BROKEN_QUOTING)
        .when(header.isNull(), EMPTY)
        .when(F.exists(rows, lambda row: F.size(row) > F.size(header)), TOO_MANY_FIELDS)
    )
    is_valid = F.col("problem").isNull()
    contents = {
        "header": F.when(is_valid, header),
        "records": F.when(is_valid, F.slice(rows, 2, F.size(rows))),
    }
    return (
        tokenized.withColumn("problem", parse_error)
        .withColumns(contents)
        .drop("csv_text", "rows")
    )


def get_load_status(parsed: DataFrame) -> DataFrame:
    """Return each file's status (``ok``, ``empty`` or ``malformed``) and, if valid, its shape."""
    parse_error = F.col("problem")
    n_columns = F.array_size("header")
    status = (
        F.when(parse_error.isNull(), "ok")
        .when(parse_error == EMPTY, "empty")
        .otherwise("malformed")
    )
    short_records = F.filter("records", lambda record: F.size(record) < n_columns)
    return parsed.select(
        "drop_id",
        "target_table",
        status.alias("status"),
        n_columns.alias("n_columns"),
        F.array_size("records").cast("bigint").alias("n_records"),
        F.array_size(short_records).cast("bigint").alias("short_records"),
    )


def find_missing_columns(columns: Sequence[str]) -> Column:
    """Return an array of the ``columns`` missing from a parsed file's header."""
    return F.array_except(F.lit(list(columns)), "header")


def explode_records(
    parsed: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record: ``drop_id``, a 0-based ``record_no`` and ``columns`` as strings.

    For duplicate header names, the first occurrence is used. Absent columns, missing trailing
    fields and null markers become null. ``passthrough`` lists file-level columns to retain.
    """
    positions = {
        f"_place_{name}": F.array_position("header", name).cast("int") - 1
        for name in columns
    }
    records = parsed.withColumns(positions).select(
        "drop_id",
        *passthrough,
        *positions,
        F.posexplode("records").alias("record_no", "fields"),
    )
    return records.select(
        "drop_id",
        F.col("record_no").cast("bigint"),
        *(
            marker_to_null(F.get("fields", f"_place_{name}")).alias(name)
            for name in columns
        ),
        *passthrough,
    )


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """Return the missing value count and inferred type for each column of each file."""
    cells = parsed.select(
        "drop_id", "header", F.explode_outer("records").alias("fields")
    ).select(
        "drop_id", "fields", F.posexplode("header").alias("column_no", "column_name")
    )
    value = marker_to_null(F.get("fields", "column_no"))
    is_record = F.col("fields").isNotNull()
    return (
        cells.withColumn("value", value)
        .groupBy("drop_id", "column_no", "column_name")
        .agg(
            F.count_if(is_record & F.col("value").isNull()).alias("n_missing"),
            inferred_type(F.col("value"), is_record).alias("inferred_type"),
        )
    )
