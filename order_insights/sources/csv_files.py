"""Read and write CSV with a header, as one file or a directory of part files with equal headers.

Columns are matched by header name. Blank lines are skipped, short records are padded with nulls and
missing-value markers are read as null. Missing, empty, malformed or non-UTF-8 input raises when it
is opened. This validation costs one scan, but fails the job before anything is written.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from order_insights.errors import EmptyFileError, MalformedFileError
from order_insights.functions.cells import (
    SOURCE_FORMAT_KEY,
    column,
    inferred_type,
    marker_to_null,
)
from order_insights.functions.csv_syntax import (
    count_fields,
    has_valid_quoting,
    split_fields,
)
from order_insights.functions.times import parse_time
from order_insights.operators.shaping import with_columns_no_pushdown
from order_insights.rules import TEXT, Field, TableSchema
from order_insights.sources import storage
from order_insights.sources.csv_records import (
    assemble_records,
    has_content,
    number_lines,
    read_lines,
    collect_split_stats,
    with_split_metadata,
    strip_trailing_cr,
)
from order_insights.sources.storage import Path

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvText(NamedTuple):
    """A validated CSV input: a DataFrame of string columns and its row count."""

    rows: DataFrame
    n_rows: int


def read_csv(
    spark: SparkSession,
    path: Path,
    schema: TableSchema | None = None,
    timestamp_cols: Sequence[str] = (),
) -> DataFrame:
    """Read CSV into typed columns.

    ``timestamp_cols`` must exist and are parsed as timestamps, with invalid values set to null.
    Columns in ``schema`` are cast to their declared type. An invalid number raises
    ``MalformedFileError`` so it is not silently dropped from sums. The types of the remaining
    columns are inferred from all values.
    """
    fields = schema.fields if schema else ()
    raw_df = open_csv(spark, path, fields, check_numbers=True).rows
    require_columns(raw_df, timestamp_cols, path)
    present_fields = [field for field in fields if field.name in raw_df.columns]
    casts = {
        field.name: field.type.parse(column(field.name)) for field in present_fields
    }
    casts.update({name: parse_time(column(name)) for name in timestamp_cols})
    undeclared = [name for name in raw_df.columns if name not in casts]
    if undeclared:
        dtypes = raw_df.agg(
            *(inferred_type(column(name)) for name in undeclared)
        ).first()
        casts.update(
            {name: column(name).cast(dtype) for name, dtype in zip(undeclared, dtypes)}
        )
    return raw_df.withColumns(casts)


def read_csv_text(
    spark: SparkSession, path: Path, position: str | None = None
) -> DataFrame:
    """Read CSV as string columns, optionally adding a ``position`` column (see ``open_csv``)."""
    return open_csv(spark, path, position=position).rows


def open_csv(
    spark: SparkSession,
    path: Path,
    declared_fields: Sequence[Field] = (),
    position: str | None = None,
    check_numbers: bool = False,
) -> CsvText:
    """Validate a CSV input and return its rows and row count.

    With ``check_numbers``, numeric values in ``declared_fields`` are validated too. Declared
    columns are matched case-sensitively. Any other column whose name collides case-insensitively
    with a declared or earlier column gets a suffix. If ``position`` is given, a column of that name
    holds the 0-based record index across all part files, ordered by file name.
    """
    path = storage.require_input(spark, path)
    lines_df = read_lines(spark, path)
    non_blank_df = with_split_metadata(lines_df.filter(has_content(F.col("value"))))
    line = strip_trailing_cr(F.col("value"))
    first_row = non_blank_df.select(line, split_fields(line)).first()
    if first_row is None:
        raise EmptyFileError(f"{path} is empty")
    first_line, header = first_row
    numeric_fields = [
        field for field in declared_fields if check_numbers and field.type != TEXT
    ]

    split_stats = collect_split_stats(
        non_blank_df,
        is_utf8=F.bool_and(F.is_valid_utf8("value")),
        line_per_record=F.bool_and(has_valid_quoting(line)),
        has_lone_cr=F.bool_or(line.contains("\r")),
        opens_with_header=F.min_by(line == first_line, "counter"),
        fit=_record_validation_stats(line, header, numeric_fields),
    )
    for split in split_stats:
        if not split.is_utf8:
            raise MalformedFileError(f"{split.file} is not UTF-8 text")
    first_splits = [
        next(splits) for _, splits in groupby(split_stats, lambda split: split.file)
    ]
    is_simple_csv = all(split.line_per_record for split in split_stats) and all(
        split.opens_with_header for split in first_splits
    )
    if is_simple_csv:
        records = number_lines(non_blank_df, split_stats)
        validation_stats = [split.fit for split in split_stats]
    else:
        records, header, validation_stats = _assemble_with_stats(
            lines_df, header, numeric_fields, path
        )
    _require_valid_records(
        records.rows, validation_stats, header, numeric_fields, len(first_splits), path
    )

    names = _resolve_column_names(
        header, [field.name for field in declared_fields], position
    )
    if (
        is_simple_csv
        and not position
        and names == header
        and not any(split.has_lone_cr for split in split_stats)
    ):
        string_schema = StructType([StructField(name, StringType()) for name in names])
        df = spark.read.csv(path, string_schema, enforceSchema=False, **_DIALECT)
        cells = list(map(column, names))
    else:
        data_df = records.rows.filter(F.col("position").isNotNull())
        df = with_columns_no_pushdown(
            data_df, {"record": split_fields(F.col("record"))}
        )
        cells = [F.get("record", index) for index in range(len(names))]
    columns = [
        marker_to_null(cell).alias(
            name, metadata=None if name == field else {SOURCE_FORMAT_KEY: field}
        )
        for cell, name, field in zip(cells, names, header)
    ]
    position_cols = [F.col("position").alias(position)] if position else []
    return CsvText(df.select(*columns, *position_cols), records.count)


def read_saved_csv(spark: SparkSession, path: Path, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output back with the columns and types of ``schema``."""
    raw_df = read_csv_text(spark, path)
    require_columns(raw_df, schema.names, path)
    return raw_df.select(*(column(field.name).cast(field.dataType) for field in schema))


def write_csv(df: DataFrame, path: Path, create_parent: bool = False) -> None:
    """Write a directory of UTF-8 part files, each with a header, overwriting any previous output.

    An empty DataFrame produces a header-only file. The parent directory must exist unless
    ``create_parent`` is set.
    """
    spark = df.sparkSession
    if not create_parent:
        storage.require_parent(spark, path)
    storage.require_replaceable(spark, path)
    timestamp_cols = [
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    output_df = df.withColumns(
        {name: column(name).cast("string") for name in timestamp_cols}
    )
    # In a single-column table, an unquoted empty value would be written as a blank line.
    quote_all = len(df.columns) == 1
    output_df.write.csv(
        os.fspath(path), "overwrite", lineSep="\n", quoteAll=quote_all, **_DIALECT
    )
    logger.info("Wrote %s", path)


def require_columns(df: DataFrame, required_cols: Sequence[str], path: Path) -> None:
    """Raise ``MalformedFileError`` if ``df``, read from ``path``, is missing a required column."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MalformedFileError(
            f"{path} lacks the column(s) {', '.join(missing_cols)}"
        )


def _record_validation_stats(
    record: Column, header: Sequence[str], numeric_fields: Sequence[Field]
) -> Column:
    """Aggregate the maximum field count and the count of records with an invalid number.

    Header records are included in both.
    """
    return F.struct(
        F.zeroifnull(F.max(count_fields(record))).alias("widest"),
        F.count(_numeric_error_message(record, header, numeric_fields)).alias(
            "unreadable"
        ),
    )


def _numeric_error_message(
    record: Column, header: Sequence[str], numeric_fields: Sequence[Field]
) -> Column:
    """Return an error message for the first numeric field that fails to parse, or null if none."""
    present_fields = [field for field in numeric_fields if field.name in header]
    if not present_fields:
        return F.lit(None).cast("string")

    def build_error(field: Field, cells: Column) -> Column:
        cell = F.get(cells, header.index(field.name))
        prefix = F.lit(f"{field.name} is not {field.type.name}: ")
        return F.when(
            field.type.parse(cell).isNull(), F.concat(prefix, marker_to_null(cell))
        )

    # Bind the fields to a lambda argument so the record is split only once.
    wrapped_cells = F.array(split_fields(record))
    return F.transform(
        wrapped_cells,
        lambda cells: F.coalesce(*(build_error(f, cells) for f in present_fields)),
    )[0]


def _assemble_with_stats(
    lines_df: DataFrame,
    first_line: list[str],
    numeric_fields: Sequence[Field],
    path: str,
) -> tuple[Records, list[str], list[Row]]:
    """Reassemble multiline records and return the records, header and validation stats.

    Numeric fields are revalidated if the header spans multiple lines.
    """
    records, headers, stats = assemble_records(
        lines_df,
        lambda record: _record_validation_stats(record, first_line, numeric_fields),
    )
    if len(headers) > 1:
        raise MalformedFileError(f"The part files of {path} have different headers")
    header = list(headers.pop())
    if numeric_fields and header != first_line:
        stats = list(
            records.rows.agg(
                _record_validation_stats(F.col("record"), header, numeric_fields)
            ).first()
        )
    return records, header, stats


def _require_valid_records(
    records_df: DataFrame,
    validation_stats: Sequence[Row],
    header: Sequence[str],
    numeric_fields: Sequence[Field],
    n_headers: int,
    path: str,
) -> None:
    max_fields = max(stats.widest for stats in validation_stats)
    if max_fields > len(header):
        raise MalformedFileError(
            f"{path} has a record of {max_fields} fields under a header of {len(header)}"
        )
    if sum(stats.unreadable for stats in validation_stats) > n_headers:
        errors_df = records_df.select(
            "position", _numeric_error_message(F.col("record"), header, numeric_fields)
        )
        position, message = errors_df.toDF("position", "complaint").dropna().first()
        raise MalformedFileError(f"In record {position} of {path}, {message}")


def _resolve_column_names(
    header: Sequence[str], declared_names: Sequence[str], reserved_name: str | None
) -> list[str]:
    """Build unique column names from the header, prioritizing declared names, then header order."""
    names = {}
    used_names = {reserved_name and reserved_name.lower()}
    for index in sorted(
        range(len(header)), key=lambda index: header[index] not in declared_names
    ):
        name = header[index] or f"_c{index}"
        while name.lower() in used_names:
            name = f"{name}_{index}"
        names[index] = name
        used_names.add(name.lower())
    return [names[index] for index in range(len(header))]
