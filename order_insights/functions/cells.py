"""Missing-value handling and numeric parsing for typed columns and CSV text."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# CSV values treated as null. Matching is case-sensitive and applies to the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Metadata key holding the original CSV header name of a column that had to be renamed.
SOURCE_FORMAT_KEY = "written_as"

_MARKER_ARRAY = "array({})".format(
    ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INFINITY_PATTERN = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def cell(field: StructField) -> Column:
    """Return the column for a field of any type, normalizing floating-point NaN to null."""
    value = column(field.name)
    return (
        nan_to_null(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def marker_to_null(text: Column) -> Column:
    """Replace CSV values listed in ``MISSING_MARKERS`` with null."""
    return F.when(~F.array_contains(F.expr(_MARKER_ARRAY), text), text)


def parse_float(text: Column) -> Column:
    """Parse a decimal number or infinity, returning null for any other text."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN) | text.rlike(_INFINITY_PATTERN),
        text.try_cast("double"),
    )


def parse_finite_float(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer written without a decimal point or exponent."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse any decimal number that represents a 64-bit integer, such as ``1.0`` or ``1.2e2``.

    The integer check uses the digits, because a double cannot tell 1.00000000000000001 from 1.
    """
    int_part = F.regexp_extract(text, r"\A *[+-]?([0-9]*)", 1)
    frac_part = F.regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = F.coalesce(
        F.regexp_substr(text, F.lit(r"(?<=[eE])[+-]?[0-9]+")), F.lit("0")
    )
    n_digits = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    is_integral = n_digits <= F.length(int_part) + exponent.try_cast("double")
    int_value = F.when(n_digits == 0, 0).when(
        is_integral, text.try_cast("decimal(38,0)").try_cast("bigint")
    )
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL_PATTERN), int_value
    )


def inferred_type(text: Column, is_record: Column | None = None) -> Column:
    """Aggregate to the narrowest of ``bigint``, ``double`` and ``string`` that fits all values.

    Nulls widen integers to ``double``, and empty input is inferred as ``string``. Rows where
    ``is_record`` is false are placeholders and are ignored.
    """
    type_rank = (
        F.when(parse_plain_integer(text).isNotNull(), 0)
        .when(text.isNull() | parse_finite_float(text).isNotNull(), 1)
        .otherwise(2)
    )
    max_rank = F.max(type_rank if is_record is None else F.when(is_record, type_rank))
    return (
        F.when(max_rank == 0, "bigint")
        .when(max_rank == 1, "double")
        .otherwise("string")
    )
