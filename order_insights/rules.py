"""Types and helpers for declaring table schemas and validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from order_insights.functions.cells import (
    parse_finite_float,
    parse_float,
    parse_integer,
)


@dataclass(frozen=True)
class ValueType:
    """A column type: its name in reports, its Spark type and its string parser."""

    name: str
    stored_as: DataType
    parse: Callable[[Column], Column]


TEXT = ValueType("str", StringType(), lambda text: text)
INTEGER = ValueType("int64", LongType(), parse_integer)
FLOAT = ValueType("float64", DoubleType(), parse_float)
FINITE_FLOAT = replace(FLOAT, parse=parse_finite_float)


@dataclass(frozen=True)
class Check:
    """A validation rule for individual values. Nulls never fail a check."""

    name: str
    passes: Callable[[Column], Column]


def at_least(bound: float) -> Check:
    """Require values to be greater than or equal to ``bound``."""
    return Check(f"greater_than_or_equal_to({bound})", lambda value: value >= bound)


def greater_than(bound: float) -> Check:
    """Require values to be strictly greater than ``bound``."""
    return Check(f"greater_than({bound})", lambda value: value > bound)


def at_most(bound: float) -> Check:
    """Require values to be less than or equal to ``bound``."""
    return Check(f"less_than_or_equal_to({bound})", lambda value: value <= bound)


def between(low: float, high: float) -> tuple[Check, Check]:
    """Return two checks for an inclusive range, so reports show which bound was violated."""
    return at_least(low), at_most(high)


def one_of(*allowed: str) -> Check:
    """Require values to match one of ``allowed`` exactly."""
    return Check("isin", lambda value: value.isin(*allowed))


def length_between(min_length: int, max_length: int) -> Check:
    """Require strings to have ``min_length`` to ``max_length`` code points, inclusive."""
    return Check(
        f"str_length({min_length}, {max_length})",
        lambda value: F.length(value).between(min_length, max_length),
    )


@dataclass(frozen=True)
class Field:
    """A column definition. Defaults to a non-nullable string that allows duplicates."""

    name: str
    type: ValueType = TEXT
    checks: tuple[Check, ...] = ()
    nullable: bool = False
    unique: bool = False


@dataclass(frozen=True)
class TableSchema:
    """A table's name and data columns. Undeclared columns fail validation."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in declared order."""
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        """The Spark schema, with all fields nullable since stored data may violate constraints."""
        return StructType(
            [StructField(field.name, field.type.stored_as) for field in self.fields]
        )

    def amended(self, transform: Callable[[Field], Field]) -> TableSchema:
        """Return a copy of this schema with ``transform`` applied to each field."""
        return replace(self, fields=tuple(map(transform, self.fields)))


def table_schema(name: str, *fields: Field) -> TableSchema:
    """Create a table schema from the given fields."""
    return TableSchema(name, fields)


@dataclass(frozen=True)
class Relationship:
    """A foreign key relationship from a child table to a parent table.

    If ``optional`` is set, the child key may be null. Otherwise null is treated as a regular key
    value and must match a null key in the parent.
    """

    name: str
    child: TableSchema
    child_key: str
    parent: TableSchema
    parent_key: str
    optional: bool = False
