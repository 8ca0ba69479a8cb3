"""Percentage, rounding and label formatting helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def two_decimals(value: Column) -> Column:
    """Round a float to two decimals using half-even rounding, matching NumPy and pandas."""
    return F.rint(value * 100) / 100


def ratio_to_two_decimals(numerator: Column, denominator: Column) -> Column:
    """Round a ratio of counts to two decimals using half-even rounding.

    Scaling before dividing avoids floating-point error on exact ties, such as 203 / 200.
    """
    return F.rint(F.try_divide(numerator * 100.0, denominator)) / 100


def group_count_label(name: Column, count: Column) -> Column:
    """Build an axis label with the group name above its count, formatted as ``(n=12.345)``."""
    formatted_count = F.translate(F.format_number(count, 0), ",", ".")
    return F.concat(name, F.lit("\n(n="), formatted_count, F.lit(")"))
