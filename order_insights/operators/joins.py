"""Joins that preserve the grain of the left side and tolerate skew in its keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.errors import GrainError
from order_insights.functions.cells import all_of, column


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    match_null: bool = False,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a ``lookup_df`` with one row per key.

    No broadcast hint is applied: Spark broadcasts ``lookup_df`` if it is small enough. Otherwise
    both sides are shuffled and adaptive query execution (AQE) splits skewed partitions, including
    those of null keys, across tasks. AQE only does so when the join reads both shuffles directly,
    which is not the case for a plain equi-join to a table grouped by the same key. The null-safe
    comparison forces dedicated shuffles for the join, regardless of the surrounding plan.
    """
    aliases = {
        name: f"_key_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    if not match_null:
        lookup_df = lookup_df.filter(
            all_of(column(name).isNotNull() for name in aliases)
        )
    join_condition = all_of(
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def first_per_key(
    df: DataFrame, key: str, order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row by ``order_by`` for each non-null key."""
    return _select_row_per_key(df, key, F.min_by(F.struct(*columns), order_by))


def last_per_key(
    df: DataFrame, key: str, order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the last row by ``order_by`` for each non-null key."""
    return _select_row_per_key(df, key, F.max_by(F.struct(*columns), order_by))


def compute_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows`` and ``repeated_rows`` (rows after the first of each key).

    Null is treated as a key value.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0))
    return key_counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("repeated_rows")
    )


def require_unique(df: DataFrame, key: str, table_name: str) -> int:
    """Return the row count, or raise ``GrainError`` on duplicate keys. Reads only ``key``."""
    stats = compute_key_stats(df, key).first()
    if stats.repeated_rows:
        raise GrainError(
            f"{key} must be unique in {table_name}, but {stats.repeated_rows} row(s) repeat"
        )
    return stats.n_rows


def require_grain(df: DataFrame, key: str, expected_rows: int, table_name: str) -> None:
    """Raise ``GrainError`` unless ``df`` is unique on ``key`` and has ``expected_rows`` rows."""
    n_rows = require_unique(df, key, table_name)
    if n_rows != expected_rows:
        raise GrainError(f"{table_name} has {n_rows} rows instead of {expected_rows}")


def join_many_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Null-safe left join that raises on duplicate keys in ``right``, even unmatched ones."""
    require_unique(right, key, "the right side of the join")
    return join_lookup(left, right, key, match_null=True)


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Null-safe left join that raises on duplicate keys on either side."""
    require_unique(left, key, "the left side of the join")
    return join_many_to_one(left, right, key)


def _select_row_per_key(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    deduplicated_df = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(agg_expr.alias("_row"))
    )
    return deduplicated_df.select(key, "_row.*")
