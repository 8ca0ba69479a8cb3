"""DataFrame reshaping helpers for stacking, merging and replacing rows and columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.functions.cells import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def merge_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with disjoint columns into one row."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def stack_rows(names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Build a ``stack`` generator expanding each input row into ``rows`` of columns or literals."""
    rows = list(rows)
    return F.stack(F.lit(len(rows)), *map(F.lit, chain.from_iterable(rows))).alias(
        *names
    )


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from rows known at planning time, such as per-column metadata."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    seed = spark.range(1 if rows else 0, numPartitions=1)
    stacked = seed.select(stack_rows(struct.names, rows or [[None] * len(struct)]))
    return stacked.select(
        *(column(field.name).cast(field.dataType) for field in struct)
    )


def materialize_as_literals(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame to the driver and rebuild it, so reuse never rescans the source."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parsed
    column used in a filter is parsed again for every reference. Wrapping the expressions in a
    generator prevents this. Filters on other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    temp_names = {name: f"_once_{position}" for position, name in enumerate(columns)}
    computed = df.select(
        "*", stack_rows(list(temp_names.values()), [list(columns.values())])
    )
    renamed = computed.withColumns(
        {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    )
    return renamed.drop(*temp_names.values())


def override_cells(
    table: DataFrame, row_id: str, overrides: Mapping[tuple[int, str], object]
) -> DataFrame:
    """Apply manual corrections to ``table``, given as ``{(row, column): value}``."""
    corrected: dict[str, Column] = {}
    for (row, name), value in overrides.items():
        replacement = F.lit(value).cast(table.schema[name].dataType)
        fallback = corrected.get(name, column(name))
        corrected[name] = F.when(column(row_id) == row, replacement).otherwise(fallback)
    return table.withColumns(corrected)
