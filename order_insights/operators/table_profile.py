"""Build the full profile of a table that has no declared schema."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from order_insights.functions.cells import (
    cell,
    column,
    parse_finite_float,
    parse_integer,
)
from order_insights.functions.times import epoch_seconds
from order_insights.operators import profiling
from order_insights.operators.exploration import (
    CATEGORICAL_RATIO_THRESHOLD,
    MIN_PARSEABLE_RATIO,
    to_numeric_columns,
    cell_to_timestamp,
    compute_column_stats,
    explore,
)
from order_insights.operators.shaping import (
    materialize_as_literals,
    create_literal_df,
    with_columns_no_pushdown,
)
from order_insights.operators.statistics import compute_histogram, value_counts
from order_insights.sources.storage import materialize, releases_scratch

HISTOGRAM_BINS = 50

_HISTOGRAM_SCHEMA = "column_name string, bin_no int, lower_edge double, n_values bigint"


class ValueCounts(NamedTuple):
    """Row counts per column and value (``counts``) and per-column statistics (``facts``)."""

    counts: DataFrame
    facts: DataFrame


def get_section_builders(
    table_name: str, table: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each profile section. Nested columns are profiled as strings.

    Value counts and duplicate row counts are computed once and shared across sections.
    """

    def with_table_name(df: DataFrame) -> DataFrame:
        return df.select(F.lit(table_name).alias("table_name"), "*")

    nested_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    table = table.withColumns(
        {name: column(name).cast("string") for name in nested_cols}
    )
    string_df = table.withColumns(
        {field.name: cell(field).cast("string") for field in table.schema}
    )
    counted = count_values(table)
    column_profiles = column_kinds(table, counted)
    overview = materialize_as_literals(profiling.overview({table_name: table}))

    def build_histograms() -> DataFrame:
        numeric_cols = to_numeric_columns(
            table, dict(column_profiles.select("column_name", "kind").collect())
        )
        if not numeric_cols:
            return create_literal_df(table.sparkSession, _HISTOGRAM_SCHEMA)
        numeric_df = with_columns_no_pushdown(table, numeric_cols).select(
            *map(column, numeric_cols)
        )
        unpivoted = profiling.unpivot_tables({table_name: numeric_df}, "double")
        ranges = _get_column_ranges(
            counted.facts.filter(F.col("column_name").isin(*numeric_cols))
        )
        return compute_histogram(unpivoted, "column_name", HISTOGRAM_BINS, ranges)

    return {
        "columns": lambda: with_table_name(column_profiles).coalesce(1),
        "overview": lambda: overview,
        "top_values": lambda: profiling.top_values(
            {table_name: string_df},
            counts=with_table_name(counted.counts),
            totals=with_table_name(counted.facts),
        ),
        "text_lengths": lambda: profiling.text_lengths({table_name: string_df}),
        "histograms": build_histograms,
        "missing_patterns": lambda: profiling.missing_patterns({table_name: table}),
        "findings": lambda: explore(
            table, counted.facts.filter(F.col("n_rows") > 0), overview
        ),
    }


def count_values(table: DataFrame) -> ValueCounts:
    """Materialize value counts for all columns and derive column statistics in one pass over them."""
    value, n_rows = F.col("value"), F.col("n_rows")
    number = parse_finite_float(value)
    timestamp = cell_to_timestamp(table)
    counts = materialize(
        value_counts(profiling.unpivot_tables({"table": table}), ["column_name"], value)
    )
    # Add a zero count per column so that an empty table's columns still appear in the result.
    zero_counts = [(name, None, 0) for name in table.columns]
    column_stats = compute_column_stats(
        table,
        counts.union(create_literal_df(table.sparkSession, counts.schema, zero_counts)),
        F.max(F.when(value.isNotNull(), n_rows).otherwise(0)).alias("top_count"),
        F.bool_or(value != _normalize_numeric_text(value)).alias(
            "has_unusual_spelling"
        ),
        F.min(number).alias("min_number"),
        F.sum(number * n_rows).alias("sum_number"),
        F.max(number).alias("max_number"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
    )
    return ValueCounts(counts, materialize_as_literals(column_stats))


@releases_scratch
def column_kinds(table: DataFrame, counted: ValueCounts | None = None) -> DataFrame:
    """Return each column's inferred kind, exact counts, numeric range and mean, and three flags.

    The kind is the first match among ``empty``, ``numeric`` (all values are finite numbers),
    ``datetime`` (nearly all are timestamps), ``categorical`` (low cardinality) and ``text``.
    Numeric columns are compared by value, so 1 and 1.0 are equal. Pass precomputed value counts as
    ``counted`` to avoid scanning the table.
    """
    column_stats = _with_normalized_counts(*(counted or count_values(table)))
    n_rows, n_values, n_distinct = map(F.col, ("n_rows", "n_values", "n_distinct"))
    n_missing = n_rows - n_values
    kind = (
        F.when(n_values == 0, "empty")
        .when(_is_numeric(), "numeric")
        .when(F.col("n_times") / n_values >= MIN_PARSEABLE_RATIO, "datetime")
        .when(n_distinct <= CATEGORICAL_RATIO_THRESHOLD * n_values, "categorical")
        .otherwise("text")
    )
    measures = {
        "min_number": F.col("min_number"),
        "mean_number": F.try_divide("sum_number", n_values),
        "max_number": F.col("max_number"),
    }
    return materialize_as_literals(
        column_stats.select(
            "column_name",
            kind.alias("kind"),
            n_rows,
            n_missing.alias("n_missing"),
            n_distinct,
            "top_count",
            *(
                F.when(_is_numeric(), measure).alias(name)
                for name, measure in measures.items()
            ),
            *profiling.build_column_flags(n_rows, n_missing, n_distinct),
        )
    )


def _is_numeric() -> Column:
    return F.col("n_numbers") == F.col("n_values")


def _normalize_numeric_text(text: Column) -> Column:
    """Return the canonical form of a numeric string, or null if it is not a finite number."""
    number = parse_finite_float(text)
    # Parse as an integer first, since doubles lose precision on large integers.
    normalized = F.coalesce(parse_integer(text).cast("string"), number.cast("string"))
    return F.when(number.isNotNull(), normalized)


def _with_normalized_counts(counts: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Recompute ``n_distinct`` and ``top_count`` by numeric value where number formats may vary."""
    affected = column_stats.filter(_is_numeric() & F.col("has_unusual_spelling"))
    affected_cols = [
        row.column_name for row in affected.select("column_name").collect()
    ]
    if not affected_cols:
        return column_stats
    normalized_counts = (
        counts.filter(
            F.col("column_name").isin(affected_cols) & F.col("value").isNotNull()
        )
        .groupBy("column_name", _normalize_numeric_text(F.col("value")))
        .agg(F.sum("n_rows").alias("copies"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("merged_n_distinct"),
            F.max("copies").alias("merged_top_count"),
        )
    )
    return column_stats.join(normalized_counts, "column_name", "left").withColumns(
        {
            name: F.coalesce(f"merged_{name}", name)
            for name in ("n_distinct", "top_count")
        }
    )


def _get_column_ranges(column_stats: DataFrame) -> DataFrame:
    """Return ``low`` and ``high`` for numeric and time columns, in ``to_numeric_columns`` units."""

    def get_bound(prefix: str) -> Column:
        seconds = epoch_seconds(F.col(f"{prefix}_time"))
        return F.when(_is_numeric(), F.col(f"{prefix}_number")).otherwise(seconds)

    return column_stats.select(
        "column_name", get_bound("min").alias("low"), get_bound("max").alias("high")
    )
