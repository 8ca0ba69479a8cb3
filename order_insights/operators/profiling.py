"""Data profiling for flat tables. Functions take tables keyed by name and union the results."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from order_insights.functions.cells import cell, column, finite_or_null
from order_insights.functions.display import percent
from order_insights.operators.joins import join_lookup
from order_insights.operators.shaping import create_literal_df, stack_rows, union_all
from order_insights.operators.statistics import describe, value_counts

Tables = Mapping[str, DataFrame]

COLUMN = ["table_name", "column_name"]

# Columns with more than this percentage of missing values are flagged.
HIGH_MISSING_PCT = 1

# 2**14 registers give the HyperLogLog sketch a standard error below 1%.
SKETCH_BITS = 14


def select_columns_by_type(
    tables: Tables, data_type: type[DataType]
) -> dict[str, DataFrame]:
    """Select the columns of ``data_type`` from each table, omitting tables that have none."""
    columns_by_table = {
        name: [
            column(field.name)
            for field in df.schema
            if isinstance(field.dataType, data_type)
        ]
        for name, df in tables.items()
    }
    return {
        name: tables[name].select(*columns)
        for name, columns in columns_by_table.items()
        if columns
    }


def unpivot_tables(tables: Tables, value_type: str = "string") -> DataFrame:
    """Unpivot to one row per cell with its table, column and ``value`` (null if missing)."""

    def unpivot(df: DataFrame) -> DataFrame:
        rows = [(field.name, cell(field).cast(value_type)) for field in df.schema]
        return df.select(stack_rows(["column_name", "value"], rows))

    return _profile_tables(tables, unpivot)


def overview(tables: Tables) -> DataFrame:
    """Summarize each table's shape, missing cells and duplicate rows."""

    def summarize(df: DataFrame) -> DataFrame:
        columns = [cell(field).alias(field.name) for field in df.schema]
        distinct_rows = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
        nulls_per_row = reduce(
            operator.add, (column(name).isNull().cast("int") for name in df.columns)
        )
        n_rows = F.zeroifnull(F.sum("_copies"))
        n_missing = F.zeroifnull(F.sum(nulls_per_row * F.col("_copies")))
        n_duplicates = n_rows - F.count("*")
        return distinct_rows.agg(
            n_rows.alias("n_rows"),
            F.lit(len(columns)).alias("n_columns"),
            n_missing.alias("missing_cells"),
            percent(n_missing, n_rows * len(columns)).alias("missing_pct"),
            n_duplicates.alias("duplicate_rows"),
            percent(n_duplicates, n_rows).alias("duplicate_pct"),
        )

    return _profile_tables(tables, summarize)


def column_summary(tables: Tables) -> DataFrame:
    """Summarize each column's type, missing and distinct counts, and range.

    The result also includes the flags from ``build_column_flags``.
    """
    value, n_rows = F.col("value"), F.col("n_rows")
    cardinality_stats = (
        value_counts(unpivot_tables(tables).filter(value.isNotNull()), COLUMN, value)
        .groupBy(*COLUMN)
        .agg(
            F.count("*").alias("n_distinct"), F.count_if(n_rows == 1).alias("n_single")
        )
    )
    column_stats = _aggregate_per_column(
        tables,
        lambda col: {
            "data_type": F.typeof(F.min(col)),
            "n_rows": F.count("*"),
            "n_missing": F.count_if(col.isNull()),
            "min_value": F.min(col).cast("string"),
            "max_value": F.max(col).cast("string"),
        },
    )
    n_distinct = F.zeroifnull("n_distinct")
    return column_stats.join(cardinality_stats, COLUMN, "left").select(
        *COLUMN,
        "data_type",
        "n_rows",
        "n_missing",
        percent(F.col("n_missing"), n_rows).alias("missing_pct"),
        n_distinct.alias("n_distinct"),
        F.zeroifnull("n_single").alias("n_single"),
        "min_value",
        "max_value",
        *build_column_flags(n_rows, F.col("n_missing"), n_distinct),
    )


def build_column_flags(
    n_rows: Column, n_missing: Column, n_distinct: Column
) -> list[Column]:
    """Build flags for constant columns, candidate keys and columns with a high missing rate."""
    return [
        (n_distinct == 1).alias("is_constant"),
        ((n_rows > 0) & (n_distinct == n_rows)).alias("is_unique"),
        (100 * n_missing > HIGH_MISSING_PCT * n_rows).alias("is_high_missing"),
    ]


def compute_control_totals(tables: Tables, row_id: str) -> DataFrame:
    """Compute control totals per string or numeric column to reconcile a load with its source.

    ``control_total`` sums string lengths or finite absolute values. ``position_total`` weights
    them by ``row_id``, so it also detects reordered rows.
    """

    def build_totals_struct(df: DataFrame, field: StructField) -> Column:
        col = cell(field)
        is_string = isinstance(field.dataType, StringType)
        magnitude = finite_or_null(
            F.abs((F.length(col) if is_string else col).cast("double"))
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(col.isNull()).alias("n_missing"),
            F.zeroifnull(F.sum(magnitude)).alias("control_total"),
            F.zeroifnull(F.sum(magnitude * df[row_id])).alias("position_total"),
        )

    def aggregate_table(df: DataFrame) -> DataFrame:
        column_structs = [
            build_totals_struct(df, field)
            for field in df.schema
            if field.name != row_id
        ]
        return df.agg(F.array(*column_structs).alias("columns")).select(
            F.inline("columns")
        )

    return _profile_tables(tables, aggregate_table)


def summarize_numeric_columns(tables: Tables) -> DataFrame:
    """Compute counts, mean, standard deviation, range and exact quartiles per numeric column."""
    numeric_tables = select_columns_by_type(tables, NumericType)
    stats_df = describe(unpivot_tables(numeric_tables, "double"), COLUMN)
    column_keys = [
        (table_name, col_name)
        for table_name, df in numeric_tables.items()
        for col_name in df.columns
    ]
    columns_df = create_literal_df(
        stats_df.sparkSession, stats_df.select(*COLUMN).schema, column_keys
    )
    count_cols = [name for name in stats_df.columns if name.startswith("n_")]
    return columns_df.join(stats_df, COLUMN, "left").fillna(0, count_cols)


def top_values(
    tables: Tables,
    count: int = 10,
    counts: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return each string column's most frequent values and their share of its non-null values.

    Pass precomputed ``value_counts`` as ``counts``, or per-column ``n_values`` as ``totals``.
    Each saves one scan of the tables.
    """
    string_tables = select_columns_by_type(tables, StringType)
    if counts is None:
        counts = value_counts(unpivot_tables(string_tables), COLUMN, F.col("value"))
    if totals is None:
        totals = _aggregate_per_column(
            string_tables, lambda col: {"n_values": F.count(col)}
        )
    # Spark applies the rank limit in every partition first, so only candidates are shuffled.
    frequency_window = Window.partitionBy(*COLUMN).orderBy(F.desc("n_rows"), "value")
    non_null_counts = counts.dropna(subset="value")
    ranked_df = non_null_counts.withColumn(
        "value_rank", F.row_number().over(frequency_window)
    )
    return (
        ranked_df.filter(F.col("value_rank") <= count)
        .join(totals.select(*COLUMN, "n_values"), COLUMN)
        .select(
            *COLUMN,
            "value_rank",
            F.col("value").alias("value_text"),
            "n_rows",
            percent(F.col("n_rows"), F.col("n_values")).alias("share_pct"),
        )
    )


def text_lengths(tables: Tables) -> DataFrame:
    """Profile string columns: lengths in code points, and empty, space-padded and non-ASCII counts."""

    def build_aggregates(col: Column) -> dict[str, Column]:
        length = F.length(col)
        return {
            "n_values": F.count(col),
            "min_length": F.min(length),
            "mean_length": F.avg(length),
            "max_length": F.max(length),
            "n_empty": F.count_if(length == 0),
            "n_padded": F.count_if(col.startswith(" ") | col.endswith(" ")),
            "n_non_ascii": F.count_if(F.octet_length(col) > length),
        }

    return _aggregate_per_column(
        select_columns_by_type(tables, StringType), build_aggregates
    )


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return non-null and approximate distinct counts per column. Only sketches are shuffled."""

    def build_aggregates(col: Column) -> dict[str, Column]:
        # Hash the values first: the sketch does not support floats and ignores empty strings.
        sketch = F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), SKETCH_BITS)
        n_values = F.count(col)
        return {
            "n_values": n_values,
            "approx_distinct": F.least(F.hll_sketch_estimate(sketch), n_values),
        }

    return _aggregate_per_column(tables, build_aggregates)


def find_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the column's non-null values.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives,
    and a second pass counts only those. The column's other values are never shuffled.
    """
    key_values = df.select(column(key).cast("string").alias("key_value")).dropna()
    sketch = key_values.freqItems(["key_value"], min_share / 2)
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("key_value"))
    tagged_df = join_lookup(
        key_values,
        F.broadcast(candidates.withColumn("candidate", F.col("key_value"))),
        "key_value",
    )
    counts = tagged_df.groupBy(F.col("candidate").alias("key_value")).agg(
        F.count("*").alias("approx_rows")
    )
    summary_df = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("counts"),
        F.sum("approx_rows").alias("n_values"),
    )
    counts_with_total = summary_df.select(
        F.lit(key).alias("column_name"), F.inline("counts"), "n_values"
    )
    return counts_with_total.dropna().filter(
        F.col("approx_rows") / F.col("n_values") >= min_share
    )


def missing_patterns(tables: Tables) -> DataFrame:
    """Count rows per missingness ``pattern``, with one digit per column (1 missing, 0 present)."""

    def count_patterns(df: DataFrame) -> DataFrame:
        null_flags = [
            F.when(cell(field).isNull(), "1").otherwise("0") for field in df.schema
        ]
        return df.groupBy(F.concat(*null_flags).alias("pattern")).agg(
            F.count("*").alias("n_rows")
        )

    total_rows = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return _profile_tables(tables, count_patterns).withColumn(
        "share_pct", percent(F.col("n_rows"), total_rows)
    )


def compute_missing_correlation(tables: Tables) -> DataFrame:
    """Compute the Pearson correlation of missingness for each pair of columns in a table."""

    def build_column_pairs(df: DataFrame) -> DataFrame:
        null_flags = [cell(field).isNull().alias(field.name) for field in df.schema]
        patterns = df.groupBy(*null_flags).agg(F.count("*").alias("_rows"))
        # Add a zero-count pattern so an empty table's column pairs still appear in the result.
        placeholder_df = create_literal_df(
            df.sparkSession, patterns.schema, [[False] * len(null_flags) + [0]]
        )
        rows = [(a, b, column(a), column(b)) for a, b in combinations(df.columns, 2)]
        return patterns.union(placeholder_df).select(
            stack_rows(["column_a", "column_b", "a", "b"], rows), "_rows"
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    a, b = F.col("a"), F.col("b")
    both, only_a, only_b, neither = (
        count_rows_where(condition).cast("double")
        for condition in (a & b, a & ~b, ~a & b, ~a & ~b)
    )
    marginal_product = (
        (both + only_a) * (only_b + neither) * (both + only_b) * (only_a + neither)
    )
    return (
        _profile_tables(tables, build_column_pairs)
        .groupBy("table_name", "column_a", "column_b")
        .agg(
            count_rows_where(a & b).alias("both_missing"),
            F.try_divide(
                both * neither - only_a * only_b, F.sqrt(marginal_product)
            ).alias("correlation"),
        )
    )


def _profile_tables(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _aggregate_per_column(
    tables: Tables, build_aggregates: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute the same aggregates for every column in one pass per table, as one row per column."""

    def aggregate_table(df: DataFrame) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                *(
                    expr.alias(name)
                    for name, expr in build_aggregates(cell(field)).items()
                ),
            )
            for field in df.schema
        ]
        return df.agg(F.array(*column_structs).alias("columns")).select(
            F.inline("columns")
        )

    return _profile_tables(tables, aggregate_table)
