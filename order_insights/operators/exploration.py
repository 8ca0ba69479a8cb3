"""A first look at an unknown table: what its columns hold, how they relate and what stands out."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.cells import cell, column, parse_finite_float
from order_insights.functions.display import percent
from order_insights.functions.times import epoch_seconds, parse_time
from order_insights.operators.association import cramers_v, rank_correlations
from order_insights.operators.profiling import (
    HIGH_MISSING_PCT,
    unpivot_tables,
    overview,
)
from order_insights.operators.shaping import (
    stack_rows,
    union_all,
    with_columns_no_pushdown,
)
from order_insights.operators.statistics import describe, value_counts
from order_insights.session import run_in_parallel
from order_insights.sources.storage import materialize, releases_scratch

# A column is numeric or a time if this share of its values can be read as such.
MIN_PARSEABLE_RATIO = 0.9
# A column that is neither is categorical if it has at most this many distinct values per value.
CATEGORICAL_RATIO_THRESHOLD = 0.5
# Numbers and times are cut into this many equally filled bins to be compared with categories.
NUM_BINS = 10

# The levels from which an alert is raised.
CARDINALITY_ALERT = 50
ZEROS_ALERT_PCT = 1.0
IMBALANCE_ALERT = 0.5
CORRELATION_ALERT = 0.5

_BOOLEAN_PATTERN = r"(?i)\A(?:true|false|t|f|yes|no|y|n)\z"
_CODE_PATTERN = r"\A[\w-]++\z"


@releases_scratch
def explore(
    table: DataFrame, facts: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Profile a table as a list of findings about one column or two, in three sections.

    ``kind``
        What each column seems to hold, judged by its values rather than its stored type. The value
        is its number of distinct values.
    ``association``
        Spearman's correlation between numbers and times, and Cramér's V wherever a category is
        involved, with all of its levels. Identifiers and free text take no part.
    ``alert``
        What deserves a closer look, with the measure that raised it.

    A caller that has stored the table's ``column_facts`` or its ``overview`` passes them as
    ``facts`` and ``totals``. Each saves a pass over the table and a shuffle.
    """
    if facts is None:
        counts = value_counts(
            unpivot_tables({"table": table}), ["column_name"], F.col("value")
        )
        facts = materialize(compute_column_stats(table, counts))
    if totals is None:
        totals = overview({"table": table})
    kinds = dict(facts.select("column_name", "kind").collect())
    findings = [
        _format_findings(
            facts, "kind", "column_name", None, F.col("kind"), F.col("n_distinct")
        ),
        _build_column_alerts(facts),
        _build_duplicate_alert(totals),
    ]
    for method, pairs in _compute_associations(table, kinds).items():
        findings.append(_build_pair_findings(pairs, method))
    return union_all(findings).coalesce(1)


def is_timestamp_like(table: DataFrame) -> Column:
    """Whether one of the ``cells`` of ``table`` is stored as a time or spells one."""
    is_stored = (
        F.col("column_name").isin(_get_temporal_columns(table))
        & F.col("value").isNotNull()
    )
    return is_stored | parse_time(F.col("value")).isNotNull()


def cell_to_timestamp(table: DataFrame) -> Column:
    """The time in one of the ``cells`` of ``table``, or null unless it ``reads_as_time``."""
    value = F.col("value")
    is_stored = F.col("column_name").isin(_get_temporal_columns(table))
    return F.when(is_stored, value.try_cast("timestamp_ntz")).otherwise(
        parse_time(value)
    )


def to_numeric_columns(table: DataFrame, kinds: Mapping[str, str]) -> dict[str, Column]:
    """The columns of kind numeric or datetime as numbers, the latter in seconds since 1970."""
    numbers = {}
    for field in table.schema:
        text = cell(field).cast("string")
        if kinds.get(field.name) == "numeric":
            numbers[field.name] = parse_finite_float(text)
        elif kinds.get(field.name) == "datetime":
            is_stored = field.name in _get_temporal_columns(table)
            time = cell(field).cast("timestamp_ntz") if is_stored else parse_time(text)
            numbers[field.name] = epoch_seconds(time)
    return numbers


def compute_column_stats(
    table: DataFrame, counts: DataFrame, *more: Column
) -> DataFrame:
    """Per column: its likely ``kind``, the figures behind that, and any ``more`` aggregates.

    All come from one pass over ``counts``, the ``value_counts`` of the ``cells`` of ``table``.
    """
    value, n_rows = F.col("value"), F.col("n_rows")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_rows).otherwise(0))

    facts = counts.groupBy("column_name").agg(
        F.sum(n_rows).alias("n_rows"),
        F.count(value).alias("n_distinct"),
        rows_where(value.isNotNull()).alias("n_values"),
        rows_where(parse_finite_float(value).isNotNull()).alias("n_numbers"),
        rows_where(parse_finite_float(value) == 0).alias("n_zeros"),
        rows_where(is_timestamp_like(table)).alias("n_times"),
        rows_where(value.rlike(_BOOLEAN_PATTERN)).alias("n_booleans"),
        rows_where(value.rlike(_CODE_PATTERN)).alias("n_codes"),
        F.sum(F.when(value.isNotNull(), n_rows * F.log(n_rows))).alias("concentration"),
        *more,
    )
    n_values = F.col("n_values")
    n_distinct = F.col("n_distinct")
    mostly = MIN_PARSEABLE_RATIO * n_values
    kind = (
        F.when(n_values == 0, "empty")
        .when(n_distinct == 1, "constant")
        .when(F.col("n_booleans") == n_values, "boolean")
        .when(F.col("n_numbers") >= mostly, "numeric")
        .when(F.col("n_times") >= mostly, "datetime")
        .when(n_distinct <= CATEGORICAL_RATIO_THRESHOLD * n_values, "categorical")
        .when(F.col("n_codes") >= mostly, "identifier")
        .otherwise("text")
    )
    return facts.withColumn("kind", kind)


def _get_temporal_columns(table: DataFrame) -> list[str]:
    return [
        name for name, kind in table.dtypes if kind.startswith(("timestamp", "date"))
    ]


def _build_column_alerts(facts: DataFrame) -> DataFrame:
    kind, n_rows, n_values, n_distinct = map(
        F.col, ("kind", "n_rows", "n_values", "n_distinct")
    )
    missing = percent(n_rows - n_values, n_rows)
    zeros = percent(F.col("n_zeros"), n_values)
    unreadable = n_values - F.greatest("n_numbers", "n_times")
    entropy = F.log(n_values) - F.try_divide("concentration", n_values)
    imbalance = 1 - F.try_divide(entropy, F.log(n_distinct))
    alerts = [
        ("missing_pct", missing > HIGH_MISSING_PCT, missing),
        ("constant", n_distinct == 1, n_distinct),
        ("unique", n_distinct == n_rows, n_distinct),
        ("zeros_pct", (kind == "numeric") & (zeros >= ZEROS_ALERT_PCT), zeros),
        (
            "unreadable_values",
            kind.isin("numeric", "datetime") & (unreadable > 0),
            unreadable,
        ),
        (
            "high_cardinality",
            kind.isin("categorical", "identifier", "text")
            & (n_distinct > CARDINALITY_ALERT),
            n_distinct,
        ),
        (
            "imbalance",
            kind.isin("categorical", "boolean") & (imbalance >= IMBALANCE_ALERT),
            imbalance,
        ),
    ]
    rows = [(name, raised, measure.cast("double")) for name, raised, measure in alerts]
    raised = facts.select(
        "column_name", stack_rows(["alert", "raised", "measure"], rows)
    ).filter("raised")
    return _format_findings(
        raised, "alert", "column_name", None, F.col("alert"), F.col("measure")
    )


def _build_duplicate_alert(totals: DataFrame) -> DataFrame:
    duplicates = F.col("duplicate_rows")
    repeating = totals.filter(duplicates > 0)
    return _format_findings(
        repeating, "alert", None, None, F.lit("duplicate_rows"), duplicates
    )


def _build_pair_findings(pairs: DataFrame, method: str) -> DataFrame:
    """Each pair's association, and an alert if it is strong."""
    strength = F.col("correlation")
    is_strong = F.abs(strength) >= CORRELATION_ALERT
    rows = [("association", method, True), ("alert", "high_correlation", is_strong)]
    found = pairs.select("*", stack_rows(["section", "finding", "holds"], rows)).filter(
        "holds"
    )
    return _format_findings(
        found, F.col("section"), "column_a", "column_b", F.col("finding"), strength
    )


def _compute_associations(
    table: DataFrame, kinds: Mapping[str, str]
) -> dict[str, DataFrame]:
    ordered = to_numeric_columns(table, kinds)
    nominal = [
        name for name in table.columns if kinds.get(name) in ("categorical", "boolean")
    ]
    compared = [name for name in table.columns if name in ordered or name in nominal]
    if len(compared) < 2:
        return {}

    values = materialize(
        with_columns_no_pushdown(table, ordered).select(*map(column, compared))
    )
    numbers = values.drop(*nominal)
    methods = {}
    if len(ordered) > 1:
        methods["spearman"] = lambda: rank_correlations(numbers)
    if nominal:
        mixed = [pair for pair in combinations(compared, 2) if set(pair) & set(nominal)]
        methods["cramers_v"] = lambda: cramers_v(
            values.withColumns(_build_quantile_bins(numbers)), mixed
        )
    return dict(
        zip(
            methods,
            run_in_parallel(lambda method: materialize(method()), methods.values()),
        )
    )


def _build_quantile_bins(numbers: DataFrame) -> dict[str, Column]:
    """Per column, the expression that gives a value's quantile bin."""
    if not numbers.columns:
        return {}
    edges = {f"edge_{place}": place / NUM_BINS for place in range(1, NUM_BINS)}
    return {
        row.column_name: sum(
            (column(row.column_name) > row[edge]).cast("int") for edge in edges
        )
        for row in describe(
            unpivot_tables({"table": numbers}, "double"), ["column_name"], edges
        ).collect()
    }


def _format_findings(
    rows: DataFrame,
    section: Column | str,
    subject: str | None,
    other: str | None,
    finding: Column,
    value: Column,
) -> DataFrame:
    nothing = F.lit(None).cast("string")
    return rows.select(
        F.lit(section).alias("section"),
        (F.col(subject) if subject else nothing).alias("column_name"),
        (F.col(other) if other else nothing).alias("other_column"),
        finding.alias("finding"),
        value.cast("double").alias("value"),
    )
