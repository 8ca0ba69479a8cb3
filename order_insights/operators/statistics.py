"""Exact and approximate statistics for long-format data: group keys plus a ``value`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.cells import finite_or_null
from order_insights.operators.joins import join_lookup
from order_insights.operators.ordering import with_running_totals
from order_insights.sources.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_BRACKET_MARGIN = 3 / SKETCH_ACCURACY


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count rows per group and value, including nulls."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("n_rows"))


def describe(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, range and exact quantiles per group.

    Quantiles are linearly interpolated. Spark's exact ``percentile`` collects a group's distinct
    values in one task, and sorting shuffles them all. Instead, a first pass brackets each quantile
    with a sketch. A second pass keeps only the values inside the brackets (about 0.1%) and reduces
    the rest to counts.

    ``df`` is read twice and must not change between passes. Nulls count only toward ``n_missing``.
    """
    value = F.col("value")
    margins = (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    edges = [
        min(max(quantile + margin, 0.0), 1.0)
        for quantile in sorted(quantiles.values())
        for margin in margins
    ]
    summary = materialize(
        df.groupBy(*keys).agg(
            approximate_quantile(value, edges).alias("_edges"),
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_if(value == 0).alias("n_zero"),
            F.count_if(value < 0).alias("n_negative"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )

    bracketed = join_lookup(
        df.filter(value.isNotNull()), summary, keys, match_null=True
    )
    counts = (
        bracketed.withColumn("_level", _level(len(quantiles)))
        .groupBy(*keys, "_level", (F.col("_level") != value).alias("_between"))
        .agg(F.count("*").alias("_rows"))
    )
    ranked = with_running_totals(
        counts, keys, ["_level", "_between"], {"_rank": F.col("_rows")}
    )
    exact_quantiles = ranked.groupBy(*keys).agg(
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
    leading_cols = summary.drop("_edges", "max_value").columns
    return join_lookup(summary, exact_quantiles, keys, match_null=True).select(
        *leading_cols, *quantiles, "max_value"
    )


def approximate_quantile(
    value: Column | str, quantile: float | Sequence[float]
) -> Column:
    """Return an aggregate estimating one or more quantiles with a bounded-size, mergeable sketch."""
    return F.percentile_approx(value, quantile, SKETCH_ACCURACY)


def compute_histogram(
    df: DataFrame, key: str, bins: int, ranges: DataFrame | None = None
) -> DataFrame:
    """Count the finite values of each ``key`` in equal-width bins from its minimum to its maximum.

    Empty bins are included. The maximum falls in the last bin, and a constant group has one bin.
    Pass ``ranges`` with each key's finite ``low`` and ``high`` to skip the first of two passes.
    """
    value = F.col("value")
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    finite_values = df.filter(finite_or_null(value).isNotNull())
    if ranges is None:
        ranges = materialize(
            finite_values.groupBy(key).agg(
                F.min(value).alias("low"), F.max(value).alias("high")
            )
        )
    last_bin = F.when(range_width > 0, bins - 1).otherwise(0)
    bin_no = F.floor(
        F.least(F.try_divide((value - low) * bins, range_width), last_bin)
    ).cast("int")
    bin_counts = (
        join_lookup(finite_values, ranges, key)
        .groupBy(key, bin_no.alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(0), last_bin)))
    return all_bins.join(bin_counts, [key, "bin_no"], "left").select(
        key,
        "bin_no",
        (low + F.col("bin_no") * range_width / bins).alias("lower_edge"),
        F.zeroifnull("count").alias("n_values"),
    )


def _level(n_brackets: int) -> Column:
    """Keep values inside a bracket; map others to the preceding bracket's upper bound, or -inf."""
    value, edges = F.col("value"), F.col("_edges")
    # Keep all values in small groups, where a bracket may miss the two values to interpolate.
    level = F.when(F.col("n_values") < SKETCH_ACCURACY, value)
    previous_end = F.lit(float("-inf"))
    for bracket in range(n_brackets):
        start = edges[2 * bracket]
        end = edges[2 * bracket + 1]
        level = level.when(value < start, previous_end).when(value <= end, value)
        previous_end = end
    return level.otherwise(previous_end)


def _interpolate_quantile(quantile: float) -> Column:
    """Return an aggregate that interpolates a quantile from cumulative counts.

    Each row covers the zero-based positions ``[_rank - _rows, _rank)``.
    """
    position = quantile * (F.col("_rank_total") - 1)
    bracket_error = F.raise_error(
        "A quantile left its bracket: the input changed between two passes"
    )
    value = F.when(F.col("_between"), bracket_error).otherwise(F.col("_level"))

    def value_at(index: Column) -> Column:
        in_range = (F.col("_rank") - F.col("_rows") <= index) & (index < F.col("_rank"))
        return F.max(F.when(in_range, value))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
