"""Running totals and ranks for groups that are too large for one task.

A window function sorts each group in a single task. Here the rows are instead range-partitioned
into partitions of roughly equal size, regardless of group skew. Each partition is summed
independently and then offset by the group's total from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from order_insights.operators.joins import join_lookup
from order_insights.sources.storage import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add running totals of ``value_exprs``, grouped by ``keys`` and sorted by ``order_by``.

    Each name in ``value_exprs`` adds two columns: ``name``, the running total including the current
    row, and ``name_total``, the group total. Values must not be null. Rows that tie on ``order_by``
    stay in one partition in nondeterministic order, so add a tie-breaker or pre-aggregate them.
    """
    # Range boundaries are sampled, so materialize the partitions before relying on their ids.
    partitioned_df = materialize(
        df.withColumns(dict(value_exprs))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )

    partition_cols = ["_slice", *keys]
    partition_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {}
    for name in value_exprs:
        sum_exprs[name] = F.sum(name).over(running_window) + F.zeroifnull(
            f"_before_{name}"
        )
        sum_exprs[f"{name}_total"] = F.coalesce(
            f"_total_{name}", F.sum(name).over(full_window)
        )

    offsets = F.broadcast(
        _compute_partition_offsets(partitioned_df, keys, list(value_exprs))
    )
    passthrough_cols = [name for name in df.columns if name not in sum_exprs]
    # Repartition by id: hashing would assign several ranges to some tasks and none to others.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = join_lookup(
        partitioned_df.repartitionById(n_partitions, "_slice"),
        offsets,
        partition_cols,
        match_null=True,
    )
    return joined_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in sum_exprs.items())
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col`` and the group size as ``<rank_col>_total``."""
    return with_running_totals(df, keys, order_by, {rank_col: F.lit(1)})


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based ``rank_col`` as the first column."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute running-total offsets and group totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """
    partial_sums = partitioned_df.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_sums.select(
        "_slice",
        *keys,
        F.count("*").over(full_window).alias("_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in value_cols),
    ).filter(F.col("_slices") > 1)
