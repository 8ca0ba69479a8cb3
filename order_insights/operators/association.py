"""Pairwise measures of association between the columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.functions.cells import column, nan_to_null
from order_insights.operators.joins import join_lookup
from order_insights.operators.ordering import with_running_totals
from order_insights.operators.shaping import stack_rows
from order_insights.sources.storage import materialize, releases_scratch

PAIR = ["column_a", "column_b"]


@releases_scratch
def rank_correlations(table: DataFrame) -> DataFrame:
    """Compute Spearman's correlation for each pair of columns, using pairwise-complete rows.

    All columns must be numeric. A value's rank depends on the paired column, whose missing values
    determine which rows are included. Each distinct value therefore gets one rank per paired
    column, and each cell looks up these ranks once instead of being ranked once per pair.
    """
    col_ids = [f"_{index}" for index in range(len(table.columns))]
    df = table.select(
        *(nan_to_null(column(name).cast("double")) for name in table.columns)
    )
    # Materialize to keep row IDs stable, since a recomputed task could assign different ones.
    df = materialize(
        df.toDF(*col_ids).withColumn("row_id", F.monotonically_increasing_id())
    )
    ranks = materialize(_compute_centred_ranks(df, col_ids))
    df = _collect_ranks_per_row(df, col_ids, ranks)

    pair_structs = []
    for (i, name_a), (j, name_b) in combinations(enumerate(table.columns), 2):
        a = F.col(f"ranks_{i}")[j]
        b = F.col(f"ranks_{j}")[i]
        is_complete = a.isNotNull() & b.isNotNull()
        denominator = F.sqrt(
            F.sum(F.when(is_complete, a * a)) * F.sum(F.when(is_complete, b * b))
        )
        pair_structs.append(
            F.struct(
                F.lit(name_a).alias("column_a"),
                F.lit(name_b).alias("column_b"),
                F.count_if(is_complete).alias("n_rows"),
                F.try_divide(F.sum(a * b), denominator).alias("correlation"),
            )
        )
    return df.agg(F.array(*pair_structs).alias("pairs")).select(F.inline("pairs"))


def cramers_v(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Cramer's V, from 0 (independent) to 1, for pairs of columns of any cardinality.

    Null is treated as a separate level. Bergsma's (2013) bias correction is applied to avoid
    overestimating association in small samples. The result is null if a column has only one level.

    ``df`` is scanned twice and must return the same rows each time.
    """
    col_ids = {
        name: index
        for index, name in enumerate(dict.fromkeys(chain.from_iterable(pairs)))
    }
    str_cols = {name: column(name).cast("string") for name in col_ids}
    # Every pair includes all rows, so a column's marginal counts are the same across pairs.
    cells = df.select(
        stack_rows(["slot", "b"], [(col_ids[c], str_cols[c]) for c in col_ids])
    )
    marginals = materialize(
        cells.groupBy("slot", "b").agg(F.count("*").alias("margin_b"))
    )
    n_levels_by_id = dict(marginals.groupBy("slot").count().collect())
    n_levels = {name: n_levels_by_id.get(col_id, 0) for name, col_id in col_ids.items()}

    # V is symmetric, so use the lower-cardinality column as ``a`` for fewer groups after the join.
    sorted_pairs = [sorted(pair, key=n_levels.get) for pair in pairs]
    group_keys = ["pair", "a", "slot", "b"]
    pair_rows = [
        (i, str_cols[a], col_ids[b], str_cols[b])
        for i, (a, b) in enumerate(sorted_pairs)
    ]
    observed_counts = (
        df.select(stack_rows(group_keys, pair_rows)).groupBy(*group_keys).count()
    )
    count = F.col("count").cast("double")
    phi2_terms = (
        join_lookup(observed_counts, marginals, ["slot", "b"], match_null=True)
        .groupBy("pair", "a")
        .agg(
            F.sum(count).alias("margin_a"),
            (F.sum(count * count / F.col("margin_b")) / F.sum(count)).alias("share"),
        )
    )

    def get_for_pair(values: Sequence) -> Column:
        return F.lit(list(values))[F.col("pair")]

    n = F.sum("margin_a")
    dof_a, dof_b = (
        get_for_pair([n_levels[c] - 1.0 for c in side]) for side in zip(*sorted_pairs)
    )
    adj_phi2 = F.greatest(
        F.sum("share") - 1 - F.try_divide(dof_a * dof_b, n - 1), F.lit(0.0)
    )
    min_adj_dof = F.least(
        *(dof - F.try_divide(dof * dof, n - 1) for dof in (dof_a, dof_b))
    )
    correlation = F.sqrt(F.try_divide(adj_phi2, min_adj_dof)).alias("correlation")
    name_cols = [
        get_for_pair(side).alias(name) for name, side in zip(PAIR, zip(*pairs))
    ]
    return phi2_terms.groupBy("pair").agg(correlation).select(*name_cols, "correlation")


def _unpivot_non_null_cells(rows: DataFrame, col_ids: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null cell, adding ``slot`` and ``value`` to the input columns."""
    cells = rows.select(
        "*", stack_rows(["slot", "value"], [(c, F.col(c)) for c in col_ids])
    )
    return cells.dropna(subset="value")


def _compute_centred_ranks(rows: DataFrame, col_ids: Sequence[str]) -> DataFrame:
    """Compute mean-centred average ranks for each column and value, one per paired column."""
    counts = (
        _unpivot_non_null_cells(rows, col_ids)
        .groupBy("slot", "value")
        .agg(*(F.count(col_id).alias(f"tied{col_id}") for col_id in col_ids))
    )
    cumulative_counts = with_running_totals(
        counts,
        ["slot"],
        ["value"],
        {f"rank{col_id}": F.col(f"tied{col_id}") for col_id in col_ids},
    )
    centred_ranks = [
        F.col(f"rank{col_id}")
        - (F.col(f"tied{col_id}") + F.col(f"rank{col_id}_total")) / 2
        for col_id in col_ids
    ]
    return cumulative_counts.select(
        "slot", "value", F.array(*centred_ranks).alias("ranks")
    )


def _collect_ranks_per_row(
    rows: DataFrame, col_ids: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """Look up each cell's ``ranks`` and pivot back to one row per ``row_id``.

    Null cells get null ranks, and all-null rows are dropped.

    Joining full rows one column at a time would cause skew: rows sharing a null or a frequent
    value would all go to one task, along with their accumulated ranks. Instead, only non-null
    cells are joined, without the rest of the row, then grouped by the evenly distributed ``row_id``.
    """
    cells = _unpivot_non_null_cells(rows, col_ids).select("row_id", "slot", "value")
    ranked_cells = join_lookup(cells, ranks, ["slot", "value"])
    rank_exprs = {
        col_id: F.when(F.col("slot") == col_id, F.col("ranks")) for col_id in col_ids
    }
    # Repartition first: the join scatters a row's cells across partitions, so partial aggregation
    # before the shuffle would only widen the records.
    return (
        ranked_cells.repartition("row_id")
        .groupBy("row_id")
        .agg(
            *(
                F.first(rank_exprs[c], ignorenulls=True).alias(f"ranks{c}")
                for c in col_ids
            )
        )
    )
