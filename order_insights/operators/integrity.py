"""Key uniqueness, referential integrity and join cardinality checks.

Rows are counted per key before tables are compared, so a hot key collapses to one row and
duplicate keys on both sides cause no fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.cells import cell
from order_insights.functions.display import ratio_to_two_decimals
from order_insights.operators.joins import join_lookup
from order_insights.operators.rollups import group_by_order
from order_insights.rules import Relationship
from order_insights.schemas import ROW_NO

Tables = Mapping[str, DataFrame]


def compute_key_overlap(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each ``key`` in either table, including null."""
    left_keys = left.select(F.col(left_key).alias("key"), F.lit(True).alias("is_left"))
    right_keys = right.select(
        F.col(right_key).alias("key"), F.lit(False).alias("is_left")
    )
    return (
        left_keys.unionByName(right_keys)
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
    )


def audit_relationship(tables: Tables, relationship: Relationship) -> DataFrame:
    """Return one row with the child table's orphan, duplicate-key and total row counts.

    The first row of each key is not counted as a duplicate.
    """
    parent = tables[relationship.parent.name]
    key_counts = compute_key_overlap(
        _get_child_rows(tables, relationship),
        relationship.child_key,
        parent,
        relationship.parent_key,
    )
    n_child_rows = F.col("left_rows")
    return key_counts.filter(n_child_rows > 0).agg(
        F.lit(relationship.name).alias("relacao"),
        _total(F.when(F.col("right_rows") == 0, n_child_rows)).alias("orfaos"),
        _total(n_child_rows - 1).alias("linhas_filho_com_chave_repetida"),
        _total(n_child_rows).alias("total_linhas_filho"),
    )


def find_orphans(tables: Tables, relationship: Relationship) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent table."""
    parent_keys = (
        tables[relationship.parent.name]
        .select(F.col(relationship.parent_key).alias(relationship.child_key))
        .distinct()
    )
    return join_lookup(
        _get_child_rows(tables, relationship),
        parent_keys,
        relationship.child_key,
        "left_anti",
        match_null=True,
    )


def compute_join_cardinality(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return one row with the size and cardinality of a left join, without running the join.

    ``joined_rows`` is null if the row count would overflow a 64-bit integer.
    """
    n_left = F.col("left_rows")
    n_right = F.col("right_rows")
    n_joined = _total(n_left.cast("decimal(19,0)") * F.greatest(n_right, F.lit(1)))
    return compute_key_overlap(left, left_key, right, right_key).agg(
        _total(n_left).alias("left_rows"),
        n_joined.try_cast("bigint").alias("joined_rows"),
        (F.count_if(n_right > 1) == 0).alias("many_to_one"),
        (F.count_if((n_left > 1) | (n_right > 1)) == 0).alias("one_to_one"),
        (F.count_if((n_left > 0) & (n_right > 1)) == 0).alias("keeps_grain"),
    )


def compute_fanout_stats(child: DataFrame) -> DataFrame:
    """Return one row with the mean and maximum row count per order present in ``child``."""
    rows_per_order = group_by_order(child).count()
    return rows_per_order.agg(
        ratio_to_two_decimals(F.sum("count"), F.count("*")).alias("mean_rows"),
        F.max("count").alias("max_rows"),
    )


def compute_fanout_distribution(orders: DataFrame, child: DataFrame) -> DataFrame:
    """Count orders (``pedidos``) by their number of ``child_rows``, including zero."""
    key_counts = compute_key_overlap(orders, "order_id", child, "order_id").filter(
        F.col("left_rows") > 0
    )
    return key_counts.groupBy(F.col("right_rows").alias("child_rows")).agg(
        F.sum("left_rows").alias("pedidos")
    )


def count_returning_customers(customers: DataFrame) -> DataFrame:
    """Return one row with the number of unique customers that have multiple customer ids."""
    id_pairs = customers.select("customer_unique_id", "customer_id").dropna().distinct()
    ids_per_customer = id_pairs.groupBy("customer_unique_id").count()
    return ids_per_customer.agg(
        F.count_if(F.col("count") > 1).alias("repeat_customers")
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``extra_rows``, distinct ``variants`` and ``first_row_no`` for each duplicate key."""
    data_cols = [
        cell(field).alias(field.name) for field in df.schema if field.name != ROW_NO
    ]
    distinct_rows = df.groupBy(*data_cols).agg(
        F.count("*").alias("_copies"), F.min(ROW_NO).alias(ROW_NO)
    )
    key_stats = distinct_rows.groupBy(*keys).agg(
        (F.sum("_copies") - 1).alias("extra_rows"),
        F.count("*").alias("variants"),
        F.min(ROW_NO).alias("first_row_no"),
    )
    return key_stats.filter(F.col("extra_rows") > 0)


def _get_child_rows(tables: Tables, relationship: Relationship) -> DataFrame:
    child = tables[relationship.child.name]
    return (
        child.dropna(subset=relationship.child_key) if relationship.optional else child
    )


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
