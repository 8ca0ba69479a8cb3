"""Late-delivery rates: ``pedidos`` is the order count and ``taxa_atraso`` the percentage late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.display import percent
from order_insights.operators.shaping import stack_rows

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964


def compute_late_rates(
    orders: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Compute the count and late rate of labeled orders by ``keys``, plus any ``extra_aggs``.

    Orders with a null in any key are excluded.
    """
    grouped = (orders.dropna(subset=keys) if keys else orders).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("pedidos"),
        percent(F.sum("is_late"), F.count("*")).alias("taxa_atraso"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def with_confidence_interval(rates: DataFrame) -> DataFrame:
    """Add the 95% Wilson score interval, which is reliable for small samples and 0% rates."""
    proportion = F.col("taxa_atraso") / 100
    z_squared_over_n = Z_95**2 / F.col("pedidos")
    centre = proportion + z_squared_over_n / 2
    margin = F.sqrt(
        z_squared_over_n * (proportion * (1 - proportion) + z_squared_over_n / 4)
    )
    return rates.withColumns(
        {
            "taxa_low": 100 * (centre - margin) / (1 + z_squared_over_n),
            "taxa_high": 100 * (centre + margin) / (1 + z_squared_over_n),
        }
    )


def count_by_category(orders: DataFrame, key: str, categories: Sequence) -> DataFrame:
    """Count orders (``pedidos``) for the given ``categories`` of ``key``, with the overall ``total``.

    Categories with no orders are omitted.
    """
    count_exprs = [F.count_if(F.col(key) == category) for category in categories]
    summary_df = orders.agg(
        F.array(*count_exprs).alias("counts"), F.count("*").alias("total")
    )
    rows = [
        (category, F.col("counts")[index]) for index, category in enumerate(categories)
    ]
    category_counts = summary_df.select(
        stack_rows([key, "pedidos"], rows), "total"
    ).filter(F.col("pedidos") > 0)
    return category_counts.withColumn(key, F.col(key).cast(orders.schema[key].dataType))
