"""Delivery-risk analyses over labeled orders and their features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from order_insights.functions.delivery import (
    APPROVED,
    DELIVERED,
    PURCHASED,
    lateness_label,
    promise_band_label,
    promise_band_number,
    seller_group,
)
from order_insights.functions.display import (
    group_count_label,
    percent,
    ratio_to_two_decimals,
)
from order_insights.functions.times import days_between, parse_time
from order_insights.operators.joins import last_per_key
from order_insights.operators.rates import count_by_category, compute_late_rates
from order_insights.operators.rollups import ITEM_MEASURES
from order_insights.operators.shaping import stack_rows
from order_insights.operators.statistics import QUARTILES, describe
from order_insights.schemas import ROW_NO
from order_insights.sources.storage import materialize

# Minimum labeled orders per state; rates from smaller samples are too noisy to report.
MIN_STATE_ORDERS = 100


def compute_label_distribution(labeled_orders: DataFrame) -> DataFrame:
    """Count orders per lateness label, with percentages rounded to two decimals."""
    return count_by_category(labeled_orders, "is_late", [0, 1]).select(
        "is_late",
        lateness_label(F.col("is_late")).alias("situacao"),
        "pedidos",
        ratio_to_two_decimals(100 * F.col("pedidos"), F.col("total")).alias(
            "percentual"
        ),
    )


def compute_promise_stats(labeled_orders: DataFrame) -> DataFrame:
    """Return one row of statistics for ``promised_days``, including its non-positive count.

    ``labeled_orders`` is read twice, so it should be materialized.
    """
    return _extract_promise_stats(
        _describe_measures(labeled_orders, ["promised_days"], QUARTILES)
    )


def compute_rates_by_promise_band(labeled_orders: DataFrame) -> DataFrame:
    """Compute the late rate for each band of promised delivery days."""
    banded = labeled_orders.withColumn(
        "band_no", promise_band_number(F.col("promised_days"))
    )
    label = promise_band_label(F.col("band_no")).alias("promised_days_group")
    return compute_late_rates(banded, "band_no").select(
        "band_no", label, "pedidos", "taxa_atraso"
    )


def size_medians(labeled_orders: DataFrame) -> DataFrame:
    """Compute the exact median of each item measure per lateness label.

    ``labeled_orders`` must be materialized: it is read twice, and recomputed floating-point sums
    can differ in the last bit.
    """
    return _extract_medians_by_label(
        _describe_measures(labeled_orders, ITEM_MEASURES, {"p50": 0.5})
    )


def compute_promise_and_size_stats(
    labeled_orders: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``compute_promise_stats`` and ``size_medians`` results from two shared passes."""
    stats = materialize(
        _describe_measures(labeled_orders, ["promised_days", *ITEM_MEASURES], QUARTILES)
    )
    is_item_measure = F.col("measure").isin(*ITEM_MEASURES)
    return _extract_promise_stats(
        stats.filter(~is_item_measure)
    ), _extract_medians_by_label(stats.filter(is_item_measure))


def compute_rates_by_seller_group(labeled_orders: DataFrame) -> DataFrame:
    """Compute the late rate for each seller-count group."""
    grouped = labeled_orders.withColumn(
        "seller_group", seller_group(F.col("seller_count"))
    )
    return compute_late_rates(grouped, "seller_group").withColumn(
        "grupo_label", group_count_label(F.col("seller_group"), F.col("pedidos"))
    )


def by_state(
    labeled_orders: DataFrame, min_orders: int = MIN_STATE_ORDERS
) -> DataFrame:
    """Compute the late rate for each customer state with at least ``min_orders`` orders."""
    return compute_late_rates(labeled_orders, "customer_state").filter(
        F.col("pedidos") >= min_orders
    )


def compute_rates_by_dimension(labeled_orders: DataFrame) -> DataFrame:
    """Compute late rates overall and by promise band, seller group, state and month in one pass.

    In each row, ``dimension`` names the only dimension column that is not null.
    """
    dimensions = {
        "overall": F.lit("all"),
        "promise_band": promise_band_number(F.col("promised_days")),
        "seller_group": seller_group(F.col("seller_count")),
        "customer_state": F.col("customer_state"),
        "purchase_month": F.col("purchase_month"),
    }
    grouped = labeled_orders.withColumns(dimensions).groupingSets(
        [[d] for d in dimensions], *dimensions
    )
    order_count = F.count("*")
    rates = grouped.agg(
        order_count.alias("pedidos"),
        percent(F.sum("is_late"), order_count).alias("taxa_atraso"),
    )
    dimension = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in dimensions)
    )
    has_enough_orders = F.col("customer_state").isNull() | (
        F.col("pedidos") >= MIN_STATE_ORDERS
    )
    return rates.withColumn("dimension", dimension).filter(
        dimension.isNotNull() & has_enough_orders
    )


def compare_promised_to_actual_days(labeled_orders: DataFrame, key: str) -> DataFrame:
    """Compare median promised days with median and p95 actual delivery days per group."""
    delivery_days = days_between(F.col(APPROVED), F.col(DELIVERED)).alias("taken")
    durations = materialize(
        labeled_orders.dropna(subset=key).select(key, "promised_days", delivery_days)
    )
    unpivoted = durations.unpivot(key, None, "span", "value")
    stats = describe(unpivoted, [key, "span"], {"p50": 0.5, "p95": 0.95})

    def get_stat(span: str, name: str) -> Column:
        return F.max(F.when(F.col("span") == span, F.col(name)))

    return stats.groupBy(key).agg(
        get_stat("taken", "n_values").alias("pedidos"),
        get_stat("promised_days", "p50").alias("median_promised_days"),
        get_stat("taken", "p50").alias("median_delivery_days"),
        get_stat("taken", "p95").alias("p95_delivery_days"),
    )


def compute_rates_by_month(labeled_orders: DataFrame) -> DataFrame:
    """Compute the late rate per purchase month, pooled across years."""
    return compute_late_rates(labeled_orders, "purchase_month")


def compute_rates_by_year_month(labeled_orders: DataFrame) -> DataFrame:
    """Compute the late rate per year and month, with that month's prior-year and pooled rates."""
    with_year = labeled_orders.withColumn("purchase_year", F.year(PURCHASED))
    rates = compute_late_rates(
        with_year, "purchase_year", "purchase_month", late=F.sum("is_late")
    )
    month_window = Window.partitionBy("purchase_month")
    prior_year_window = month_window.orderBy("purchase_year").rangeBetween(-1, -1)
    comparisons = {
        "taxa_prior_year": F.max("taxa_atraso").over(prior_year_window),
        "taxa_pooled": percent(
            F.sum("late").over(month_window), F.sum("pedidos").over(month_window)
        ),
    }
    return rates.withColumns(comparisons).drop("late")


def compute_review_score_distribution(
    labeled_orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count orders by lateness label and latest valid review score (0 if there is none)."""
    valid_reviews = reviews.filter(F.col("review_score").between(1, 5))
    sort_key = F.struct(parse_time(F.col("review_answer_timestamp")), ROW_NO)
    latest_reviews = last_per_key(valid_reviews, "order_id", sort_key, ["review_score"])
    counts = (
        labeled_orders.join(latest_reviews, "order_id", "left")
        .fillna(0, "review_score")
        .groupBy(lateness_label(F.col("is_late")).alias("situacao"), "review_score")
        .agg(F.count("*").alias("pedidos"))
    )
    label_total = F.sum("pedidos").over(Window.partitionBy("situacao"))
    return counts.withColumn("percentual", percent(F.col("pedidos"), label_total))


def _describe_measures(
    labeled_orders: DataFrame, measures: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Summarize item measures per ``label``, and other measures over all orders."""
    label = F.col("is_late").cast("int")
    null_label = F.lit(None).cast("int")
    rows = [
        (
            label if name in ITEM_MEASURES else null_label,
            name,
            F.col(name).cast("double"),
        )
        for name in measures
    ]
    values = labeled_orders.select(stack_rows(["label", "measure", "value"], rows))
    return describe(values, ["label", "measure"], quantiles)


def _extract_promise_stats(stats: DataFrame) -> DataFrame:
    agg_exprs = {
        "pedidos": F.zeroifnull(F.sum("n_values")),
        **{f"{name}_days": F.max(f"{name}_value") for name in ("mean", "std", "min")},
        **{name: F.max(name) for name in QUARTILES},
        "max_days": F.max("max_value"),
        "nonpositive": F.zeroifnull(F.sum(F.col("n_zero") + F.col("n_negative"))),
    }
    # The input has one row, or none if there are no orders; a global aggregate always returns one.
    return stats.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def _extract_medians_by_label(stats: DataFrame) -> DataFrame:
    return stats.groupBy(lateness_label(F.col("label")).alias("situacao")).agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("p50"))).alias(name)
            for name in ITEM_MEASURES
        )
    )
