"""Select orders for follow-up based on their predicted probability of late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_insights.functions.delivery import APPROVED
from order_insights.operators.ordering import with_rank


def cost_curve(
    scored: DataFrame, alert_cost: int = 1, miss_cost: int = 10
) -> DataFrame:
    """Compute alert count, true positives and total cost for each threshold from 0 to 100 percent.

    ``is_best`` marks the minimum-cost threshold, with ties going to the lowest threshold.
    """
    probability = F.col("late_probability")
    rounded_pct = F.rint(probability * 100)
    max_threshold = F.when(probability >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    threshold_counts = scored.groupBy(
        max_threshold.cast("int").alias("threshold_pct")
    ).agg(F.count("*").alias("orders"), F.sum("is_late").alias("late"))
    thresholds = scored.sparkSession.range(101, numPartitions=1)
    thresholds = thresholds.select(F.col("id").cast("int").alias("threshold_pct"))

    # Unpartitioned windows are safe here because there are only 101 rows.
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curve = (
        thresholds.join(threshold_counts, "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            F.sum("orders").over(full_window).alias("pedidos"),
            F.sum("late").over(full_window).alias("late_orders"),
            F.sum("orders").over(cumulative_window).alias("alerts"),
            F.sum("late").over(cumulative_window).alias("late_caught"),
        )
    )
    false_negatives = F.col("late_orders") - F.col("late_caught")
    cost_window = Window.orderBy("total_cost", "threshold_pct")
    return curve.withColumn(
        "total_cost", alert_cost * F.col("alerts") + miss_cost * false_negatives
    ).withColumn("is_best", F.row_number().over(cost_window) == 1)


def flag_within_capacity(scored: DataFrame, orders_per_alert: int = 10) -> DataFrame:
    """Flag each approval date's highest-risk orders: one per ``orders_per_alert``, rounded up."""
    orders = scored.select(
        "order_id",
        F.col(APPROVED).cast("date").alias("approval_date"),
        "is_late",
        "late_probability",
    )
    ranked = with_rank(orders, ["approval_date"], _risk_sort_order(), "place")
    capacity = F.ceil(F.col("place_total") / orders_per_alert)
    return ranked.select(
        "order_id",
        "approval_date",
        "is_late",
        capacity.alias("day_capacity"),
        "late_probability",
        (F.col("place") <= capacity).alias("flagged"),
    )


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Add a global ``risk_rank``, starting at 1 for the highest-risk order."""
    ranked = with_rank(scored, [], _risk_sort_order(), "risk_rank")
    return ranked.drop("risk_rank_total")


def _risk_sort_order() -> list:
    return [F.desc("late_probability"), "order_id"]
