"""Point-in-time features for sellers and customer states, as of payment approval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.delivery import (
    APPROVED,
    DELIVERED,
    has_known_outcome,
    late_flag,
)
from order_insights.functions.display import percent
from order_insights.operators.joins import join_lookup
from order_insights.operators.ordering import with_running_totals
from order_insights.operators.orders import parse_order_times, with_customer
from order_insights.operators.rollups import get_distinct_order_sellers
from order_insights.operators.shaping import stack_rows
from order_insights.sources.storage import materialize, releases_scratch


def with_prior_totals(
    observations: DataFrame,
    events: DataFrame,
    key: str,
    value_cols: Sequence[str],
    lookback: timedelta | None = None,
) -> DataFrame:
    """For each observation, sum ``value_cols`` over strictly earlier events with the same key.

    Both inputs must have ``key`` and a timestamp column ``at``. If ``lookback`` is set, older
    events are excluded; the start of the window is inclusive.

    To avoid a range join, observations and events are unioned into one timeline per key and
    summed as a running total. Each event is cancelled by a negated copy when it leaves the window.
    """
    if lookback is not None:
        entry_row = [F.col("at"), *map(F.col, value_cols)]
        expiry_row = [
            F.col("at") + F.lit(lookback),
            *(-F.col(name) for name in value_cols),
        ]
        events = events.select(
            key, stack_rows(["at", *value_cols], [entry_row, expiry_row])
        )
    deltas = (
        events.filter(F.col("at").isNotNull())
        .groupBy(key, "at")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    timeline = observations.withColumn("_is_event", F.lit(False)).unionByName(
        deltas.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    # The hash only spreads observations with the same timestamp across partitions; it does not
    # affect their totals.
    order_by = ["at", "_is_event", F.hash(*observations.columns)]
    totals = with_running_totals(
        timeline, [key], order_by, {name: F.zeroifnull(name) for name in value_cols}
    )
    return totals.filter(~F.col("_is_event")).select(*observations.columns, *value_cols)


@releases_scratch
def seller_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize the seller's other deliveries before approval, per approved order and seller."""
    sales = materialize(
        join_lookup(
            get_distinct_order_sellers(items),
            _get_order_outcomes(orders).drop("customer_id"),
            "order_id",
            "inner",
        )
    )
    deliveries = sales.select(
        "seller_id",
        F.col("delivered_at").alias("at"),
        F.lit(1).alias("deliveries"),
        F.col("is_late").alias("late_deliveries"),
    )
    history = with_prior_totals(
        sales, deliveries, "seller_id", ["deliveries", "late_deliveries"]
    )
    prior_orders, prior_late = _exclude_own_delivery()
    return history.select(
        "order_id",
        "seller_id",
        prior_orders.alias("prior_orders"),
        prior_late.alias("prior_late"),
        percent(prior_late, prior_orders).alias("prior_late_pct"),
    )


@releases_scratch
def state_load(orders: DataFrame, customers: DataFrame, days: int = 7) -> DataFrame:
    """Count approvals and deliveries in the customer's state in the ``days`` before each approval."""
    lookback = timedelta(days=days)
    orders_with_state = with_customer(
        _get_order_outcomes(orders), customers, "customer_state"
    )
    orders_with_state = materialize(
        orders_with_state.filter(F.col("customer_state").isNotNull()).drop(
            "customer_id"
        )
    )
    value_cols = ["approvals", "deliveries", "late_deliveries"]
    approval_row = [F.col("at"), 1, 0, 0]
    delivery_row = [F.col("delivered_at"), 0, 1, F.col("is_late")]
    events = orders_with_state.select(
        "customer_state", stack_rows(["at", *value_cols], [approval_row, delivery_row])
    )
    state_totals = with_prior_totals(
        orders_with_state, events, "customer_state", value_cols, lookback
    )
    n_delivered, n_late = _exclude_own_delivery(lookback)
    return state_totals.select(
        "order_id",
        "customer_state",
        F.col("approvals").alias(f"approved_{days}d"),
        n_delivered.alias(f"delivered_{days}d"),
        n_late.alias(f"late_{days}d"),
    )


def _get_order_outcomes(orders: DataFrame) -> DataFrame:
    """Return approved orders, with ``delivered_at`` set only for those in the labeled history."""
    return (
        parse_order_times(orders)
        .filter(F.col(APPROVED).isNotNull())
        .select(
            "order_id",
            "customer_id",
            F.col(APPROVED).alias("at"),
            F.when(has_known_outcome(), F.col(DELIVERED)).alias("delivered_at"),
            late_flag().cast("int").alias("is_late"),
        )
    )


def _exclude_own_delivery(lookback: timedelta | None = None) -> tuple[Column, Column]:
    """Return delivery counts excluding the current order, whose delivery may predate approval."""
    in_window = F.col("delivered_at") < F.col("at")
    if lookback is not None:
        in_window &= F.col("at") <= F.col("delivered_at") + F.lit(lookback)
    own_delivery = F.when(in_window, 1).otherwise(0)
    return F.col("deliveries") - own_delivery, F.col(
        "late_deliveries"
    ) - own_delivery * F.col("is_late")
