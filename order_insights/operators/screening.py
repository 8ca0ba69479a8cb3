"""Business-rule and cross-table data quality checks that schema validation does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.functions.cells import any_of, cell
from order_insights.functions.delivery import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    SHIPPED,
    ORDER_TIMES,
    PURCHASED,
    is_delivered,
)
from order_insights.functions.times import parse_time
from order_insights.operators.joins import join_lookup
from order_insights.operators.rollups import group_by_order, total
from order_insights.operators.shaping import stack_rows, with_columns_no_pushdown
from order_insights.schemas import ITEMS

# Differences up to half a cent are treated as floating-point rounding error.
PAYMENT_TOLERANCE = 0.005

_FAILURE_REASON_BY_COLUMN = {
    "order_item_id": "bad_item_id",
    "price": "bad_price",
    "freight_value": "bad_freight",
}


def find_time_anomalies(orders: DataFrame) -> DataFrame:
    """Find unparseable, out-of-sequence or implausible timestamps, one row per order and anomaly."""
    flagged = orders.withColumns(
        {f"_has_{name}": F.col(name).isNotNull() for name in ORDER_TIMES}
    )
    parsed = with_columns_no_pushdown(
        flagged, {name: parse_time(F.col(name)) for name in ORDER_TIMES}
    )
    anomalies = {
        "unreadable_time": any_of(
            F.col(f"_has_{name}") & F.col(name).isNull() for name in ORDER_TIMES
        ),
        "approved_before_purchase": F.col(APPROVED) < F.col(PURCHASED),
        "carrier_before_approval": F.col(SHIPPED) < F.col(APPROVED),
        "delivered_before_carrier": F.col(DELIVERED) < F.col(SHIPPED),
        "nonpositive_promise": F.col(ESTIMATED) <= F.col(APPROVED),
        "delivered_without_time": is_delivered() & F.col(DELIVERED).isNull(),
        "time_without_delivered": ~is_delivered() & F.col(DELIVERED).isNotNull(),
    }
    check_results = parsed.select(
        "order_id", stack_rows(["anomaly", "holds"], anomalies.items()), "order_status"
    )
    return check_results.filter("holds").drop("holds")


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find orders that lack items or payments, or whose payments differ from price plus freight."""
    billed_totals = group_by_order(items).agg(
        (total("price") + total("freight_value")).alias("billed")
    )
    paid_totals = group_by_order(payments).agg(total("payment_value").alias("paid"))
    billed, paid = F.col("billed"), F.col("paid")
    finding = (
        F.when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(paid - billed > PAYMENT_TOLERANCE, "overpaid")
        .when(billed - paid > PAYMENT_TOLERANCE, "underpaid")
    )
    order_totals = orders.select("order_id").join(billed_totals, "order_id", "left")
    order_totals = order_totals.join(paid_totals, "order_id", "left")
    return order_totals.withColumn("finding", finding).dropna(subset="finding")


def flag_invalid_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failure reasons, null for valid items."""
    values = {name: cell(items.schema[name]) for name in ITEMS.columns}
    failure_conditions = {
        "missing_value": any_of(value.isNull() for value in values.values())
    }
    for field in ITEMS.fields:
        if field.checks:
            reason = _FAILURE_REASON_BY_COLUMN.get(field.name, f"bad_{field.name}")
            failure_conditions[reason] = any_of(
                ~check.passes(values[field.name]) for check in field.checks
            )

    joined = items
    for entity, parent in {
        "order": orders,
        "product": products,
        "seller": sellers,
    }.items():
        join_key = f"{entity}_id"
        match_col = f"_known_{entity}"
        joined = join_lookup(
            joined,
            parent.select(join_key).distinct().withColumn(match_col, F.lit(True)),
            join_key,
        )
        failure_conditions[f"unknown_{entity}"] = (
            F.col(join_key).isNotNull() & F.col(match_col).isNull()
        )

    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )
    return joined.select(*items.columns, F.nullif(reasons, F.lit("")).alias("reasons"))
