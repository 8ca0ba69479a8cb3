"""Expressions for delivery status, lateness and report groups. Order timestamps must be parsed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from order_insights.functions.times import days_between

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED, APPROVED, SHIPPED, DELIVERED, ESTIMATED)

# Statuses of paid orders that have not been delivered or canceled.
IN_PROGRESS_STATUSES = ("approved", "invoiced", "processing", "shipped")

# Display labels for reports. Each promise band covers the interval
# (previous upper bound, upper bound] in days; the first starts above 0.
ON_TIME_LABEL, LATE_LABEL = "No prazo", "Atrasado"
ONE_SELLER_LABEL = "Um vendedor"
SEVERAL_SELLERS_LABEL = "Mais de um"
PROMISE_BANDS = (
    ("Até 7", 7),
    ("8–14", 14),
    ("15–21", 21),
    ("22–30", 30),
    ("Mais de 30", float("inf")),
)


def is_delivered() -> Column:
    """Check whether the status is exactly ``delivered``, returning false for null."""
    return F.col("order_status").eqNullSafe("delivered")


def has_delivery_estimate() -> Column:
    """Check whether the order has been approved and has a delivery estimate."""
    return F.col(APPROVED).isNotNull() & F.col(ESTIMATED).isNotNull()


def has_known_outcome() -> Column:
    """Check whether the order can be labeled.

    It must be delivered and have approval, estimated delivery and actual delivery timestamps.
    """
    return is_delivered() & has_delivery_estimate() & F.col(DELIVERED).isNotNull()


def late_flag() -> Column:
    """Return 1 if delivery was strictly after the estimate, else 0, including when either is null.

    Estimates are midnight timestamps, so a delivery during the estimated day counts as late.
    """
    return F.when(F.col(DELIVERED) > F.col(ESTIMATED), 1).otherwise(0).cast("tinyint")


def promised_days() -> Column:
    """Return fractional days from approval to estimated delivery, which may be zero or negative."""
    return days_between(F.col(APPROVED), F.col(ESTIMATED))


def promise_band_number(days: Column) -> Column:
    """Bucket promised days into a 1-based band number, or null if missing or not positive."""
    band_number = F.when(
        days.isNull() | F.isnan(days) | (days <= 0), F.lit(None).cast("int")
    )
    for index, (_, upper_bound) in enumerate(PROMISE_BANDS, start=1):
        band_number = band_number.when(days <= upper_bound, index)
    return band_number


def promise_band_label(band_number: Column) -> Column:
    """Return the display label for a band number."""
    return F.try_element_at(F.lit([label for label, _ in PROMISE_BANDS]), band_number)


def lateness_label(is_late: Column) -> Column:
    """Return the display label for a 0/1 late flag, or null for any other value."""
    return F.when(is_late == 0, ON_TIME_LABEL).when(is_late == 1, LATE_LABEL)


def seller_group(seller_count: Column) -> Column:
    """Label orders as single- or multi-seller. Orders without items count as single-seller."""
    return F.when(seller_count > 1, SEVERAL_SELLERS_LABEL).otherwise(ONE_SELLER_LABEL)
