"""Streaming tables maintained incrementally from the orders change feed.

Each function takes the feed as a streaming DataFrame and the table path, which also holds the
checkpoint and any helper tables. Rows may be duplicated, late or out of order: the state selects
the relevant update by event time, and no watermark is set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.functions.delivery import (
    DELIVERED,
    ESTIMATED,
    IN_PROGRESS_STATUSES,
    has_known_outcome,
    has_delivery_estimate,
    late_flag,
)
from order_insights.functions.display import percent
from order_insights.functions.times import days_between
from order_insights.modeling.model import LateRiskModel
from order_insights.operators.orders import (
    TIME_FEATURES,
    parse_order_times,
    with_customer,
    with_time_features,
)
from order_insights.operators.rollups import ITEM_MEASURES, item_summary, group_by_order
from order_insights.operators.validation import find_cell_failures
from order_insights.schemas import ORDER_UPDATES
from order_insights.sources.keyed_table import KeyedTable
from order_insights.sources.storage import Path, child, staged
from order_insights.streaming.runner import LiveTable

DAILY_LATE_RATE_SCHEMA = (
    "delivery_date date, pedidos bigint, late_orders bigint, taxa_atraso double"
)
OVERDUE_ORDERS_SCHEMA = (
    f"order_id string, order_status string, {ESTIMATED} timestamp_ntz"
)
FAILURE_COUNT_SCHEMA = (
    "received_date date, column string, check string, ocorrencias bigint"
)


def latest_order_state(updates: DataFrame, path: Path) -> LiveTable:
    """Track each order's latest status, update count and, once known, its late label."""
    label = F.when(has_known_outcome(), late_flag()).alias("is_late")
    deduplicated = (
        parse_order_times(updates)
        .select("order_id", "update_id", "changed_at", "order_status", label)
        .dropDuplicates(["update_id"])
    )
    changes = (
        group_by_order(deduplicated)
        .agg(
            _latest_update_struct("order_status", "is_late"),
            F.count("*").alias("n_updates"),
        )
        .select("order_id", "latest.*", "n_updates")
        .select(
            "order_id",
            "update_id",
            "changed_at",
            "order_status",
            "n_updates",
            "is_late",
        )
    )
    table = KeyedTable(updates.sparkSession, path, changes.schema, ["order_id"])
    return LiveTable(
        table, changes, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )


def daily_late_rate(updates: DataFrame, path: Path) -> LiveTable:
    """Maintain the late rate per delivery date, retracting redated or canceled deliveries."""
    spark = updates.sparkSession
    date_col = "delivery_date"
    dated = parse_order_times(updates).withColumns(
        {
            date_col: F.when(has_known_outcome(), F.col(DELIVERED).cast("date")),
            "is_late": late_flag(),
        }
    )
    latest = group_by_order(dated).agg(_latest_update_struct(date_col, "is_late"))
    changes = latest.select("order_id", f"latest.{date_col}", "latest.is_late")
    deliveries = KeyedTable(
        spark, child(path, "deliveries"), changes.schema, ["order_id"], [date_col]
    )
    rates = KeyedTable(
        spark, path, StructType.fromDDL(DAILY_LATE_RATE_SCHEMA), [date_col]
    )

    def to_count_deltas(orders: DataFrame, sign: int) -> DataFrame:
        late_delta = sign * F.col("is_late")
        return orders.dropna().select(
            date_col, F.lit(sign).alias("pedidos"), late_delta.alias("late_orders")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = deliveries.upsert(batch_id, batch_df)
        superseded = deliveries.read_matching(changed, before=batch_id)
        totals = (
            rates.read(before=batch_id)
            .drop("taxa_atraso")
            .unionByName(to_count_deltas(changed, 1))
            .unionByName(to_count_deltas(superseded, -1))
            .groupBy(date_col)
            .agg(
                F.sum("pedidos").alias("pedidos"),
                F.sum("late_orders").alias("late_orders"),
            )
            .filter(F.col("pedidos") > 0)
        )
        rate = percent(F.col("late_orders"), F.col("pedidos"))
        rates.replace(batch_id, totals.withColumn("taxa_atraso", rate))

    return LiveTable(rates, changes, write_batch)


def overdue_orders(updates: DataFrame, path: Path) -> LiveTable:
    """Track open orders past their delivery estimate as of the feed's latest event time.

    Each batch writes only inserted, updated or removed orders. ``days_overdue`` depends on the
    event time in the helper table ``clock``, so it is computed on read.
    """
    spark, keys = updates.sparkSession, ["order_id"]
    is_open = (
        F.col("order_status").isin("created", *IN_PROGRESS_STATUSES)
        & F.col(DELIVERED).isNull()
    )
    with_estimates = parse_order_times(updates).withColumn(
        ESTIMATED, F.when(is_open, F.col(ESTIMATED))
    )
    changes = (
        group_by_order(with_estimates)
        .agg(_latest_update_struct("order_status", ESTIMATED))
        .select("order_id", "latest.*")
    )
    open_orders = KeyedTable(
        spark, child(path, "awaited"), changes.schema, keys, [ESTIMATED]
    )
    event_time_table = KeyedTable(
        spark, child(path, "clock"), changes.select("changed_at").schema, []
    )
    overdue = KeyedTable(
        spark, path, StructType.fromDDL(OVERDUE_ORDERS_SCHEMA), keys, [ESTIMATED]
    )
    estimate = F.col(ESTIMATED)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = open_orders.upsert(batch_id, batch_df)
        previous_time = event_time_table.read(before=batch_id)
        event_times = changed.select("changed_at").union(previous_time)
        latest_time = event_time_table.replace(
            batch_id, event_times.agg(F.max("changed_at").alias("changed_at"))
        ).scalar()
        newly_overdue = open_orders.read().filter(
            (previous_time.scalar() <= estimate) & (estimate < latest_time)
        )
        affected = changed.unionByName(newly_overdue).distinct()
        overdue.upsert(
            batch_id,
            affected.withColumn(ESTIMATED, F.when(estimate < latest_time, estimate)),
        )

    def with_days_overdue(orders: DataFrame) -> DataFrame:
        return orders.withColumn(
            "days_overdue", days_between(estimate, event_time_table.read().scalar())
        )

    return LiveTable(overdue, changes, write_batch, with_days_overdue)


def approval_features(
    updates: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    path: Path,
    reload: bool = False,
) -> LiveTable:
    """Compute each order's features as of its first update with an approval and an estimate.

    ``items`` and ``customers`` are static. On the first run, or with ``reload``, they are rolled up
    into helper tables range-partitioned by key, so that small batches scan little data.
    """
    columns = [
        "order_id",
        "update_id",
        *TIME_FEATURES,
        "customer_state",
        *ITEM_MEASURES,
    ]
    return _build_approval_table(
        updates, items, customers, path, reload, lambda df: df.select(*columns)
    )


def order_risk(
    updates: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    model_path: Path,
    path: Path,
    reload: bool = False,
) -> LiveTable:
    """Predict each order's late probability from its ``approval_features`` with a saved model."""
    model = LateRiskModel.load(updates.sparkSession, model_path)

    def score_orders(features: DataFrame) -> DataFrame:
        columns = ["order_id", "update_id", "promised_days", "late_probability"]
        return model.score(features).select(*columns)

    return _build_approval_table(updates, items, customers, path, reload, score_orders)


def validation_summary(updates: DataFrame, path: Path) -> LiveTable:
    """Count validation failures by received date, column and check.

    The helper table ``failures`` holds the individual failures. Deduplication runs after
    validation, so only failing updates are kept in state.
    """
    spark = updates.sparkSession
    failure_keys = ["update_id", "column", "check"]
    group_keys = ["received_date", "column", "check"]
    dated = updates.withColumn("received_date", F.col("received_at").cast("date"))
    changes = (
        find_cell_failures(dated, ORDER_UPDATES, "update_id", ["received_date"])
        .withColumnRenamed("index", "update_id")
        .select(*failure_keys, "failure_case", "received_date")
        .dropDuplicates(failure_keys)
    )
    failures = KeyedTable(spark, child(path, "failures"), changes.schema, failure_keys)
    summary = KeyedTable(
        spark, path, StructType.fromDDL(FAILURE_COUNT_SCHEMA), group_keys
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_failures = failures.upsert(batch_id, batch_df).select(
            *group_keys, F.lit(1).alias("ocorrencias")
        )
        grouped = (
            summary.read(before=batch_id).unionByName(new_failures).groupBy(*group_keys)
        )
        summary.replace(
            batch_id, grouped.agg(F.sum("ocorrencias").alias("ocorrencias"))
        )

    return LiveTable(summary, changes, write_batch)


def _build_approval_table(
    updates: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    path: Path,
    reload: bool,
    transform: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Apply ``transform`` to each order's features at its first approved update with an estimate."""
    approved = with_time_features(updates).filter(has_delivery_estimate())
    first_update = F.min(
        F.struct("changed_at", "update_id", "customer_id", *TIME_FEATURES)
    )
    changes = (
        group_by_order(approved)
        .agg(first_update.alias("first"))
        .select("order_id", "first.*")
    )
    item_lookup = _materialize_keyed_table(
        item_summary(items), child(path, "item_summary"), reload
    )
    customer_lookup = _materialize_keyed_table(
        customers["customer_id", "customer_state"], child(path, "states"), reload
    )

    def enrich_and_transform(
        orders: DataFrame, item_totals: DataFrame, customer_states: DataFrame
    ) -> DataFrame:
        with_items = orders.join(item_totals, "order_id", "left")
        return transform(with_customer(with_items, customer_states, "customer_state"))

    schema = enrich_and_transform(
        changes, item_lookup.read(), customer_lookup.read()
    ).schema
    table = KeyedTable(updates.sparkSession, path, schema, ["order_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(table.spark, batch_df) as orders:
            lookups = item_lookup.read_matching(orders), customer_lookup.read_matching(
                orders
            )
            table.upsert(batch_id, enrich_and_transform(orders, *lookups))

    return LiveTable(table, changes, write_batch)


def _materialize_keyed_table(df: DataFrame, path: Path, reload: bool) -> KeyedTable:
    """Materialize a static DataFrame, keyed and range-partitioned by its first column."""
    table = KeyedTable(df.sparkSession, path, df.schema, df.columns[:1])
    last_version = table.last_version()
    if last_version is None or reload:
        table.replace(
            0 if last_version is None else last_version + 1,
            df.repartitionByRange(*table.keys),
        )
    return table


def _latest_update_struct(*columns: str) -> Column:
    return F.max(F.struct("changed_at", "update_id", *columns)).alias("latest")
