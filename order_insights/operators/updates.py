"""Apply the orders change feed to a persisted table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.functions.times import time_literal
from order_insights.operators.joins import last_per_key
from order_insights.schemas import ORDERS
from order_insights.sources.keyed_table import KeyedTable
from order_insights.sources.storage import Path

_PROVENANCE_SCHEMA = "update_id bigint, changed_at timestamp_ntz, merge_action string"


def update_sort_key() -> Column:
    """Return a key that sorts updates by event time, then id, regardless of arrival order."""
    return F.struct("changed_at", "update_id")


def merge_updates(
    snapshot: DataFrame, updates: DataFrame, target_path: Path, exported_at: datetime
) -> DataFrame:
    """Upsert each order's latest update into the table at ``target_path`` and return the table.

    The first run seeds the table with ``snapshot``. Changes before ``exported_at`` are already in
    the snapshot and are ignored. Each row tracks its last applied update and is only replaced by a
    newer one, so feeds may overlap, be replayed or arrive out of order.
    """
    provenance = StructType.fromDDL(_PROVENANCE_SCHEMA)
    schema = StructType([*ORDERS.struct, *provenance])
    target = KeyedTable(snapshot.sparkSession, target_path, schema, ["order_id"])
    if target.last_version() is None:
        initial_provenance = {
            "update_id": F.lit(None),
            "changed_at": F.lit(None),
            "merge_action": F.lit("kept"),
        }
        target.replace(0, snapshot.withColumns(initial_provenance))

    recent_updates = updates.filter(F.col("changed_at") >= time_literal(exported_at))
    columns = [
        name for name in schema.names if name not in ("order_id", "merge_action")
    ]
    latest_updates = last_per_key(
        recent_updates, "order_id", update_sort_key(), columns
    )
    existing = target.read().select(
        "order_id", update_sort_key().alias("applied"), "merge_action"
    )
    is_newer = F.col("applied").isNull() | (update_sort_key() > F.col("applied"))
    action = F.when(F.col("merge_action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    changes = latest_updates.join(existing, "order_id", "left").filter(is_newer)
    target.upsert(target.last_version() + 1, changes.withColumn("merge_action", action))
    return target.read().drop("changed_at")
