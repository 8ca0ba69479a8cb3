"""Tests for physical plan properties that affect scalability: skew, pushdown and shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from order_insights.operators.association import rank_correlations
from order_insights.operators.joins import first_per_key, join_lookup
from order_insights.operators.ordering import with_running_totals
from order_insights.plans import (
    csv_exchange,
    delivery_risk,
    features,
    orders,
    profiling,
    validation,
)
from order_insights.plans.sql import load_sql
from tests.support import (
    TABLE_NAMES,
    make_arrow_table,
    assert_matches_sql,
    configured,
    get_executed_plan,
    get_table_schema,
)

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which a third of the rows have the key ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    return spark.range(90_000, numPartitions=20).select(
        key.alias("k"), F.xxhash64("id").alias("id")
    )


def largest_task_share(df):
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def get_shuffle_partition_sizes(df):
    """Yield the partition sizes in bytes for each shuffle. ``df`` must already be collected."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]


@pytest.mark.parametrize(
    ("hot", "how"), [(7, "left"), (7, "inner"), (None, "left"), (7, "left_semi")]
)
def test_join_splits_hot_key_even_when_lookup_is_grouped_by_join_key(spark, hot, how):
    catalogue_df = spark.range(20_000).selectExpr("id % 5000 AS k", "id AS entry")
    lookup_df = first_per_key(catalogue_df, "k", "entry", ["entry"])
    with configured(spark, LARGE_TABLE_SETTINGS):
        assert (
            largest_task_share(
                join_lookup(make_skewed_df(spark, hot), lookup_df, "k", how)
            )
            < 0.1
        )


@pytest.mark.parametrize(
    "plan",
    [
        delivery_risk.late_rate_by_category,
        delivery_risk.late_rate_by_route,
        features.order_product_features,
    ],
)
def test_plans_use_skew_join_for_hot_product_and_seller_keys(
    spark, sample, tmp_path, plan
):
    items = pq.read_table(f"{sample}/raw_order_items.parquet").to_pylist() * 4
    hot_keys = {key: items[0][key] for key in ("product_id", "seller_id")}
    for part in range(8):
        rows = [
            {**item, **({} if row_no % 3 else hot_keys), "row_no": row_no}
            for row_no, item in list(enumerate(items))[part::8]
        ]
        arrow_table = make_arrow_table(get_table_schema("raw_order_items"), rows)
        pq.write_to_dataset(arrow_table, tmp_path / "raw_order_items.parquet")
    for name in set(TABLE_NAMES) - {"raw_order_items"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    with configured(spark, LARGE_TABLE_SETTINGS):
        result_df = plan(spark, tmp_path)
        assert "skew=true" in get_executed_plan(result_df)
        assert_matches_sql(result_df, load_sql(plan.__name__), tmp_path)


def test_running_totals_distribute_hot_key_across_tasks(spark):
    with configured(spark, LARGE_TABLE_SETTINGS):
        totals_df = with_running_totals(
            make_skewed_df(spark, 7), ["k"], ["id"], {"n": F.lit(1)}
        )
        assert largest_task_share(totals_df) < 0.15


@pytest.mark.parametrize("hot", [None, 7])
def test_rank_correlations_avoid_shuffle_skew_from_nulls_and_ties(spark, hot):
    noisy_cols = {
        name: F.col("id") + F.xxhash64("id", F.lit(name)) % 5000 for name in "abcd"
    }
    noisy_cols["d"] = F.when(F.col("id") % 4 == 0, noisy_cols["d"]).otherwise(hot)
    df = spark.range(20_000, numPartitions=4).withColumns(noisy_cols).drop("id")
    with configured(spark, LARGE_TABLE_SETTINGS):
        result_df = rank_correlations(df)
        pairs = result_df.collect()
    shuffle_sizes = list(get_shuffle_partition_sizes(result_df))
    assert max(map(max, shuffle_sizes)) < 0.1 * max(map(sum, shuffle_sizes))

    pdf = df.toPandas()
    expected = pdf.corr("spearman")
    assert len(pairs) == 6
    for a, b, n_rows, correlation in pairs:
        assert n_rows == len(pdf[[a, b]].dropna())
        assert correlation == pytest.approx(expected[a][b])


def test_status_filter_is_pushed_down_and_timestamps_are_parsed_once(spark, sample):
    plan = get_executed_plan(delivery_risk.late_rate_by_promise_band(spark, sample))
    assert re.search(r"PushedFilters: \[[^\]]*order_status,delivered", plan)
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert read_schema.count(":") == 4 and "order_id" not in read_schema
    assert plan.count("RLIKE(") == 3
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "plan",
    [
        validation.validate_geolocation,
        csv_exchange.csv_load_status,
        csv_exchange.csv_coercion_failures,
    ],
)
def test_row_level_checks_use_one_scan_and_no_shuffle(spark, sample, plan):
    physical_plan = get_executed_plan(plan(spark, sample))
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (1, 0)


def test_order_totals_use_one_shuffle_and_prune_seller_id(spark, sample):
    plan = get_executed_plan(orders.order_value_totals(spark, sample))
    assert plan.count("Exchange") == 1 and "seller_id" not in plan


def test_top_values_apply_partial_window_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(profiling.profile_top_values(spark, sample)),
    )
