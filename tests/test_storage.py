"""Tests for scratch storage, keyed tables and change feed merges."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from order_insights.operators.updates import merge_updates
from order_insights.plans.sql import load_sql
from order_insights.schemas import EXPORTED_AT, ORDERS
from order_insights.session import run_in_parallel
from order_insights.sources import storage
from order_insights.sources.keyed_table import (
    KeyedTable,
    read_keyed_table,
    list_superseded_folders,
)
from order_insights.sources.tables import read_table, read_updates
from tests.support import (
    assert_matches_sql,
    configured,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

ROW_SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL(ROW_SCHEMA)
    return KeyedTable(spark, tmp_path, schema, ["k"], required=["v"], compact_after=3)


def test_materialize_writes_to_configured_shared_dir(spark, tmp_path):
    with configured(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with configured(spark, {storage.SHARED_FOLDER_SETTING: tmp_path}):
            materialized_df = storage.materialize(
                spark.range(9).withColumn("draw", F.rand())
            )
    assert all(tmp_path.name in path for path in materialized_df.inputFiles())
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)


def test_create_scratch_dir_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        storage.create_scratch_dir(spark)


def test_job_cleans_up_scratch_data_not_referenced_by_its_result(spark):
    @storage.releases_scratch
    def run_job(df):
        storage.delete_materialized(df.filter("id > 0"))
        copies = run_in_parallel(storage.materialize, [df] * 3)
        return {"kept": storage.materialize(copies[0]).union(copies[1])}

    input_df = storage.materialize(spark.range(3))
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = storage.list_entries(spark, shared_dir)
    assert (run_job(input_df)["kept"].count(), input_df.count()) == (6, 3)
    assert len(storage.list_entries(spark, shared_dir)) == len(entries_before) + 2


def test_read_matching_pushes_down_small_key_sets_and_joins_large_ones(spark, table):
    df = spark.range(2000).selectExpr("CAST(id AS STRING) AS k", "1 AS v")
    table.upsert(0, df)
    table.upsert(1, make_df(spark, ROW_SCHEMA, [("7", 2), ("8", None)]))
    matched_df = table.read_matching(
        make_df(spark, "k string", [("7",), ("8",), ("9",), (None,)])
    )
    assert collect_sorted_rows(matched_df) == [("7", 2), ("9", 1)]
    assert get_executed_plan(matched_df).count("PushedFilters: [In(k, [7,8,9])") >= 2
    assert table.read_matching(df.filter("id >= 1000")).count() == 1000
    assert table.read_matching(df.limit(0)).isEmpty()


def test_lists_only_superseded_versions_from_previous_runs(spark, table):
    for version in range(6):
        replace(table).replace(version, make_df(spark, ROW_SCHEMA, [("a", version)]))
    (table.path / "000000000001-notes").mkdir()
    superseded = list_superseded_folders(spark, table.path, keep_versions=2)
    assert [Path(path).name[:21] for path in superseded] == [
        f"{n:012}-snapshot" for n in range(3)
    ]
    assert list_superseded_folders(spark, table.path) == []


def test_upserts_deletes_and_compaction_match_dict_semantics(spark, table):
    history = [{}]
    for version in range(8):
        changes = {
            f"k{version % 3}": version,
            f"only{version}": 1,
            f"only{version - 2}": None,
        }
        table.upsert(version, make_df(spark, ROW_SCHEMA, list(changes.items())))
        history.append(
            {k: v for k, v in {**history[-1], **changes}.items() if v is not None}
        )
        assert collect_sorted_rows(table.read()) == sorted(history[-1].items())
    assert collect_sorted_rows(read_keyed_table(spark, table.path)) == sorted(
        history[-1].items()
    )
    assert collect_sorted_rows(table.read(before=5)) == sorted(history[5].items())
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_writer_expires_only_its_own_old_versions(spark, table):
    table.replace(0, make_df(spark, ROW_SCHEMA, [("a", 0)]))
    second_writer = replace(table, keep_versions=2)
    for version in range(1, 6):
        second_writer.replace(version, make_df(spark, ROW_SCHEMA, [("a", version)]))
    assert sorted(int(path.name[:12]) for path in table.path.iterdir()) == [0, 3, 4, 5]


def test_upsert_is_atomic_and_idempotent_on_retry(spark, table):
    table.upsert(0, make_df(spark, ROW_SCHEMA, [("a", 1)]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "CAST(id AS STRING) AS k", "IF(id = 3, raise_error('stopped'), 1) AS v"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(1, failing_df)
    assert (table.last_version(), collect_sorted_rows(table.read())) == (0, [("a", 1)])
    for _ in range(2):
        table.upsert(1, make_df(spark, ROW_SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_merge_updates_is_order_independent_and_idempotent(spark, odd, tmp_path):
    snapshot_df = read_table(spark, odd, ORDERS)
    updates_df = read_updates(spark, odd)
    is_recent = F.col("changed_at") > F.lit("2025-01-02").cast("timestamp_ntz")
    merge_updates(snapshot_df, updates_df.filter(is_recent), tmp_path, EXPORTED_AT)
    for feed_df in (updates_df.filter(~is_recent), updates_df):
        merged_df = merge_updates(snapshot_df, feed_df, tmp_path, EXPORTED_AT)
        assert_matches_sql(merged_df, load_sql("merge_order_updates"), odd)
