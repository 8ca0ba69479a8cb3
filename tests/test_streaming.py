"""Streams give the batch result however the rows arrive and wherever the job is stopped."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from order_insights.modeling.evaluation import quality
from order_insights.modeling.model import LateRiskModel
from order_insights.plans import live, prediction
from order_insights.plans.sql import expand_subqueries, load_sql
from order_insights.sources.keyed_table import read_keyed_table
from order_insights.sources.tables import ORDER_UPDATES_SCHEMA
from order_insights.streaming import orders
from order_insights.streaming.runner import read_parquet_stream
from tests.support import TABLE_NAMES, assert_matches_sql, assert_same_rows, configured

STREAMS = [
    live.stream_latest_order_state,
    live.stream_daily_late_rate,
    live.stream_overdue_orders,
    live.stream_validation_summary,
    live.stream_approval_features,
    live.stream_item_summary,
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def simulate_file_arrivals(source_dir, data_dir, streamed, parts):
    """Copy a data folder, pausing after each of several files of the ``streamed`` table."""
    for name in TABLE_NAMES:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
    for name in sorted(TABLE_NAMES, key=streamed.__eq__):
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        step = parts if name == streamed else 1
        for part in range(step):
            rows = table.take(list(range(part, len(table), step)))
            pq.write_table(rows, data_dir / f"{name}.parquet" / f"{part}.parquet")
            if name == streamed:
                yield part


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_the_table_is_right_after_every_arrival_and_every_stop(
    spark, odd, tmp_path, monkeypatch, stream
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    streamed = (
        "raw_order_items" if stream is live.stream_item_summary else "order_updates"
    )
    start = orders.LiveTable.start

    def start_and_stop_before_the_commit(self):
        def store(batch, number):
            self.store(batch, number)
            raise RuntimeError("stopped")

        return start(replace(self, store=store))

    for part in simulate_file_arrivals(odd, data_dir, streamed, 3):
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(
                    orders.LiveTable, "start", start_and_stop_before_the_commit
                )
                stream(spark, data_dir, output_dir)
        assert_matches_sql(
            stream(spark, data_dir, output_dir), load_sql(stream.__name__), data_dir
        )
    assert_matches_sql(
        stream(spark, data_dir, output_dir), load_sql(stream.__name__), odd
    )


def test_streamed_risk_is_the_saved_models_batch_score_however_rows_arrive(
    spark, odd, tmp_path
):
    for _ in simulate_file_arrivals(odd, tmp_path / "data", "order_updates", 2):
        streamed = prediction.stream_order_risk(
            spark, tmp_path / "data", tmp_path / "out"
        )
    model = LateRiskModel.load(spark, tmp_path / "out/feed_model")
    expected = model.score(live.stream_approval_features(spark, odd)).select(
        streamed.columns
    )
    assert streamed.select("late_probability").distinct().count() > 5
    assert_same_rows(streamed.collect(), expected.collect())


def test_streamed_risk_foretells_the_late_deliveries_of_the_feed(spark, sample, empty):
    labels = (
        live.stream_latest_order_state(spark, sample)
        .select("order_id", "is_late")
        .dropna()
    )
    scored = prediction.stream_order_risk(spark, sample).join(labels, "order_id")
    assert quality(scored).first().roc_auc > 0.6
    assert prediction.stream_order_risk(spark, empty).isEmpty()


def test_a_backlog_is_worked_off_in_batches_and_each_failure_is_kept_once(
    spark, odd, tmp_path
):
    list(simulate_file_arrivals(odd, tmp_path / "data", "order_updates", 4))
    feed = read_parquet_stream(
        spark,
        tmp_path / "data/order_updates.parquet",
        ORDER_UPDATES_SCHEMA,
        batch_bytes=1,
    )
    summary = orders.validation_summary(feed, tmp_path / "summary")
    assert_matches_sql(summary.catch_up(), load_sql("stream_validation_summary"), odd)
    assert summary.table.last_version() == 3
    report = read_keyed_table(spark, tmp_path / "summary/failures")
    expected = (
        'SELECT "index" AS update_id, "column", "check" FROM {{validate_order_updates}}'
    )
    assert_matches_sql(
        report.select("update_id", "column", "check"), expand_subqueries(expected), odd
    )


def test_a_running_stream_follows_new_files(spark, odd, tmp_path):
    files = simulate_file_arrivals(odd, tmp_path / "data", "order_updates", 2)
    next(files)
    feed = read_parquet_stream(
        spark, tmp_path / "data/order_updates.parquet", ORDER_UPDATES_SCHEMA
    )
    state = orders.latest_order_state(feed, tmp_path / "state")
    query = state.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        next(files)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(state.table.read(), load_sql("stream_latest_order_state"), odd)
