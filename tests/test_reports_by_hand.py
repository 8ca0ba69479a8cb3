"""Tests comparing reports on small synthetic datasets with hand-calculated results."""

import pytest

from order_insights.plans import csv_exchange, delivery_risk, profiling
from tests.support import collect_sorted_rows, write_data_dir


@pytest.fixture(scope="module")
def ten_deliveries(tmp_path_factory):
    """Write ten orders for one state, promised in 8 days and delivered in 1 to 10 (2 are late)."""
    orders = [
        {
            "order_id": f"o{days}",
            "customer_id": "c",
            "order_status": "delivered",
            "order_approved_at": "2024-03-01 00:00:00",
            "order_estimated_delivery_date": "2024-03-09 00:00:00",
            "order_delivered_customer_date": f"2024-03-{1 + days:02} 00:00:00",
        }
        for days in range(1, 11)
    ]
    customers = [{"customer_id": "c", "customer_state": "VK"}]
    data_dir = tmp_path_factory.mktemp("deliveries")
    return write_data_dir(data_dir, raw_orders=orders, raw_customers=customers)


def test_wilson_interval_matches_reference_values(spark, ten_deliveries):
    [row] = collect_sorted_rows(
        delivery_risk.state_risk_intervals(spark, ten_deliveries)
    )
    assert row == pytest.approx(("VK", 10, 20.0, 5.67, 50.98), abs=0.005)


def test_promise_needed_interpolates_delivery_time_percentiles(spark, ten_deliveries):
    [row] = collect_sorted_rows(
        delivery_risk.promise_needed_by_state(spark, ten_deliveries)
    )
    assert row == pytest.approx(("VK", 10, 8.0, 5.5, 9.55))


def test_city_variants_map_to_most_frequent_spelling_across_tables(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        raw_customers=[
            {"customer_city": city} for city in ("são vale", "SAO VALE", "sao vila")
        ],
        raw_sellers=[
            {"seller_city": city} for city in ("são vale", " são vale", None)
        ],
    )
    assert collect_sorted_rows(profiling.city_spelling_variants(spark, data_dir)) == [
        (" são vale", "são vale", 1),
        ("SAO VALE", "são vale", 1),
    ]


def test_duplicate_files_require_same_content_and_target_table(spark, tmp_path):
    files = [
        ("a", "x"),
        ("b", "x"),
        ("a", "x\n"),
        ("a", "x"),
        ("a", ""),
        ("a", ""),
        ("a", "x"),
    ]
    drops = [
        {"drop_id": drop_id, "target_table": target, "csv_text": text}
        for drop_id, (target, text) in enumerate(files)
    ]
    duplicates_df = csv_exchange.csv_duplicate_files(
        spark, write_data_dir(tmp_path, csv_drops=drops)
    )
    assert collect_sorted_rows(duplicates_df) == [(3, "a", 0), (6, "a", 0)]


def test_sellers_are_sorted_by_missed_limits_descending(spark, sample):
    rows = delivery_risk.sellers_by_missed_limits(spark, sample).collect()
    assert rows[0].missed_limit > rows[-1].missed_limit
    assert rows == sorted(rows, key=lambda row: (-row.missed_limit, row.seller_id))
