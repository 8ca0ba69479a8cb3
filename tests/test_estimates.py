"""Check that approximate and iterative results match brute-force references within tolerance."""

import math

import numpy as np
import pytest

from order_insights.operators.crossed_effects import adjusted_levels
from order_insights.operators.geometric_median import geometric_medians
from order_insights.operators.profiling import estimate_distinct_counts, find_hot_keys
from order_insights.plans import delivery_risk, geography, profiling
from order_insights.plans.sql import expand_subqueries
from tests.support import connect_duckdb, make_df, collect_sorted_rows

MEASURES = ["item_count", "seller_count", "total_price", "total_freight"]


def run_reference_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_subqueries(sql)).fetchall()


def assert_near_quantile(estimate, values, probability):
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    min_rank = max(math.floor((probability - 0.001) * len(values)), 1)
    max_rank = min(math.ceil((probability + 0.001) * len(values)) + 1, len(values))
    assert values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6


def smallest_mean_distance(points):
    """Minimise the mean distance by coarse-to-fine grid search from the best input point."""

    def find_best_centre(candidates):
        distances = np.linalg.norm(candidates[:, None] - points, axis=2).mean(axis=1)
        return candidates[distances.argmin()], distances.min()

    offsets = np.linspace(-1, 1, 9)
    grid = np.array([(dx, dy) for dx in offsets for dy in offsets])
    centre, distance = find_best_centre(np.unique(points, axis=0))
    for iteration in range(60):
        centre, distance = find_best_centre(
            centre + grid * np.ptp(points, axis=0) * 0.7**iteration
        )
    return distance


def assert_geometric_medians(result_df, groups):
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == sorted(groups)
    for key, n_points, x, y, distance in rows:
        points = np.array(groups[key])
        assert n_points == len(points)
        assert distance == pytest.approx(
            np.linalg.norm(points - (x, y), axis=1).mean(), abs=1e-12
        )
        assert distance <= 1.001 * smallest_mean_distance(points)


def solve_ridge_coefficients(rows, penalty):
    """Solve the ridge normal equations on the full design matrix; return adjusted group means."""
    groups, controls, outcome = map(np.array, zip(*rows))
    design = np.hstack(
        [factor[:, None] == np.unique(factor) for factor in (groups, controls)]
    ).astype(float)
    regularized_gram = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.solve(regularized_gram, design.T @ (outcome - outcome.mean()))
    return dict(zip(np.unique(groups).tolist(), outcome.mean() + effects))


def test_approx_promised_days_quartiles_per_state(spark, data_dir):
    days = dict(
        run_reference_query(
            data_dir,
            "SELECT customer_state, list(promised_days) FROM {{order_analysis_table}} "
            "WHERE customer_state IS NOT NULL GROUP BY ALL",
        )
    )
    rows = delivery_risk.approx_promised_days_quartiles(spark, data_dir).collect()
    assert sorted(row.customer_state for row in rows) == sorted(days)
    for state, count, min_days, *quartiles, max_days in rows:
        assert (count, min_days, max_days) == (
            len(days[state]),
            min(days[state]),
            max(days[state]),
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, days[state], probability)


def test_approx_complexity_medians(spark, data_dir):
    list_exprs = ", ".join(f"list({name})" for name in MEASURES)
    sql = f"SELECT is_late, count(item_count), {list_exprs} "
    sql += "FROM {{order_analysis_table}} GROUP BY ALL"
    expected = sorted(run_reference_query(data_dir, sql), reverse=True)
    rows = sorted(delivery_risk.approx_complexity_medians(spark, data_dir).collect())
    for (_, n_orders, *medians), (_, count, *measures) in zip(
        rows, expected, strict=True
    ):
        assert n_orders == count
        for median, values in zip(medians, measures, strict=True):
            assert_near_quantile(median, values, 0.5)


def test_approx_distinct_counts(spark, data_dir):
    sql = "SELECT table_name, column_name, n_rows - n_missing, n_distinct FROM {{profile_columns}}"
    rows = sorted(profiling.approx_distinct_counts(spark, data_dir).collect())
    for row, (*exact_fields, n_distinct) in zip(
        rows, sorted(run_reference_query(data_dir, sql)), strict=True
    ):
        assert list(row[:3]) == exact_fields
        assert abs(row.approx_distinct - n_distinct) <= max(0.05 * n_distinct, 3)
        assert min(n_distinct, 1) <= row.approx_distinct <= row.n_values


def test_approx_distinct_counts_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("id % 200000 / 7 AS number", "'' AS blank")
    estimates = {
        row.column_name: row.approx_distinct
        for row in estimate_distinct_counts({"t": df}).collect()
    }
    assert estimates == {"number": pytest.approx(200_000, rel=0.03), "blank": 1}


def test_approx_hot_keys(spark, data_dir):
    foreign_keys = {
        (schema.name, key)
        for schema, keys in profiling.FOREIGN_KEYS.items()
        for key in keys
    }
    counts = run_reference_query(
        data_dir,
        "SELECT table_name, column_name, value, count(*) AS n, "
        "sum(n) OVER (PARTITION BY table_name, column_name) AS total FROM {{raw_cells}} "
        "WHERE value IS NOT NULL GROUP BY table_name, column_name, value QUALIFY 100 * n >= total",
    )
    expected = sorted(row[1:] for row in counts if row[:2] in foreign_keys)
    assert collect_sorted_rows(profiling.approx_hot_keys(spark, data_dir)) == expected


def test_finds_hot_keys_at_exact_threshold_regardless_of_partitioning(spark):
    key_expr = "CASE WHEN id < 500 THEN -1 WHEN id >= 25000 AND id % 50 = 0 THEN -2 ELSE id END AS k"
    df = spark.range(50_000, numPartitions=7).selectExpr(key_expr)
    assert collect_sorted_rows(find_hot_keys(df, "k", 0.01)) == [
        ("k", "-1", 500, 50_000),
        ("k", "-2", 500, 50_000),
    ]


def test_geometric_medians_of_zip_prefixes(spark, data_dir):
    sql = (
        "SELECT geolocation_zip_code_prefix AS prefix, list([geolocation_lat, geolocation_lng]) "
        "FROM raw_geolocation WHERE prefix IS NOT NULL AND geolocation_lat BETWEEN -34 AND 6 "
        "AND geolocation_lng BETWEEN -74 AND -32 GROUP BY ALL"
    )
    assert_geometric_medians(
        geography.zip_geometric_medians(spark, data_dir),
        dict(run_reference_query(data_dir, sql)),
    )


def test_geometric_medians_of_degenerate_groups(spark):
    rng = np.random.default_rng(4)
    groups = {
        "coinciding": [(-20.1, -45.7)] * 7,
        "on a line": [(0.0, 0.0), (1.0, 2.0), (2.0, 4.0), (50.0, 100.0), (51.0, 102.0)],
        "mean on a point": [
            (0.0, 0.0),
            (-1.0, 0.0),
            (-1.0, 0.0),
            (-1.0, 0.0),
            (3.0, 0.0),
        ],
        "narrow majority": [(0.0, 0.0)] * 101 + [(1.0, 1.0)] * 100,
        "nearly coinciding": [(-20.0, -45.0)] * 300 + [(-20.0, -45.000001)],
    }
    for index in range(40):
        coords = rng.normal(size=(5, 2)) * 10.0 ** rng.integers(-5, 2, size=(5, 1))
        groups[f"scales {index}"] = np.repeat(
            coords, rng.integers(1, 9, 5), axis=0
        ).tolist()
    rows = [(key, *point) for key, points in groups.items() for point in points]
    result_df = geometric_medians(
        make_df(spark, "g string, a double, b double", rows), "g", "a", "b"
    )
    assert_geometric_medians(result_df, groups)
    assert collect_sorted_rows(result_df.filter("g = 'coinciding'")) == [
        ("coinciding", 7, -20.1, -45.7, 0.0)
    ]


def test_seller_adjusted_state_risk(spark, data_dir):
    orders = run_reference_query(
        data_dir,
        "SELECT any_value(customer_state), arg_min(seller_id, row_no), any_value(is_late) "
        "FROM {{order_analysis_table}} JOIN raw_order_items USING (order_id) "
        "WHERE customer_state IS NOT NULL AND seller_id IS NOT NULL GROUP BY order_id",
    )
    expected_rates = solve_ridge_coefficients(orders, 20) if orders else {}
    rows = delivery_risk.seller_adjusted_state_risk(spark, data_dir).collect()
    assert sorted(row.customer_state for row in rows) == sorted(expected_rates)
    for state, count, rate, adjusted_rate in rows:
        labels = [is_late for order_state, _, is_late in orders if order_state == state]
        assert (count, rate) == (len(labels), pytest.approx(100 * np.mean(labels)))
        assert adjusted_rate == pytest.approx(100 * expected_rates[state], rel=1e-3)


def test_effects_are_separated_when_groups_and_controls_are_nearly_collinear(spark):
    rng = np.random.default_rng(5)
    groups = rng.integers(0, 6, 20_000)
    controls = groups + (rng.random(20_000) < 0.02)
    is_late = (rng.random(20_000) < 0.05 + 0.05 * controls).astype(int)
    rows = list(zip(groups.tolist(), controls.tolist(), is_late.tolist()))
    result_df = adjusted_levels(
        make_df(spark, "g int, c int, y int", rows), "g", "c", "y", penalty=1.0
    )
    assert dict(result_df.select("g", "adjusted").collect()) == pytest.approx(
        solve_ridge_coefficients(rows, 1), rel=1e-3
    )
