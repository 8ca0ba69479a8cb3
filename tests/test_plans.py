"""Tests comparing each plan that has an exact SQL equivalent with its reference query."""

import pytest

from order_insights.cli import get_available_plans
from order_insights.plans.sql import has_sql, load_sql
from order_insights.session import run_in_parallel
from tests.support import assert_matches_sql, assert_scalable

PLANS = get_available_plans()


@pytest.mark.parametrize("name", [name for name in PLANS if has_sql(name)])
def test_plan_matches_reference_sql(spark, sample, odd, empty, name):
    def check_plan(data_dir):
        result_df = PLANS[name](spark, data_dir)
        assert_matches_sql(result_df, load_sql(name), data_dir)
        assert_scalable(result_df)

    run_in_parallel(check_plan, (sample, odd, empty))
