"""Shared fixtures: a local Spark session and test data directories."""

from __future__ import annotations

import pytest

from order_insights.session import build_session
from order_insights.sources import storage
from tests.marketplace import generate_edge_case_tables
from tests.support import assert_scalable, sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def checked_scratch_tables():
    """Apply the scalability checks for final plans to every materialized intermediate result."""
    original_stored_copy = storage._stored_copy

    def check_and_store(spark, df, folder):
        assert_scalable(df)
        return original_stored_copy(spark, df, folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "_stored_copy", check_and_store)
        yield


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)
