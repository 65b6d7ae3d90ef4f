"""Shared fixtures for the Spark session and test data directories."""

import pytest

from reelcast.session import build_session
from tests import small_tables
from tests.support import settings, get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to exercise the query plans used on large data."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture(scope="session")
def supplied():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **small_tables.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"), **small_tables.WORKED_EXAMPLE
    )


@pytest.fixture(scope="session")
def learnable(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **small_tables.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
