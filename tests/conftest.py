"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from ridelog.settings import MIN_BUCKET_ROWS, build_session
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ridelog tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # This zone's midnight DST transitions expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Treat every table as large: disable broadcast joins and always split hot keys."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_BUCKET_ROWS: "2"}
    ):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def uncoalesced(spark):
    """Use 64 shuffle partitions without AQE coalescing so tests can inspect rows per task."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield
