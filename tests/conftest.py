"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support import stoppable_writes, create_session_with_conf
from wardflow.session import TASK_ROWS_SETTING, build_session
from wardflow.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that simulates large inputs with small partitions and no auto-broadcast."""
    conf = {
        TASK_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return create_session_with_conf(spark, conf)


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session", autouse=True)
def writes_can_be_stopped():
    with stoppable_writes():
        yield


@pytest.fixture
def home(spark, tmp_path):
    """Create an empty database in its own temporary directory."""
    return Database.create(spark, location=str(tmp_path / "home"))
