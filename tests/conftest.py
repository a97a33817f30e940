"""Shared pytest fixtures for Spark sessions and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from kithgraph.session import build_session
from tests.folders import write_empty_folder, write_skewed_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session with task retries. Its time zone observes daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("kithgraph tests", "local[*, 2]", settings)


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with a low rows-per-task limit, so small graphs exercise the skew handling for high-degree vertices."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def shuffling(spark) -> SparkSession:
    """A session with AQE and automatic broadcast joins disabled, so plans are static and small tables are shuffled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root folder containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def skewed_folder(tmp_path_factory) -> str:
    return write_skewed_folder(tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_empty_folder(tmp_path_factory.mktemp("empty"))
