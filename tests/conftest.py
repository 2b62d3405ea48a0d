"""Shared fixtures: a single Spark session and the dataset for end-to-end query tests."""

import os

import pytest

from cardsift import Lake, build_session
from cardsift.session import setting
from tests.comparing import connect_duckdb

# Without native libraries, Hadoop spawns a process per local file; vfork reduces that overhead.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(os.environ.get("TEST_MASTER", "local[*]"), config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small inputs shuffle into multiple partitions, like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
