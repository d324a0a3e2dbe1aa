"""Shared pytest fixtures for the SparkSession and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tallyhouse.settings import overridden
from tests import awkward_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with daylight saving time to catch wall-clock logic that assumes UTC.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data keeps multiple shuffle partitions."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small multi-file tables with boundary values, nulls and hot keys."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in awkward_tables.build_tables().items():
        write_table(table, data_dir, rows, files=3)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with an empty version of every table."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in awkward_tables.build_tables():
        write_table(table, data_dir, [])
    return data_dir
