import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.markets import make_edge_case_market, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with daylight saving, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Beyond this limit Spark evicts skipped stages first, even those a test needs for its stage metrics.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_values = {}

    def set_config(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_config
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample():
    """Return the data directory of a sample market with about 50 symbols."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the data directory of a sample market with about 500 symbols."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("awkward"), make_edge_case_market())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def market(request):
    """Parametrize a test over the realistic and edge-case data directories."""
    return request.getfixturevalue(request.param)
