import os

import pytest
from pyspark.sql import SparkSession


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = (SparkSession.builder.master("local[4]")
               .appName("trendline-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")
