import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose results that depend on the session time zone.

    A failed task is retried once, to mimic task retries on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Dummy access key for tests.
        .config("spark.executorEnv.ISOTHERM_API_KEY", builders.ACCESS_KEY)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the realistic sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
