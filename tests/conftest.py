import os

import pytest
from pyspark.sql import SparkSession

from parcelmill import settings
from parcelmill.session import build_session
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Fail tests on codegen errors instead of falling back to slower interpreted execution.
        "spark.sql.codegen.fallback": "false",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def skewed_spark(spark) -> SparkSession:
    """Return a session with small file splits, a low hot-key threshold and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 100)
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def cluster_like(spark) -> SparkSession:
    """Return a session that plans small tables like large ones: no broadcasts or partition coalescing."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 100)
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
