import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from mixwell.operators.joins import BROADCAST_SETTING
from mixwell.workspace import default_settings
from tests import sample_tables
from tests.helpers import Tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="run the job tests on this folder of TEST_DATA_DIR instead of the built sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # This time zone has a DST gap on 2025-03-09, which must not affect naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    # Start Spark in a temp directory so workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    """Provide the input tables for the job tests."""
    if name := request.config.getoption("--tables"):
        return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
    folder = tmp_path_factory.mktemp("tables")
    sample_tables.write_all(folder)
    return Tables(str(folder))


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so every join runs as if both sides were large."""
    thresholds = dict.fromkeys(
        ["spark.sql.autoBroadcastJoinThreshold", BROADCAST_SETTING], "-1"
    )
    with default_settings(spark, thresholds):
        yield
