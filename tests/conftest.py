"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from reelindex.session import build_session
from reelindex.sinks.marks import WatermarkStore
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables
from tests.settings import LARGE_DATA_SETTINGS
from tests.tables import SMALL_CATALOGUE, generate_random_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_random_tables(seed=7)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, configure):
    """Provide sample tables with default settings, then edge cases with large-data settings."""
    if request.param == "odd":
        configure(LARGE_DATA_SETTINGS)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Provide a factory that writes tables and returns their directory; omitted ones are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def catalogue(spark, tmp_path_factory):
    return ParquetTables(
        spark, write_tables(tmp_path_factory.mktemp("small"), **SMALL_CATALOGUE)
    )


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "target")


@pytest.fixture
def state(spark, tmp_path):
    return WatermarkStore(spark, tmp_path / "state")
