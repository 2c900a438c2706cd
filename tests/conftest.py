"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from desklens.session import get_session
from desklens.sources.warehouse import Warehouse
from tests import messy
from tests.helpers import (
    NON_UTC_CONF,
    write_landing_files,
    paths_for_large_data,
    session_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The remaining settings only reduce startup overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = get_session("desklens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample tables with 350 tickets."""
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with 3,500 tickets."""
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample tables with 35,000 tickets."""
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Small tables in which most rows are edge cases."""
    return write_landing_files(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_huge(spark):
    with paths_for_large_data(spark):
        yield


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, NON_UTC_CONF):
        yield
