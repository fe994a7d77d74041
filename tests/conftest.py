"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.helpers import LARGE_DATA_CONF, settings, write_tables
from vigilog.session import build_session


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Parametrize a test over broadcast and shuffle lookup joins."""
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")
