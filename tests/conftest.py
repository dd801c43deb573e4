"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from quayside.operators.skew import MIN_SLICE_BYTES_SETTING, MIN_SLICE_ROWS_SETTING
from quayside.session import build_session
from quayside.storage import folders
from quayside.storage.folders import Folder
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -Duser.timezone=UTC",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any TIMESTAMP_NTZ value that is treated as timezone-aware.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: disable auto-broadcast joins and lower the skew thresholds to split small groups."""
    settings = {
        MIN_SLICE_ROWS_SETTING: 8,
        MIN_SLICE_BYTES_SETTING: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def restart_process(monkeypatch):
    """Return a callable that simulates a process restart by resetting the registry of created folders."""
    return lambda: monkeypatch.setattr(folders, "_made_here", {})
