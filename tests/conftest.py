"""Shared fixtures for the Spark session and data directories."""

import os
from pathlib import Path

import pytest

from kerbline.session import build_session
from tests import awkward
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose accidental timestamp conversions through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Directory of the provided sample dataset with 16,000 tickets."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables generated from edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_source_tables()
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Empty directory for a test's input tables."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
