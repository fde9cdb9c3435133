"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from peerprice.session import build_session
from tests.messy import make_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour UTC offset with daylight saving exposes time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, small_dir):
    """Write the smallest sample tables plus dense, deliberately dirty rows on separate routes."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **make_messy_tables(small_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
