"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from reviewlytics.session import build_session
from tests import awkward_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving to expose timestamp shifts."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def input_tables_path(dataset_name: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}", pytrace=False
        )
    return str(Path(data_dir, dataset_name))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a dataset with 1,000 raw reviews."""
    return input_tables_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the path to a dataset with 10,000 raw reviews, enough to evaluate a fitted model."""
    return input_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
