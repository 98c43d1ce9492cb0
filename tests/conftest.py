"""Shared fixtures for the Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from wattledger.session import CHECKPOINT_SETTING, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = create_session("wattledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return str(data_root / "sf0.1")
