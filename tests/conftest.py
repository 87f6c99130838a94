from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoalkit.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(params=["small", "awkward"])
def data(request) -> str:
    """Run the test against both the standard dataset and the hand-written edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
