import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.operators.skew import MIN_SLICE_ROWS_KEY
from footfall.session import build_session, configured
from footfall.sources.workspace import Workspace
from tests.datasets import write_edge_case_dataset, write_dataset

# Treat keys with a few dozen rows as hot and disable auto-broadcast joins, so small datasets exercise skew handling.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.maxMetadataStringLength": "1000",
        # Without its native library, Hadoop spawns a process for most local file operations.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("footfall-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def site() -> str:
    """Return the path to a dataset with one month of traffic for a small site."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
