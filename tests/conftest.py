"""Shared Spark session and dataset fixtures."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import EdgeCaseData
from tests.building import write_dataset

# The tests run hundreds of tiny jobs, so compilation and process startup dominate the runtime.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow two attempts per task, so failed tasks are retried as on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            JVM_OPTIONS if sys.platform == "linux" else "",
        )
        .config("spark.default.parallelism", "2")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(datasets) -> Path:
    return datasets / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseData(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_tables) -> Path:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_dataset(tmp_path_factory.mktemp("empty"))
