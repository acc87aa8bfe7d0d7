"""Shared fixtures for the Spark session, test lakes and input data exports."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewarden.lake import Lake
from lakewarden.sources.buckets import BUCKETS_CONFIG_KEY
from tests import exports
from tests.helpers import settings
from tests.shop import LOADS, put_load

# Tests run thousands of tiny jobs, and Hadoop spawns a process for each local file it writes.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    + (" -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST, to catch results that depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake with isolated databases."""
    return Lake.at(spark, str(tmp_path / "lake"), name=f"test_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def buckets(spark: SparkSession) -> Iterator[int]:
    """Force multiple buckets so that small test tables use the same layout as large ones."""
    with settings(spark, {BUCKETS_CONFIG_KEY: "4"}):
        yield 4


@pytest.fixture
def shop(lake: Lake) -> Lake:
    """Return a lake seeded with raw loads for a small sample shop."""
    for (entity, load_date), lines in LOADS.items():
        put_load(lake, entity, load_date, lines)
    return lake


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_root: Path) -> str:
    """Return the path to a realistic sample export."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small export with duplicate keys and many edge-case values, and return its path."""
    return exports.write(
        tmp_path_factory.mktemp("hostile"), exports.generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export of empty tables and return its path."""
    return exports.write(tmp_path_factory.mktemp("empty"), {})
