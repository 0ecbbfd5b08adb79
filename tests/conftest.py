"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlens.session import get_session, unless_set
from tests.tables import write_tables

# Disable partition coalescing and automatic broadcast joins, so that small inputs use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Deliberately far from UTC, because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    monkeypatch.setattr("cohortlens.operators.skew.MIN_HOT_ROWS", 100)
    with unless_set(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the test dataset with 1,000 students."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of the test dataset with 10,000 students, enough to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of the test dataset with 100,000 students."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder in which every table is empty except for the saved models."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes rows to a per-test data folder. Each call adds one file per table passed."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")
