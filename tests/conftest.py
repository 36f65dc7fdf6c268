"""Shared fixtures for Spark sessions and table folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from skyledger.session import build_session, clone_session
from skyledger.sources.schemas import TABLES
from tests.builders import write_tables
from tests.odd_data import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session in an unusual time zone, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session that simulates large inputs: no broadcasts or coalescing, low hot-key threshold."""
    settings = {
        BROADCAST_BYTES_SETTING: -1,
        ROWS_PER_TASK_SETTING: 200,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))
