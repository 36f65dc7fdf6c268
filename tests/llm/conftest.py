"""Spark session fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.joins import ROWS_PER_TASK_SETTING
from skyledger.operators.sieve import BLOOM_FILTER_WORDS_SETTING
from skyledger.session import clone_session


@pytest.fixture(scope="session")
def crowded(cramped: SparkSession) -> SparkSession:
    """A session that forces hot keys, Bloom filter false positives and small Arrow batches."""
    settings = {
        ROWS_PER_TASK_SETTING: 20,
        BLOOM_FILTER_WORDS_SETTING: 4,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    return clone_session(cramped, settings)
