"""Shared storage for checkpoints, staged files and outputs with no explicit path.

Everything is stored under ``spark.checkpoint.dir``, which all executors can access, so that
intermediate results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from skyledger.sources.filesystem import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="skyledger-"))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/skyledger/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, purpose)
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    columns = [expr(aggregate).alias(name) for name, aggregate in metrics.items()]
    return checkpoint(df.observe(observation, *columns)), observation.get
