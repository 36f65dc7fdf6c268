"""Scale a job's parallelism to the row count of its input tables.

Spark splits scans by compressed size and uses a fixed number of shuffle partitions. A flight
record is over ten times larger in a sort or hash table than in Parquet, so without tuning, stages
that buffer full records would need more memory per task as the tables grow.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from skyledger.session import clone_session
from skyledger.sources.tables import read_tables

ROWS_IN_MEMORY_SETTING = "spark.skyledger.rowsInMemory"
DEFAULT_ROWS_IN_MEMORY = 500_000

_TASK_SETTINGS = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
# Smaller than a compressed record, so AQE does not coalesce partitions that are already full.
_SHUFFLED_BYTES_PER_ROW = 32


def build_sized_session(
    spark: SparkSession, tables: str, *table_names: str
) -> SparkSession:
    """Return a session that bounds the rows per scan and shuffle task for the given tables.

    The tables must be read through the returned session. Query plans are unchanged, so skewed keys
    are still partially aggregated before the shuffle. Parquet row groups are never split. If the
    tables fit in a single task, the caller's session is returned.
    """
    max_rows = int(spark.conf.get(ROWS_IN_MEMORY_SETTING, str(DEFAULT_ROWS_IN_MEMORY)))
    row_count = sum(df.count() for df in read_tables(spark, tables, *table_names))
    if row_count <= max_rows:
        return spark
    num_tasks = max(
        math.ceil(row_count / max_rows), spark.sparkContext.defaultParallelism
    )
    settings = {
        key: max(num_tasks, int(spark.conf.get(key) or 0)) for key in _TASK_SETTINGS
    }
    settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = (
        max_rows * _SHUFFLED_BYTES_PER_ROW
    )
    return clone_session(spark, settings)
