"""Skew-aware joins of narrow rows to a per-group lookup table, balanced at any data size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyledger.operators.joins import SALT_COLUMN, HotKeys, rows_per_task

_MIN_ROWS_PER_SALT = 100


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than half the average shuffle partition.

    The threshold is raised to at least ``_MIN_ROWS_PER_SALT``, then capped at ``rows_per_task``.
    """
    spark = df.sparkSession
    threshold = df.count() // (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    return HotKeys.of(
        df, keys, limit=min(max(threshold, _MIN_ROWS_PER_SALT), rows_per_task(spark))
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    crowded: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join, salting skewed keys to spread their rows across tasks.

    The salt is derived from each row's values and input partition id. This spreads both distinct
    rows in the same partition and identical rows in different partitions.
    """
    crowded = crowded or find_skewed_keys(df, keys)
    if not crowded.total_lanes:
        return df.join(lookup_df, list(keys), how)
    hashed_df = df.withColumn("_lot", F.hash(spark_partition_id(), *df.columns))
    salted_df = crowded.scatter(hashed_df, by="_lot").drop("_lot")
    return salted_df.join(crowded.replicate(lookup_df), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )
