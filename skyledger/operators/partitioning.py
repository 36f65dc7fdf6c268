"""Repartitioning for writes to partitioned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, greatest, spark_partition_id

from skyledger.operators.joins import SALT_COLUMN, HotKeys

# A shuffle is worth its cost only if it reduces the file count by more than this fraction.
MIN_FILE_REDUCTION = 0.75


def repartition_for_write(df: DataFrame, folder: Column) -> DataFrame:
    """Repartition by the partition expression ``folder``, unless already mostly clustered by it.

    Each task writes one file per output partition that it has rows for. Sorted input, such as an
    archive ordered by date, therefore needs no shuffle, and one scan of ``folder`` alone detects
    that. Otherwise small partitions are consolidated and large ones are salted across tasks.
    """
    keyed_df = df.withColumn("_folder", folder)
    num_files, min_files = (
        keyed_df.select(spark_partition_id().alias("task"), "_folder")
        .distinct()
        .select(count("*"), greatest(count_distinct("task"), count_distinct("_folder")))
        .first()
    )
    if num_files - min_files <= MIN_FILE_REDUCTION * num_files:
        return df
    salted_df = HotKeys.of(keyed_df, ["_folder"]).scatter(keyed_df)
    return salted_df.hint("rebalance", "_folder", SALT_COLUMN).drop(
        "_folder", SALT_COLUMN
    )
