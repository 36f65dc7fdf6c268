"""Readers for Parquet tables stored under a common root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.schemas import TABLES


def table_path(tables: str, table_name: str) -> str:
    """Return a table's path under the ``tables`` root. It may be a single file or a folder."""
    return f"{tables}/{table_name}.parquet"


def read_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    return spark.read.schema(TABLES[table_name]).parquet(table_path(tables, table_name))


def read_tables(spark: SparkSession, tables: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, tables, name) for name in table_names]
