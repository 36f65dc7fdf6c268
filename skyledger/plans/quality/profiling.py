"""Missing values, cardinality and skew of text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from skyledger.functions.aggregates import most_frequent
from skyledger.operators.ranking import count_by
from skyledger.sources.schemas import FLIGHT_TEXT_COLUMNS
from skyledger.sources.tables import read_table


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of exact statistics per column in a single scan.

    Nulls and empty strings are counted separately and excluded from the value statistics.
    """
    values = df.unpivot([], list(columns), "column_name", "value")
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    return (
        count_by(values, ["column_name", "value"], "rows")
        .union(zero_counts)
        .withColumn("present", expr("nullif(value, '')"))
        .groupBy("column_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(if(value IS NULL, rows, 0)) AS nulls"),
            expr("sum(if(value = '', rows, 0)) AS empties"),
            expr("count(present) AS distinct_values"),
            expr("max(length(present)) AS max_length"),
            most_frequent("present", "rows").alias("top_value"),
            expr("max(if(present IS NULL, NULL, rows)) AS top_count"),
        )
    )


def flight_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the archive's text columns: missing, distinct, longest and most frequent values."""
    return profile_text_columns(
        read_table(spark, tables, "flights"), FLIGHT_TEXT_COLUMNS
    )
