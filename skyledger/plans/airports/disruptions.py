"""Streaks of days with a high cancellation rate at an airport, such as during a storm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_date

from skyledger.functions.text import all_non_empty
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import with_valid_day
from skyledger.sources.tables import read_table


def disruption_spells(flights: DataFrame, min_cancelled_pct: int = 20) -> DataFrame:
    """Find maximal runs of consecutive days with a cancellation rate >= ``min_cancelled_pct``.

    A day without flights ends a run. Each window partition has at most one row per calendar day.
    """
    disrupted_days = (
        with_valid_day(non_empty(flights, "origin"))
        .groupBy("origin", "flight_day")
        .agg(
            count("*").alias("flights"),
            count_if(~all_non_empty("actual_departure")).alias("cancelled"),
        )
        .filter(f"100 * cancelled >= {min_cancelled_pct} * flights")
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy("origin").orderBy("flight_day"))
    return (
        disrupted_days.withColumn("spell", unix_date("flight_day") - row_number)
        .groupBy("origin", "spell")
        .agg(
            F.min("flight_day").alias("first_day"),
            F.max("flight_day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
        )
        .drop("spell")
    )


def airport_disruption_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of consecutive days with at least 20% of an airport's flights cancelled."""
    return disruption_spells(read_table(spark, tables, "flights"))
