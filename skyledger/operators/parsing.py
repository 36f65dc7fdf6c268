"""Helpers that add typed columns to flight records, parsing each string only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from skyledger.functions.clocks import clock_seconds
from skyledger.functions.dates import strict_date, year_number
from skyledger.sources.schemas import TIME_COLUMNS


def with_computed(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Spark inlines a plain ``withColumn`` expression into every filter on that column. A generator
    prevents the inlining while still allowing predicate pushdown on other columns.
    """
    return df.select("*", explode(array(expr)).alias(output_col))


def with_clocks(
    flights: DataFrame, time_cols: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Add ``<time_col>_s`` for each time column: seconds since midnight, or null if unparseable."""
    for time_col in time_cols:
        flights = with_computed(flights, f"{time_col}_s", clock_seconds(time_col))
    return flights


def with_parseable_clocks(
    flights: DataFrame, time_cols: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Keep flights whose ``time_cols`` can all be parsed, and add ``<time_col>_s`` for each."""
    all_parsed = " AND ".join(f"{time_col}_s IS NOT NULL" for time_col in time_cols)
    return with_clocks(flights, time_cols).filter(all_parsed)


def with_valid_day(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid ``yyyy-MM-dd`` date, and add it as ``flight_day``."""
    return with_computed(flights, "flight_day", strict_date()).filter(
        "flight_day IS NOT NULL"
    )


def with_valid_year(flights: DataFrame) -> DataFrame:
    """Keep flights whose date starts with a four-digit year, and add it as ``flight_year``."""
    return with_computed(flights, "flight_year", year_number()).filter(
        "flight_year IS NOT NULL"
    )
