"""Load a delivery's CSV files into Parquet tables.

Raw values are preserved: nothing is trimmed, unquoted or validated, empty fields load as empty
strings, and duplicate lines and keys are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.tables import write_table
from skyledger.sources.csv_files import (
    REPORT_FLIGHT_COLUMNS,
    read_aircraft,
    read_airlines,
    read_flights,
)
from skyledger.sources.deliveries import FULL_SIZE, unpacked_delivery
from skyledger.workspace import new_scratch_path


def load_flights(
    spark: SparkSession,
    tables: str,
    columns: Sequence[str] = REPORT_FLIGHT_COLUMNS,
    output: str | None = None,
) -> DataFrame:
    """Load the given columns of the flight CSV files into a table, overwriting any previous load."""
    output = output or new_scratch_path(spark, "load_flights")
    with unpacked_delivery(spark, tables, "flight_lines") as prefix:
        return write_table(
            read_flights(spark, prefix, FULL_SIZE, columns), f"{output}/flights"
        )


def load_airlines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the carrier registry from CSV into a table, overwriting any previous load."""
    output = output or new_scratch_path(spark, "load_airlines")
    with unpacked_delivery(spark, tables, "airline_lines") as prefix:
        return write_table(read_airlines(spark, prefix), f"{output}/airlines")


def load_aircraft(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load tail numbers and types from CSV into a table, overwriting any previous load."""
    output = output or new_scratch_path(spark, "load_aircraft")
    with unpacked_delivery(spark, tables, "aircraft_lines") as prefix:
        return write_table(read_aircraft(spark, prefix), f"{output}/aircraft")
