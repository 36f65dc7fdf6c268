"""Find the CSV lines that the reports silently drop for having too few fields."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from skyledger.plans.reports import aircraft, airports, delays
from skyledger.sinks.tables import write_table
from skyledger.sources.csv_files import (
    AIRCRAFT_TYPE_COLUMNS,
    field_count,
    count_required_fields,
)
from skyledger.sources.deliveries import drop_header_lines
from skyledger.sources.schemas import AIRCRAFT, AIRLINES, FLIGHTS
from skyledger.sources.tables import read_table
from skyledger.workspace import new_scratch_path

# For each raw line table, the scans that read it and the number of fields each one requires.
SCANS = {
    "flight_lines": {
        "top_airports": count_required_fields(FLIGHTS, airports.FLIGHT_COLUMNS),
        "average_delay": count_required_fields(FLIGHTS, delays.FLIGHT_COLUMNS),
        "popular_aircraft": count_required_fields(FLIGHTS, aircraft.FLIGHT_COLUMNS),
    },
    "airline_lines": {"airlines": count_required_fields(AIRLINES, AIRLINES.names)},
    "aircraft_lines": {
        "aircraft": count_required_fields(AIRCRAFT, AIRCRAFT_TYPE_COLUMNS)
    },
}


def short_lines(lines: DataFrame, min_fields_by_scan: Mapping[str, int]) -> DataFrame:
    """Return one row per (scan, line) pair where the line has fewer fields than the scan requires."""
    scan_requirements = map_from_arrays(
        lit(list(min_fields_by_scan)), lit(list(min_fields_by_scan.values()))
    )
    return (
        drop_header_lines(lines)
        .withColumn("field_count", field_count())
        .filter(col("field_count") < max(min_fields_by_scan.values()))
        .select("*", explode(scan_requirements).alias("scan", "needed"))
        .filter("field_count < needed")
        .select("scan", "file_id", "line_no", "field_count", "line")
    )


def rejected_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine the CSV lines that the reports silently drop, partitioned by scan."""
    output = output or new_scratch_path(spark, "rejected_lines")
    rejected_dfs = [
        short_lines(read_table(spark, tables, name), min_fields)
        for name, min_fields in SCANS.items()
    ]
    return write_table(
        reduce(DataFrame.unionByName, rejected_dfs), f"{output}/quarantine", ["scan"]
    )
