"""Reading CSV inputs and writing reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.reports import airports, delays
from skyledger.plans.reports.aircraft import compute_popular_types
from skyledger.sinks.tables import write_table
from skyledger.sinks.text_files import read_report, write_report
from skyledger.sources import csv_files
from skyledger.sources.deliveries import FULL_SIZE, unpacked_delivery
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import new_scratch_path


def _transform_flight_files(
    spark: SparkSession, tables: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform the flight lines and materialize the result before their files are cleaned up."""
    with unpacked_delivery(spark, tables, "flight_lines") as prefix:
        lines = csv_files.read_lines(
            spark, prefix + csv_files.FLIGHTS_FILE.format(size=FULL_SIZE)
        )
        return write_table(transform(lines), new_scratch_path(spark, "scan"))


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read all twelve fields of the flight files as strings, with no unquoting or trimming."""
    return project_by_position(spark, tables, "1" * len(FLIGHTS))


def csv_skip_header(spark: SparkSession, tables: str) -> DataFrame:
    """Read the flight files, skipping each file's header and keeping blank lines."""
    return _transform_flight_files(spark, tables, lambda lines: lines)


def csv_drop_invalid(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the flight lines that have enough fields for the mean delay report."""
    is_valid = csv_files.field_count() >= csv_files.count_required_fields(
        FLIGHTS, delays.FLIGHT_COLUMNS
    )
    return _transform_flight_files(spark, tables, lambda lines: lines.filter(is_valid))


def project_by_position(
    spark: SparkSession, tables: str, mask: str = "0001100001"
) -> DataFrame:
    """Read the fields selected by a mask, by default date, origin and actual departure."""
    columns = csv_files.columns_from_mask(FLIGHTS, mask)
    return _transform_flight_files(
        spark, tables, lambda lines: csv_files.parse_lines(lines, FLIGHTS, columns)
    )


def write_key_value_report(
    spark: SparkSession,
    tables: str,
    year: int | str = DEFAULT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write departure counts per airport as a text report, busiest first, and read it back."""
    path = f"{output or new_scratch_path(spark, 'report')}/departures.txt"
    counts = airports.departures_by_airport(read_table(spark, tables, "flights"), year)
    write_report(
        counts.orderBy(*airports.airport_ranking_order()), "origin", "departures", path
    )
    return read_report(spark, path)


def write_list_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a text report of top aircraft types per US airline, sorted by name, and read it back."""
    path = f"{output or new_scratch_path(spark, 'report')}/aircraft_types.txt"
    top_types = compute_popular_types(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )
    write_report(top_types.orderBy("airline"), "airline", "aircraft_types", path)
    return read_report(spark, path)
