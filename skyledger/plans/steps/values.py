"""Row-level derived columns used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import MILLIS_PER_SECOND, clock_millis
from skyledger.functions.dates import year_text
from skyledger.functions.text import report_line, aircraft_type_label
from skyledger.functions.timing import arrival_difference, departure_difference
from skyledger.operators.parsing import with_clocks
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.delays.drill_down import flight_delays
from skyledger.plans.reports.aircraft import compute_popular_types
from skyledger.plans.reports.airports import departures_by_airport
from skyledger.sources.tables import read_table, read_tables


def year_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the year prefix of each flight's date as a string."""
    flights = read_table(spark, tables, "flights")
    return flights.select("flight_id", "flight_date", year_text().alias("year_text"))


def clock_to_millis(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Parse each scheduled departure as milliseconds since midnight, or null if unparseable."""
    millis = clock_millis("scheduled_departure", strict).alias("millis")
    return read_table(spark, tables, "flights").select(
        "flight_id", "scheduled_departure", millis
    )


def clock_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Subtract each flight's scheduled times from its actual times, in signed milliseconds."""
    return with_clocks(read_table(spark, tables, "flights")).select(
        "flight_id",
        (departure_difference() * MILLIS_PER_SECOND).alias("departure_ms"),
        (arrival_difference() * MILLIS_PER_SECOND).alias("arrival_ms"),
    )


def total_delay(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Return the airline and departure plus arrival delay of the year's completed US flights."""
    return flight_delays(spark, tables, year).select("airline", "delay_ms")


def aircraft_label(spark: SparkSession, tables: str) -> DataFrame:
    """Label every row of the aircraft table with its manufacturer and model."""
    aircraft = read_table(spark, tables, "aircraft")
    return aircraft.select("tail_number", aircraft_type_label().alias("aircraft_type"))


def format_list(spark: SparkSession, tables: str) -> DataFrame:
    """Format each US airline's most flown aircraft types in the archive as a bracketed list."""
    return compute_popular_types(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )


def format_report_line(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Format each airport's departure count for the year as a report line."""
    counts = departures_by_airport(read_table(spark, tables, "flights"), year)
    return counts.select(report_line("origin", "departures").alias("line"))
