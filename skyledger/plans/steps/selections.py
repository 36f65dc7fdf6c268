"""Filters that select the input rows for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.filters import completed, in_country, filter_by_year, non_empty
from skyledger.operators.registers import UNITED_STATES
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.reports import aircraft, airports, delays
from skyledger.sources.tables import read_table


def filter_country(
    spark: SparkSession, tables: str, country: str = UNITED_STATES
) -> DataFrame:
    """Keep the airlines whose country is an exact match."""
    return in_country(read_table(spark, tables, "airlines"), country)


def filter_year(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Keep the flights whose date starts with the given year."""
    flights = filter_by_year(read_table(spark, tables, "flights"), year)
    return flights.select("flight_id", *airports.FLIGHT_COLUMNS)


def filter_non_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the flights with a non-empty tail number, including whitespace and placeholders."""
    flights = non_empty(read_table(spark, tables, "flights"), "tail_number")
    return flights.select("flight_id", *aircraft.FLIGHT_COLUMNS)


def filter_completed_flights(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Keep the year's flights that both departed and arrived."""
    flights = completed(filter_by_year(read_table(spark, tables, "flights"), year))
    return flights.select("flight_id", *delays.FLIGHT_COLUMNS)


def departed_origins(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Return the origin of every flight that departed in the given year."""
    return airports.select_departure_origins(read_table(spark, tables, "flights"), year)
