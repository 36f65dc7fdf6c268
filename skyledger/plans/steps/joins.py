"""Row-level joins of flights to lookup tables. Unmatched rows are dropped; duplicate keys fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.filters import completed, filter_by_year, non_empty
from skyledger.operators.registers import (
    UNITED_STATES,
    airline_names,
    with_aircraft_type,
    with_airline,
)
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.fleet.types import join_airline_and_aircraft_type
from skyledger.sources.schemas import TIME_COLUMNS
from skyledger.sources.tables import read_tables


def join_broadcast_right(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Add airline names to the year's completed US flights, broadcasting the lookup if it is small."""
    flights, airlines = read_tables(spark, tables, "flights", "airlines")
    joined = with_airline(completed(filter_by_year(flights, year)), airlines)
    return joined.select("flight_id", "airline", *TIME_COLUMNS)


def join_unhinted(spark: SparkSession, tables: str) -> DataFrame:
    """Join US airlines to all their flights, leaving join strategy and skew handling to Spark."""
    flights, airlines = read_tables(spark, tables, "flights", "airlines")
    joined = airline_names(airlines, UNITED_STATES).join(flights, "carrier_code")
    return joined.select("flight_id", "airline", "tail_number")


def join_broadcast_left(spark: SparkSession, tables: str) -> DataFrame:
    """Add the aircraft type to flights, broadcasting the lookup if it is small."""
    joined = with_aircraft_type(*read_tables(spark, tables, "flights", "aircraft"))
    return joined.select("flight_id", "tail_number", "manufacturer", "model")


def join_residual_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the airline and tail number of US flights with a non-empty tail number."""
    joined = with_airline(*read_tables(spark, tables, "flights", "airlines"))
    return non_empty(joined, "tail_number").select("airline", "tail_number")


def join_flight_star(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each US flight with its airline and aircraft type."""
    joined = join_airline_and_aircraft_type(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )
    return joined.select("flight_id", "airline", "manufacturer", "model")


def project_joined(spark: SparkSession, tables: str) -> DataFrame:
    """Select airline, manufacturer and model from the joined flights, keeping duplicates."""
    return join_flight_star(spark, tables).drop("flight_id")
