"""Flights by aircraft type, manufacturer and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when, year

from skyledger.functions.text import or_empty, aircraft_type_label
from skyledger.functions.timing import LATE_THRESHOLD_SECONDS, departure_delay
from skyledger.operators import registers
from skyledger.operators.filters import non_empty
from skyledger.operators.joins import join_lookup
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.operators.ranking import number_rows
from skyledger.operators.registers import UNITED_STATES, count_identical_rows
from skyledger.plans.reports.aircraft import flights_per_tail, type_ranking_order
from skyledger.sinks.tables import write_table
from skyledger.sources.schemas import DEPARTURE_TIME_COLUMNS
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint, new_scratch_path

VALID_YEAR_PATTERN = r"^[1-9][0-9]{3}\z"


def join_airline_and_aircraft_type(
    flights: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Enrich a country's flights with airline name and aircraft type, dropping unmatched flights."""
    flights_with_airline = registers.with_airline(flights, airlines, country)
    return registers.with_aircraft_type(flights_with_airline, aircraft).select(
        "flight_id",
        or_empty("flight_date"),
        or_empty("origin"),
        "tail_number",
        "airline",
        "manufacturer",
        "model",
        aircraft_type_label().alias("aircraft_type"),
    )


def rank_aircraft_types(
    flights: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Rank each airline's aircraft types, with flight count, aircraft count and share of flights."""
    airline_lookup = count_identical_rows(registers.airline_names(airlines, country))
    flight_counts = checkpoint(flights_per_tail(flights))
    per_tail = join_lookup(flight_counts, airline_lookup, ["carrier_code"]).selectExpr(
        "airline", "tail_number", "flights * entries AS flights"
    )
    per_type = (
        per_tail.join(
            count_identical_rows(registers.aircraft_types(aircraft)), "tail_number"
        )
        .groupBy("airline", "manufacturer", "model")
        .agg(
            expr("sum(flights * entries) AS flights"),
            count_distinct("tail_number").alias("tails"),
        )
    )
    ranked = number_rows(per_type, type_ranking_order(), within=["airline"])
    totals = ranked.groupBy("airline").agg(F.sum("flights").alias("total"))
    share = (col("flights") / col("total")).alias("share")
    return join_lookup(ranked, totals, ["airline"]).select(
        *per_type.columns, share, "place"
    )


def delay_by_age(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Aggregate departure delay by manufacturer and aircraft age in the year of the flight.

    The age is null when ``year_built`` is invalid or later than the year of the flight.
    """
    per_tail = (
        with_parseable_clocks(
            with_valid_day(non_empty(flights, "tail_number")), DEPARTURE_TIME_COLUMNS
        )
        .groupBy("tail_number", year("flight_day").alias("flight_year"))
        .agg(
            count("*").alias("flights"),
            count_if(departure_delay() >= LATE_THRESHOLD_SECONDS).alias("late"),
            F.sum(departure_delay()).alias("delay_s"),
        )
    )
    year_built = when(
        col("year_built").rlike(VALID_YEAR_PATTERN), col("year_built").try_cast("int")
    )
    aircraft_lookup = aircraft.select(
        "tail_number", or_empty("manufacturer"), year_built.alias("built")
    )
    age = expr("if(built <= flight_year, flight_year - built, NULL) AS age_years")
    return (
        per_tail.join(count_identical_rows(aircraft_lookup), "tail_number")
        .groupBy("manufacturer", age)
        .agg(
            expr("sum(flights * entries) AS flights"),
            count_distinct("tail_number").alias("tails"),
            expr("sum(late * entries) AS late"),
            expr(
                "sum(double(delay_s) * entries) / sum(flights * entries) AS mean_delay_s"
            ),
        )
    )


def flight_star(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table of US flights with their airline names and aircraft types."""
    output = output or new_scratch_path(spark, "flight_star")
    enriched_flights = join_airline_and_aircraft_type(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )
    return write_table(enriched_flights, f"{output}/star")


def aircraft_type_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each US airline's aircraft types, with flight count, fleet size and share of flights."""
    return rank_aircraft_types(
        *read_tables(spark, tables, "flights", "airlines", "aircraft")
    )


def delay_by_aircraft_age(spark: SparkSession, tables: str) -> DataFrame:
    """Report departure delay by aircraft manufacturer and age."""
    return delay_by_age(*read_tables(spark, tables, "flights", "aircraft"))
