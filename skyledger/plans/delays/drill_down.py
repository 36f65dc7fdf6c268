"""Drill-down for the mean delay report: per-flight delays and exclusion reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, when

from skyledger.functions.clocks import MILLIS_PER_SECOND, is_parseable_clock
from skyledger.functions.dates import year_text
from skyledger.functions.text import all_non_empty, or_empty
from skyledger.functions.timing import (
    arrival_difference,
    departure_difference,
    report_delay,
)
from skyledger.operators.filters import completed, filter_by_year
from skyledger.operators.parsing import with_clocks
from skyledger.operators.ranking import count_by
from skyledger.operators.registers import UNITED_STATES, with_airline
from skyledger.plans import DEFAULT_YEAR
from skyledger.sources.schemas import TIME_COLUMNS
from skyledger.sources.tables import read_tables


def delays_per_flight(
    flights: DataFrame,
    airlines: DataFrame,
    year: int | str,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Return departure, arrival and total delay per completed flight; null where unparseable."""
    eligible_flights = with_airline(
        completed(filter_by_year(flights, year)), airlines, country
    )
    return with_clocks(eligible_flights).select(
        "flight_id",
        "airline",
        (departure_difference() * MILLIS_PER_SECOND).alias("departure_delay_ms"),
        (arrival_difference() * MILLIS_PER_SECOND).alias("arrival_delay_ms"),
        (report_delay() * MILLIS_PER_SECOND).alias("delay_ms"),
    )


def report_outcomes(
    flights: DataFrame,
    airlines: DataFrame,
    year: int | str,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Count each flight once, under its first matching exclusion reason or as ``counted``.

    Flights are pre-aggregated by row-level outcome, so only the counts are joined to ``airlines``.
    """
    row_outcome = (
        when(~year_text().eqNullSafe(str(year)), "other_year")
        .when(~all_non_empty("actual_departure"), "not_departed")
        .when(~all_non_empty("actual_arrival"), "not_arrived")
        .when(~is_parseable_clock(*TIME_COLUMNS), "unreadable_clock")
        .otherwise("counted")
    )
    carriers = airlines.groupBy("carrier_code").agg(
        bool_or(col("country").eqNullSafe(country)).alias("in_country")
    )
    outcome = (
        when(~col("by_itself").isin("unreadable_clock", "counted"), col("by_itself"))
        .when(isnull("in_country"), "unknown_carrier")
        .when(~col("in_country"), "other_country")
        .otherwise(col("by_itself"))
    )
    return (
        count_by(flights, ["carrier_code", row_outcome.alias("by_itself")], "flights")
        .join(carriers, "carrier_code", "left")
        .groupBy(or_empty("carrier_code"), outcome.alias("outcome"))
        .agg(F.sum("flights").alias("flights"))
    )


def flight_delays(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """List the per-flight delays underlying the mean delay report."""
    return delays_per_flight(*read_tables(spark, tables, "flights", "airlines"), year)


def delay_report_funnel(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Count the flight records included in the mean delay report and those excluded, by reason."""
    return report_outcomes(*read_tables(spark, tables, "flights", "airlines"), year)
