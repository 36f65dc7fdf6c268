"""Aggregation, sorting and ranking steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.filters import filter_by_year
from skyledger.operators.registers import UNITED_STATES, airline_names
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.reports import aircraft, airports, delays
from skyledger.sources.tables import read_table, read_tables


def count_by_key(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Count the year's departures per airport."""
    return airports.departures_by_airport(read_table(spark, tables, "flights"), year)


def count_by_composite_key(spark: SparkSession, tables: str) -> DataFrame:
    """Count US flights per airline, manufacturer and model."""
    flights, *lookups = read_tables(spark, tables, "flights", "airlines", "aircraft")
    return aircraft.flights_per_type(aircraft.flights_per_tail(flights), *lookups)


def truncated_mean(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Compute each US airline's mean delay over its parseable flights, truncated toward zero."""
    flights, airlines = read_tables(spark, tables, "flights", "airlines")
    totals = delays.compute_delay_totals(filter_by_year(flights, year), "carrier_code")
    means = delays.compute_airline_means(totals, airline_names(airlines, UNITED_STATES))
    return means.filter("flights > 0").select("airline", "avg_delay_ms")


def collect_ranked_list(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Collect each US airline's most flown aircraft types into an array, in rank order."""
    return aircraft.collect_type_lists(count_by_composite_key(spark, tables), n)


def top_n_per_group(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Return each US airline's ``n`` most flown aircraft types, with their ranks."""
    return aircraft.get_top_types(count_by_composite_key(spark, tables), n)


def sort_by_count_desc(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Sort all airports by the year's departure count, descending."""
    return count_by_key(spark, tables, year).orderBy(*airports.airport_ranking_order())


def sort_by_name_asc(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Sort the US airlines' mean delays by airline name, in code point order."""
    return truncated_mean(spark, tables, year).orderBy("airline")


def sort_multi_key(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the aircraft type counts by airline, then by flight count descending."""
    return count_by_composite_key(spark, tables).orderBy(
        "airline", *aircraft.type_ranking_order()
    )


def top_k(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR, k: int = 3
) -> DataFrame:
    """Return the year's ``k`` busiest airports in the archive, without a full sort."""
    return airports.find_busiest_airports(read_table(spark, tables, "flights"), year, k)
