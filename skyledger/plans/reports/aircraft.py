"""The aircraft types that each airline flies most.

Flights are counted, not aircraft, over all years and with cancelled flights included. A type is
a pair of manufacturer and model; distinct pairs with the same label are counted separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from skyledger.functions.text import format_list, aircraft_type_label
from skyledger.operators.filters import non_empty
from skyledger.operators.ranking import (
    count_by,
    top_n_per_group,
    number_rows,
    collect_ranked_list,
)
from skyledger.operators.registers import (
    UNITED_STATES,
    aircraft_types,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans.reports import POPULAR_AIRCRAFT_REPORT
from skyledger.sinks.text_files import write_report
from skyledger.sources.csv_files import read_aircraft, read_airlines, read_flights
from skyledger.sources.deliveries import FULL_SIZE, LINE_TABLES, unpacked_delivery
from skyledger.workspace import new_scratch_path

FLIGHT_COLUMNS = ("carrier_code", "tail_number")


def type_ranking_order() -> list[Column]:
    """Return the sort order for all type rankings: flights descending, manufacturer, then model."""
    return [desc("flights"), asc("manufacturer"), asc("model")]


def flights_per_tail(flights: DataFrame) -> DataFrame:
    """Return ``(carrier_code, tail_number, flights)`` counts for batch or streaming input."""
    return count_by(non_empty(flights, "tail_number"), FLIGHT_COLUMNS, "flights")


def flights_per_type(
    tail_counts: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Aggregate :func:`flights_per_tail` to ``(airline, manufacturer, model, flights)``."""
    type_counts = aggregate_by_lookup(
        tail_counts, aircraft_types(aircraft), "tail_number", ["flights"]
    )
    return aggregate_by_lookup(
        type_counts, airline_names(airlines, country), "carrier_code", ["flights"]
    )


def get_top_types(type_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return each airline's ``n`` most flown types, with their rank in ``place``."""
    return top_n_per_group(type_counts, ["airline"], type_ranking_order(), n)


def collect_type_lists(type_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return ``(airline, labels)`` with an array of up to ``n`` types per airline in rank order."""
    return collect_ranked_list(
        get_top_types(type_counts, n), ["airline"], aircraft_type_label(), "labels"
    )


def format_type_lists(type_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return ``(airline, aircraft_types)`` with :func:`collect_type_lists` as ``[a,b,c]`` text."""
    type_lists = collect_type_lists(type_counts, n)
    return type_lists.select("airline", format_list("labels").alias("aircraft_types"))


def compute_popular_types(
    flights: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    n: int = 5,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Compute the top types of a country's airlines, formatted by :func:`format_type_lists`."""
    type_counts = flights_per_type(
        flights_per_tail(flights), airlines, aircraft, country
    )
    return format_type_lists(type_counts, n)


def publish(type_lists: DataFrame, path: str) -> DataFrame:
    """Write :func:`format_type_lists` output to ``path``, sorted by airline; return the rows."""
    report = number_rows(type_lists, ["airline"]).select(
        "place", "airline", "aircraft_types"
    )
    write_report(report, "airline", "aircraft_types", path)
    return report


def write_popular_aircraft(
    spark: SparkSession,
    size: str,
    input_prefix: str,
    output_prefix: str,
    n: int = 5,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Read a delivery, write ``airline<TAB>[types]`` lines sorted by name and return the rows."""
    flights = read_flights(spark, input_prefix, size, FLIGHT_COLUMNS)
    airlines = read_airlines(spark, input_prefix)
    aircraft = read_aircraft(spark, input_prefix)
    type_lists = compute_popular_types(flights, airlines, aircraft, n, country)
    return publish(
        type_lists, output_prefix + POPULAR_AIRCRAFT_REPORT.format(size=size)
    )


def popular_aircraft(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report each US airline's five most flown aircraft types, from CSV files to text."""
    output = output or new_scratch_path(spark, "popular_aircraft")
    with unpacked_delivery(spark, tables, *LINE_TABLES) as prefix:
        return write_popular_aircraft(spark, FULL_SIZE, prefix, f"{output}/")
