"""The airports with the most departures in a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from skyledger.functions.text import or_empty
from skyledger.operators.filters import departed, filter_by_year
from skyledger.operators.ranking import count_by, top_k
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.reports import TOP_AIRPORTS_REPORT
from skyledger.sinks.text_files import write_report
from skyledger.sources.csv_files import read_flights
from skyledger.sources.deliveries import FULL_SIZE, unpacked_delivery
from skyledger.workspace import checkpoint, new_scratch_path

FLIGHT_COLUMNS = ("flight_date", "origin", "actual_departure")


def airport_ranking_order() -> list[Column]:
    """Return the sort order for all airport rankings: departures descending, then airport code."""
    return [desc("departures"), asc("origin")]


def select_departure_origins(flights: DataFrame, year: int | str) -> DataFrame:
    """Select the origin of every flight that departed in the year, regardless of carrier."""
    return departed(filter_by_year(flights, year)).select(or_empty("origin"))


def departures_by_airport(flights: DataFrame, year: int | str) -> DataFrame:
    """Return ``(origin, departures)`` for the year. Missing origins are grouped under ``''``."""
    return count_by(select_departure_origins(flights, year), ["origin"], "departures")


def rank_top_airports(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(place, origin, departures)`` for the top ``k`` of :func:`departures_by_airport`."""
    return top_k(counts, airport_ranking_order(), k).select(
        "place", "origin", "departures"
    )


def find_busiest_airports(flights: DataFrame, year: int | str, k: int = 3) -> DataFrame:
    """Return ``(place, origin, departures)`` for the year's ``k`` busiest airports, in order."""
    return rank_top_airports(departures_by_airport(flights, year), k)


def publish(ranked_airports: DataFrame, path: str) -> DataFrame:
    """Write :func:`rank_top_airports` output to ``path`` and return the rows."""
    report = checkpoint(ranked_airports)
    write_report(report, "origin", "departures", path)
    return report


def write_top_airports(
    spark: SparkSession,
    year: int | str,
    size: str,
    input_prefix: str,
    output_prefix: str,
    k: int = 3,
) -> DataFrame:
    """Read a delivery's flights, write ``origin<TAB>departures`` lines and return the rows."""
    flights = read_flights(
        spark, input_prefix, size, FLIGHT_COLUMNS, containing=f",{year}"
    )
    path = output_prefix + TOP_AIRPORTS_REPORT.format(size=size)
    return publish(find_busiest_airports(flights, year, k), path)


def top_airports(
    spark: SparkSession,
    tables: str,
    year: int | str = DEFAULT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Report the three airports with the most departures in a year, from CSV files to text."""
    output = output or new_scratch_path(spark, "top_airports")
    with unpacked_delivery(spark, tables, "flight_lines") as prefix:
        return write_top_airports(spark, year, FULL_SIZE, prefix, f"{output}/")
