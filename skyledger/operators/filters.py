"""Row filters shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.dates import year_text
from skyledger.functions.text import all_non_empty


def is_one_of(column: str, values: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate, as ``Column.isin`` is slow to build for thousands of values."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return expr(f"`{column}` IN ({in_list})" if in_list else "false")


def non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-empty. Whitespace and placeholders are non-empty."""
    return df.filter(all_non_empty(*columns))


def in_country(airlines: DataFrame, country: str) -> DataFrame:
    """Keep airlines whose country matches exactly (case-sensitive, without trimming)."""
    return airlines.filter(col("country") == country)


def is_in_year(year: int | str) -> Column:
    """Check whether ``flight_date``, up to its first hyphen, equals ``year`` as a string."""
    # The prefix check is logically redundant, but only it can be pushed down to the Parquet reader.
    return col("flight_date").startswith(str(year)) & (year_text() == str(year))


def filter_by_year(flights: DataFrame, year: int | str) -> DataFrame:
    """Keep flights in the given year, as defined by :func:`is_in_year`."""
    return flights.filter(is_in_year(year))


def departed(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-empty actual departure, even if it cannot be parsed."""
    return non_empty(flights, "actual_departure")


def completed(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-empty actual departure and arrival, even if they cannot be parsed."""
    return non_empty(flights, "actual_departure", "actual_arrival")


def filter_valid_routes(flights: DataFrame) -> DataFrame:
    """Keep flights whose origin and destination are non-empty and different."""
    return non_empty(flights, "origin", "destination").filter("origin <> destination")
