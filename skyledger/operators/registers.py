"""Lookups against the carrier and aircraft registries.

Duplicate registry keys multiply the flights joined to them. Jobs that only count or sum flights
apply the duplicate count, ``entries``, as a multiplier on totals pre-aggregated by key, so
neither individual flights nor duplicate registry rows need to be joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from skyledger.functions.text import or_empty
from skyledger.operators.filters import in_country, non_empty
from skyledger.operators.joins import join_lookup

UNITED_STATES = "United States"


def airline_names(airlines: DataFrame, country: str) -> DataFrame:
    """Return ``(carrier_code, airline)`` for every registry row in ``country``."""
    return in_country(airlines, country).select("carrier_code", or_empty("airline"))


def aircraft_types(aircraft: DataFrame) -> DataFrame:
    """Return ``(tail_number, manufacturer, model)`` for every registry row with a tail number."""
    valid_aircraft = non_empty(aircraft, "tail_number")
    return valid_aircraft.select(
        "tail_number", or_empty("manufacturer"), or_empty("model")
    )


def count_identical_rows(df: DataFrame) -> DataFrame:
    """Deduplicate registry rows, adding each row's occurrence count as ``entries``."""
    return df.groupBy(*df.columns).agg(count("*").alias("entries"))


def aggregate_by_lookup(
    totals: DataFrame, lookup: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Replace ``key`` with its attributes from ``lookup`` and re-aggregate ``measures`` by sum.

    Other columns of ``totals`` remain grouping keys. Both sides are aggregated, so there are no
    hot keys and the join strategy is left to Spark, which knows their sizes by then.
    """
    group_cols = [
        name for name in lookup.columns + totals.columns if name not in (key, *measures)
    ]
    weighted_sums = [expr(f"sum(`{name}` * entries)").alias(name) for name in measures]
    return (
        totals.join(count_identical_rows(lookup), key)
        .groupBy(*group_cols)
        .agg(*weighted_sums)
    )


def with_airline(
    flights: DataFrame, airlines: DataFrame, country: str = UNITED_STATES
) -> DataFrame:
    """Add the airline name to every flight of the country's carriers; drop other flights."""
    return join_lookup(flights, airline_names(airlines, country), ["carrier_code"])


def with_aircraft_type(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add manufacturer and model to every flight of a registered aircraft; drop other flights."""
    return join_lookup(
        non_empty(flights, "tail_number"), aircraft_types(aircraft), ["tail_number"]
    )


def filter_registered_aircraft(df: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Keep rows whose tail number is in the registry, with no fan-out from duplicate entries."""
    tail_numbers = aircraft.select("tail_number")
    return join_lookup(
        non_empty(df, "tail_number"), tail_numbers, ["tail_number"], "left_semi"
    )


def filter_registered_summaries(summaries: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Like :func:`filter_registered_aircraft`, for at most a few rows per tail number and day.

    Such input has no hot keys. An inner join is used because Spark would push a semi join below
    the aggregation.
    """
    return summaries.join(aircraft.select("tail_number").distinct(), "tail_number")
