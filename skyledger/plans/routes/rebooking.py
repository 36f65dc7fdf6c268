"""Passenger delay caused by cancellations, assuming everyone takes the best alternative flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from skyledger.functions.text import all_non_empty
from skyledger.functions.timing import actual_in, actual_off, due_in, due_off
from skyledger.operators.filters import filter_valid_routes
from skyledger.operators.offers import find_best_later_offers
from skyledger.operators.parsing import (
    with_clocks,
    with_parseable_clocks,
    with_valid_day,
)
from skyledger.sources.schemas import ACTUAL_TIME_COLUMNS, SCHEDULED_TIME_COLUMNS
from skyledger.sources.tables import read_table

_ROUTE = ("origin", "destination")


def find_best_replacements(flights: DataFrame) -> DataFrame:
    """Find the earliest-arriving replacement on the same route for each cancelled flight.

    Candidates are flights on any carrier that departed at or after the cancelled flight's scheduled
    departure; the lowest id breaks ties. ``lost_s`` is the replacement's actual arrival minus the
    original scheduled arrival. It and ``replacement_id`` are null if there is no candidate.
    """
    scheduled = with_parseable_clocks(
        with_valid_day(filter_valid_routes(flights)), SCHEDULED_TIME_COLUMNS
    )
    has_departed = all_non_empty("actual_departure")
    arrival = struct(actual_in().alias("actual_in"), col("flight_id").alias("id"))
    events = (
        with_clocks(scheduled, ACTUAL_TIME_COLUMNS)
        .filter(~has_departed | (actual_off().isNotNull() & actual_in().isNotNull()))
        .select(
            "flight_id",
            *_ROUTE,
            when(has_departed, actual_off()).otherwise(due_off()).alias("leaves"),
            when(~has_departed, due_in()).alias("due_in"),
            when(has_departed, arrival).alias("offer"),
        )
    )
    return find_best_later_offers(events, _ROUTE, "leaves", "flight_id").selectExpr(
        "flight_id",
        *_ROUTE,
        "timestamp_seconds(leaves) AS due_off",
        "offer.id AS replacement_id",
        "offer.actual_in - due_in AS lost_s",
    )


def rebook_cancelled_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Find the earliest-arriving replacement for each cancelled flight."""
    return find_best_replacements(read_table(spark, tables, "flights"))
