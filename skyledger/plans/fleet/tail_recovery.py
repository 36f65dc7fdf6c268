"""Infer missing or unregistered tail numbers from gaps in registered aircraft's schedules."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    struct,
)

from skyledger.functions.clocks import DAY
from skyledger.functions.timing import due_in, due_off
from skyledger.operators.filters import non_empty
from skyledger.operators.joins import HotKeys, join_lookup, rows_per_task
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.operators.sequences import with_previous
from skyledger.operators.squares import count_in_squares
from skyledger.sources.schemas import SCHEDULED_TIME_COLUMNS
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint

_CARRIER_ROUTE = ("carrier_code", "origin", "destination")
_LEG = ("due_off", "due_in", *_CARRIER_ROUTE)
# Skew threshold for a tail number, as a fraction of rows per task (about 20 years of flights by default).
_SKEWED_TAIL_SHARE = 0.025


def _select_scheduled_legs(flights: DataFrame, id_column: str) -> DataFrame:
    valid_flights = with_parseable_clocks(
        with_valid_day(non_empty(flights, *_CARRIER_ROUTE)), SCHEDULED_TIME_COLUMNS
    )
    return valid_flights.select(
        id_column, due_off().alias("due_off"), due_in().alias("due_in"), *_CARRIER_ROUTE
    )


def _pair_consecutive_legs(registered_flights: DataFrame) -> DataFrame:
    """Pair each distinct leg with its ``previous`` leg, omitting each aircraft's first leg.

    Non-skewed tail numbers need only one shuffle, since duplicates are adjacent after sorting and
    can be filtered out there. Skewed ones, such as placeholders or heavily duplicated records,
    are deduplicated first and split into time buckets.
    """
    skew_threshold = math.ceil(
        rows_per_task(registered_flights.sparkSession) * _SKEWED_TAIL_SHARE
    )
    hot_keys = HotKeys.of(registered_flights, ["tail_number"], limit=skew_threshold)
    skewed, non_skewed = (
        _select_scheduled_legs(df, "tail_number")
        for df in hot_keys.split(registered_flights)
    )
    legs = with_previous(non_skewed, "tail_number", _LEG)
    if hot_keys.total_lanes:
        time_bucket = floor(col("due_off") / (30 * DAY))
        legs = legs.unionByName(
            with_previous(skewed.distinct(), "tail_number", _LEG, time_bucket)
        )
    return legs.filter(col("previous") != struct(*_LEG))


def _find_schedule_gaps(registered_flights: DataFrame) -> DataFrame:
    """Return the route and interval between an aircraft's consecutive legs for the same carrier."""
    return (
        _pair_consecutive_legs(registered_flights)
        .filter("previous.carrier_code = carrier_code AND previous.due_in <= due_off")
        .selectExpr(
            "tail_number",
            "carrier_code",
            "previous.destination AS origin",
            "origin AS destination",
            "previous.due_in AS free_from",
            "due_off AS free_until",
        )
    )


def _compute_overcount_corrections(
    unmatched_legs: DataFrame, gaps: DataFrame, max_wait_s: int
) -> DataFrame:
    """Return negative ``tails`` adjustments for legs that match several gaps of one aircraft.

    This only affects zero-duration legs, when those gaps all start or end at the time of the leg.
    """
    zero_duration_legs = (
        unmatched_legs.filter("due_off = due_in").select(*_LEG).distinct()
    )
    endpoints = explode(array_distinct(array("free_from", "free_until")))
    short_gaps = gaps.filter(f"free_until - free_from <= {max_wait_s}").withColumn(
        "due_off", endpoints
    )
    return (
        join_lookup(
            short_gaps, zero_duration_legs, ["due_off", *_CARRIER_ROUTE], sparse=True
        )
        .groupBy(*_LEG)
        .agg(expr("count(DISTINCT tail_number) - count(*) AS tails"))
    )


def find_candidate_tails(
    flights: DataFrame, aircraft: DataFrame, max_wait_s: int = DAY
) -> DataFrame:
    """Count candidate aircraft for flights with no registered tail number and return unique matches.

    A registered aircraft is a candidate if, for the same carrier, it was scheduled to arrive at
    the flight's origin and next depart from its destination, with a wait of 0 to ``max_wait_s`` at
    both ends. Treating each schedule gap as a point (start, end) makes this a 2D range count over
    a square, which avoids materializing leg-gap pairs.
    """
    registered_tails = checkpoint(
        non_empty(aircraft, "tail_number").select("tail_number").distinct()
    )
    matched = join_lookup(flights, registered_tails, ["tail_number"], "left_semi")
    unmatched = join_lookup(flights, registered_tails, ["tail_number"], "left_anti")
    unmatched = checkpoint(_select_scheduled_legs(unmatched, "flight_id"))
    gaps = checkpoint(_find_schedule_gaps(matched))

    corners = unmatched.selectExpr(
        *_CARRIER_ROUTE, f"due_off - {max_wait_s} AS x", "due_in AS y"
    )
    points = gaps.withColumnsRenamed(
        {"free_from": "x", "free_until": "y", "tail_number": "name"}
    )
    gap_counts = count_in_squares(
        corners, points, _CARRIER_ROUTE, max_wait_s
    ).selectExpr(
        *_CARRIER_ROUTE,
        f"x + {max_wait_s} AS due_off",
        "y AS due_in",
        "points AS tails",
        "example",
    )
    candidate_counts = checkpoint(
        gap_counts.unionByName(
            _compute_overcount_corrections(unmatched, gaps, max_wait_s),
            allowMissingColumns=True,
        )
        .groupBy(*_LEG)
        .agg(F.sum("tails").alias("tails"), F.min("example").alias("example"))
    )
    return join_lookup(unmatched, candidate_counts, _LEG, "left").selectExpr(
        "flight_id",
        "coalesce(tails, 0) AS candidates",
        "if(tails = 1, example, NULL) AS recovered_tail",
    )


def recover_missing_tails(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the aircraft for flights with a missing or unregistered tail number from known schedules."""
    return find_candidate_tails(*read_tables(spark, tables, "flights", "aircraft"))
