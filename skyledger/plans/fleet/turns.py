"""Turnarounds, rotation gaps and delay propagation between consecutive legs of registered aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)

from skyledger.functions import timing
from skyledger.functions.clocks import DAY, HOUR, MINUTE, period_index
from skyledger.functions.text import all_non_empty, or_empty, tidied
from skyledger.operators.joins import HotKeys
from skyledger.operators.parsing import (
    with_clocks,
    with_parseable_clocks,
    with_valid_day,
)
from skyledger.operators.registers import filter_registered_aircraft
from skyledger.operators.sequences import with_previous
from skyledger.plans.quality.repair import repair_date
from skyledger.sources.tables import read_tables

# Bucket width for splitting tail numbers with too many legs for one task, such as placeholders.
TIME_BUCKET_S = 10 * MINUTE
SAME_AIRPORT = "origin <> '' AND origin = previous.destination"


def _with_previous_leg(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Deduplicate legs ``(tail_number, left_at, ...)`` and add the preceding leg as ``previous``."""
    flagged_legs = HotKeys.of(flights, ["tail_number"]).flag(
        legs.distinct(), "is_heavy"
    )
    time_bucket = when(col("is_heavy"), period_index(col("left_at"), TIME_BUCKET_S))
    return with_previous(
        flagged_legs, "tail_number", legs.columns[1:], time_bucket
    ).drop("is_heavy")


def build_flown_legs(
    flights: DataFrame, aircraft: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return each aircraft's distinct legs, with the preceding leg as ``previous``.

    Legs consist of, and are ordered by, ``(left_at, landed_at, origin, destination, *extra_columns)``.
    """
    legs = with_parseable_clocks(
        with_valid_day(filter_registered_aircraft(flights, aircraft))
    ).select(
        "tail_number",
        timing.actual_off().alias("left_at"),
        timing.actual_in().alias("landed_at"),
        or_empty("origin"),
        or_empty("destination"),
        *extra_columns,
    )
    return _with_previous_leg(legs, flights)


def compute_turnaround_stats(
    flights: DataFrame, aircraft: DataFrame, max_turnaround_s: int = 6 * HOUR
) -> DataFrame:
    """Compute the turnaround count and the minimum and mean turnaround time per airport.

    A turnaround is the time between a leg's actual arrival and the actual departure of the
    aircraft's next leg from the same airport. Ground times above ``max_turnaround_s`` are treated
    as idle periods and excluded.
    """
    return (
        build_flown_legs(flights, aircraft)
        .filter(SAME_AIRPORT)
        .withColumn("ground_s", expr("left_at - previous.landed_at"))
        .filter(col("ground_s").between(0, max_turnaround_s))
        .groupBy(col("origin").alias("airport"))
        .agg(
            count("*").alias("turns"),
            F.min("ground_s").alias("min_ground_s"),
            expr("sum(ground_s) / count(*) AS mean_ground_s"),
        )
    )


def find_rotation_gaps(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Find legs whose origin differs from the aircraft's previous destination.

    A gap indicates a ferry flight or a missing record. If ``gap_s`` is too short for a flight, or
    negative, one of the legs has the wrong tail number.

    Dropping a leg would create a false gap, so every leg with an actual time, parseable or not, is
    kept if it can be ordered by its date (repaired if necessary) and best available time. Codes
    are normalized before comparison. ``landed_at`` and ``gap_s`` are null when a time they depend
    on is unknown.
    """
    normalized_codes = {
        name: tidied(name) for name in ("tail_number", "origin", "destination")
    }
    operated_flights = flights.filter(
        all_non_empty("actual_departure") | all_non_empty("actual_arrival")
    ).withColumns(
        {**normalized_codes, "flight_date": coalesce(repair_date(), "flight_date")}
    )
    registered_flights = filter_registered_aircraft(
        operated_flights, aircraft.select(tidied("tail_number"))
    )
    fallback_time_s = coalesce(
        "scheduled_departure_s",
        "actual_departure_s",
        "scheduled_arrival_s",
        "actual_arrival_s",
    )
    estimated_departure = unix_date("flight_day").cast("long") * DAY + fallback_time_s
    legs = with_clocks(with_valid_day(registered_flights)).select(
        "tail_number",
        coalesce(timing.actual_off(), estimated_departure).alias("left_at"),
        timing.actual_in().alias("landed_at"),
        "origin",
        "destination",
        timing.actual_off().isNotNull().alias("is_timed"),
    )
    return (
        _with_previous_leg(legs.filter("left_at IS NOT NULL"), operated_flights)
        .select(
            "tail_number",
            col("previous.destination").alias("last_airport"),
            timestamp_seconds("previous.landed_at").alias("landed_at"),
            col("origin").alias("next_airport"),
            expr("if(is_timed, left_at - previous.landed_at, NULL) AS gap_s"),
        )
        .filter(
            all_non_empty("last_airport", "next_airport")
            & expr("last_airport <> next_airport")
        )
    )


def inherited_share(
    flights: DataFrame, aircraft: DataFrame, min_turnaround_s: int = 30 * MINUTE
) -> DataFrame:
    """Compute the share of each carrier's late-departure delay caused by late inbound aircraft.

    The inherited delay is the amount by which the inbound arrival plus ``min_turnaround_s``
    exceeds the scheduled departure. It is capped at both the inbound arrival delay and the
    departure's own delay.
    """
    legs = build_flown_legs(
        flights,
        aircraft,
        or_empty("carrier_code"),
        timing.departure_delay().alias("departure_delay"),
        timing.arrival_delay().alias("arrival_delay"),
    )
    scheduled_departure = col("left_at") - col("departure_delay")
    overrun_s = col("previous.landed_at") + min_turnaround_s - scheduled_departure
    capped_overrun_s = least(
        overrun_s, col("previous.arrival_delay"), col("departure_delay")
    )
    inherited_delay_s = greatest(when(expr(SAME_AIRPORT), capped_overrun_s), lit(0))
    return (
        legs.filter(col("departure_delay") >= timing.LATE_THRESHOLD_SECONDS)
        .groupBy("carrier_code")
        .agg(
            count("*").alias("late_departures"),
            F.sum("departure_delay").alias("delay_s"),
            F.sum(inherited_delay_s).alias("inherited_s"),
        )
        .withColumn("inherited_share", col("inherited_s") / col("delay_s"))
    )


def aircraft_turnarounds(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how long aircraft stay on the ground between legs at each airport."""
    return compute_turnaround_stats(*read_tables(spark, tables, "flights", "aircraft"))


def aircraft_rotation_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find airport mismatches between an aircraft's consecutive legs, a sign of missing records."""
    return find_rotation_gaps(*read_tables(spark, tables, "flights", "aircraft"))


def inherited_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much of each carrier's departure delay is caused by late inbound aircraft."""
    return inherited_share(*read_tables(spark, tables, "flights", "aircraft"))
