"""Flight delays, durations and timestamps, in seconds.

These expressions use the columns added by :mod:`skyledger.operators.parsing`: ``<clock>_s`` for
each clock time and ``flight_day`` for the date. Timestamps are UTC epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from skyledger.functions.clocks import DAY, MINUTE, wrap_to_day, wrap_to_half_day

LATE_THRESHOLD_SECONDS = 15 * MINUTE


def departure_difference() -> Column:
    """Return actual minus scheduled departure time, without correcting for midnight rollover."""
    return expr("actual_departure_s - scheduled_departure_s")


def arrival_difference() -> Column:
    """Return actual minus scheduled arrival time, without correcting for midnight rollover."""
    return expr("actual_arrival_s - scheduled_arrival_s")


def report_delay() -> Column:
    """Sum the uncorrected departure and arrival differences for the mean delay report."""
    return departure_difference() + arrival_difference()


def departure_delay() -> Column:
    """Return the departure delay, assuming the actual time is within 12 hours of schedule."""
    return wrap_to_half_day(departure_difference())


def arrival_delay() -> Column:
    """Return the arrival delay, assuming the actual time is within 12 hours of schedule."""
    return wrap_to_half_day(arrival_difference())


def block_time() -> Column:
    """Return the actual departure-to-arrival duration, assumed to be under 24 hours."""
    return wrap_to_day(expr("actual_arrival_s - actual_departure_s"))


def scheduled_time() -> Column:
    """Return the scheduled departure-to-arrival duration, assumed to be under 24 hours."""
    return wrap_to_day(expr("scheduled_arrival_s - scheduled_departure_s"))


def due_off() -> Column:
    """Return the scheduled departure timestamp: the flight date plus the scheduled time of day."""
    return expr(f"bigint(unix_date(flight_day)) * {DAY} + scheduled_departure_s")


def due_in() -> Column:
    """Return the scheduled arrival timestamp, assumed to be under 24 hours after departure."""
    return due_off() + scheduled_time()


def actual_off() -> Column:
    """Return the actual departure timestamp."""
    return due_off() + departure_delay()


def actual_in() -> Column:
    """Return the actual arrival timestamp."""
    return due_in() + arrival_delay()
