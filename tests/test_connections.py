"""Tests for shuffle volume and rows per task when counting connections of daily or duplicate flights."""

from datetime import date, timedelta

from skyledger.operators.joins import ROWS_PER_TASK_SETTING
from skyledger.plans.airports.connections import connection_counts
from skyledger.session import clone_session
from skyledger.sizing import ROWS_IN_MEMORY_SETTING
from tests.builders import flight, make_df, rows_of
from tests.costs import cost_of, most_rows_held

NUM_DAYS = 1000


def onward(**changes):
    """Build a connecting flight that departs one hour after the default flight arrives."""
    departure_times = dict.fromkeys(
        ("scheduled_departure", "actual_departure"), "13:00:00"
    )
    return flight(
        **{"origin": "BBB", "destination": "CCC", **departure_times, **changes}
    )


def make_daily_connections():
    days = [str(date(1969, 1, 1) + timedelta(offset)) for offset in range(NUM_DAYS)]
    return [make_leg(flight_date=day) for day in days for make_leg in (flight, onward)]


def counted(measure, spark, flights):
    flights_df = make_df(spark, "flights", flights)
    actual = []
    return actual, measure(
        spark, lambda: actual.extend(rows_of(connection_counts(flights_df)))
    )


def test_each_arrival_and_departure_is_shuffled_once(spark):
    flights = make_daily_connections()
    actual, metrics = counted(cost_of, spark, flights)
    assert actual == [("BBB", "AA", NUM_DAYS, 0)]
    assert 0 < metrics["shuffled"] < 2.1 * len(flights)


def test_task_count_scales_with_input_size(spark):
    session = clone_session(spark, {ROWS_IN_MEMORY_SETTING: 200})
    actual, max_rows_per_task = counted(
        most_rows_held, session, make_daily_connections()
    )
    assert actual == [("BBB", "AA", NUM_DAYS, 0)]
    assert 0 < max_rows_per_task < 300


def test_aggregates_duplicates_before_shuffle_and_ignores_malformed_rows(spark):
    # The malformed records are synthetic.
    malformed = [
        onward(carrier_code=None),
        onward(destination=""),
        onward(flight_date="2007-1-1"),
    ]
    malformed += [
        flight(actual_arrival=None),
        flight(scheduled_arrival="noon"),
        {"flight_id": 1},
    ]
    flights = (
        [flight()] * 3000 + [onward()] * 2000 + [flight(actual_arrival="12:31:00")] * 2
    )
    flights += [
        flight(flight_date="2008-01-01"),
        onward(flight_date="2008-01-01"),
        *malformed,
    ] * 2
    session = clone_session(spark, {ROWS_PER_TASK_SETTING: 100_000})
    actual, metrics = counted(cost_of, session, flights)
    assert actual == [("BBB", "AA", 3002 * 2000 + 4, 2 * 2000)]
    assert metrics["shuffled"] < 200
