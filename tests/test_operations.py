"""Test aircraft and schedule metrics on datasets small enough to verify by hand."""

import pytest

from skyledger.operators.joins import ROWS_PER_TASK_SETTING
from skyledger.plans.fleet.rotations import find_double_bookings
from skyledger.plans.fleet.turns import (
    compute_turnaround_stats,
    inherited_share,
    find_rotation_gaps,
)
from skyledger.plans.fleet.usage import compute_daily_peak_concurrency
from skyledger.plans.routes.padding import padding_by_route
from skyledger.session import clone_session
from tests.builders import clock, flight, make_df, make_aircraft, rows_of


def leg(
    route,
    scheduled_departure,
    scheduled_arrival,
    departure_delay=0,
    arrival_delay=0,
    **overrides
):
    """Build a flight between two single-letter airport codes, with times and delays in minutes."""
    return flight(
        origin=route[0],
        destination=route[1],
        scheduled_departure=clock(scheduled_departure),
        scheduled_arrival=clock(scheduled_arrival),
        actual_departure=clock(scheduled_departure + departure_delay),
        actual_arrival=clock(scheduled_arrival + arrival_delay),
        **overrides,
    )


@pytest.fixture(params=[1000, 2], ids=["ordinary tail", "heavy tail"])
def day_of_one_aircraft(spark, request):
    session = clone_session(spark, {ROWS_PER_TASK_SETTING: request.param})
    legs = [
        leg("AB", 0, 60, 50, 50),
        *[leg("BC", 100, 160, 60, 20)] * 2,
        leg("CD", 300, 360, 15, 90),
        leg("EA", 380, 440, 80, 80),
    ]
    return make_df(session, "flights", legs), make_df(
        session, "aircraft", [make_aircraft("N1")]
    )


def test_turnarounds_require_arrival_and_departure_at_same_airport(day_of_one_aircraft):
    stats_df = compute_turnaround_stats(*day_of_one_aircraft).select(
        "airport", "turns", "min_ground_s"
    )
    assert rows_of(stats_df) == [("B", 1, 50 * 60), ("C", 1, 135 * 60)]


def test_rotation_gap_is_reported_when_next_origin_differs_from_destination(
    day_of_one_aircraft,
):
    assert rows_of(find_rotation_gaps(*day_of_one_aircraft).drop("landed_at")) == [
        ("N1", "D", "E", 600)
    ]


def test_malformed_legs_and_format_variants_do_not_create_gaps(spark):
    # These malformed values are synthetic.
    legs = [
        leg("AB", 0, 60),
        leg("BC", 100, 160) | {"actual_departure": "n/a"},
        leg("cD", 200, 260) | {"scheduled_departure": "0320"},
        leg("DE", 300, 360, tail_number=" n1", flight_date="2007/01/01"),
        leg(["E ", "F"], 400, 460) | {"actual_arrival": ""},
        leg("FG", 500, 560) | {"actual_departure": "", "actual_arrival": None},
        leg("GA", 600, 660),
    ]
    gaps = find_rotation_gaps(
        make_df(spark, "flights", legs),
        make_df(spark, "aircraft", [make_aircraft("N1")]),
    )
    assert rows_of(gaps) == [("N1", "F", None, "G", None)]


def test_delay_propagates_only_beyond_turnaround_slack(day_of_one_aircraft):
    assert rows_of(inherited_share(*day_of_one_aircraft)) == [
        ("AA", 4, 205 * 60, 40 * 60, pytest.approx(40 / 205))
    ]


def test_overlap_uses_longest_interval_for_duplicate_flight_id(spark):
    legs = [leg("AB", 0, end, flight_id=1) for end in (10, 70, 50)]
    flights = make_df(spark, "flights", [*legs, leg("BA", 40, 100, flight_id=2)])
    overlaps_df = find_double_bookings(
        flights, make_df(spark, "aircraft", [make_aircraft("N1")])
    )
    assert rows_of(overlaps_df) == [("N1", 1, 2, 30 * 60)]


@pytest.mark.parametrize("filings", [1, 2])
def test_peak_concurrency_deduplicates_and_counts_overnight_legs_on_both_days(
    spark, filings
):
    legs = [leg("AB", 0, 60), leg("BA", 60, 120), leg("AB", 1400, 1440)]
    legs += [leg("AC", 1430, 9, tail_number=tail) for tail in ("N2", "N3")]
    legs *= filings
    peaks = compute_daily_peak_concurrency(make_df(spark, "flights", legs)).selectExpr(
        "string(traffic_day)", "peak_flights", "unix_seconds(peak_at) % 86400 div 60"
    )
    assert rows_of(peaks) == [("2007-01-01", 3, 1430), ("2007-01-02", 2, 0)]


def test_padding_is_scheduled_minus_median_duration(spark):
    legs = [
        leg("AB", 1400, 1460, 5, 5 + extra_minutes)
        for extra_minutes in (-20, -10, -10, 0, 30)
    ]
    routes = padding_by_route(
        make_df(spark, "flights", [*legs, leg("BA", 0, 60)]), min_flights=2
    )
    assert rows_of(routes) == [("AA", "A", "B", 5, 1, 3600, 3000, 3600, 600)]
