"""Edge-case tests for jobs, with hand-computed results. Malformed values are synthetic."""

from datetime import date

import pytest

from skyledger.jobs import all_jobs
from tests.builders import (
    airline,
    clock,
    flight,
    make_message,
    make_aircraft,
    rows_of,
    write_tables,
)

JOBS = all_jobs()
CANCELLED_FIELDS = {"actual_departure": "", "actual_arrival": None}
JANUARY_DATES = {day: date(2007, 1, day) for day in range(1, 32)}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given flights. Lookup tables default to one airline and one aircraft."""

    def run_job(job_name, flights=(), **tables):
        default_lookups = {"airlines": [airline()], "aircraft": [make_aircraft("N1")]}
        folder = write_tables(tmp_path, flights=flights, **(default_lookups | tables))
        return rows_of(JOBS[job_name](spark, folder))

    return run_job


def make_flight_on_day(day, **overrides):
    return flight(flight_date=str(JANUARY_DATES[day]), **overrides)


def make_flight_in_year(year, **overrides):
    return flight(flight_date=f"{year}-01-01", **overrides)


def test_message_is_late_after_six_hours_and_out_of_order_only_against_earlier_receipts(
    run,
):
    updates = [
        *[make_message(1, 1, "filed", 4, lag_hours=6)] * 2,
        make_message(2, 2, "filed", 10),
        make_message(3, 3, "filed", 9, lag_hours=15),
    ]
    assert run("feed_lateness", flight_updates=updates) == [
        (date(2009, 1, 1), 3, 2, 0, 0, 0),
        (date(2009, 1, 2), 1, 1, 1, 1, 3_600_000),
    ]


def test_profile_distinguishes_null_empty_and_blank(run):
    origins = [None, "", "", " ", "é😀", "é😀", "B", "B"]
    profile = run(
        "flight_column_profile", [flight(origin=o, tail_number=None) for o in origins]
    )
    assert len(profile) == 10
    assert ("origin", 8, 1, 2, 3, 2, "B", 2) in profile
    assert ("tail_number", 8, 8, 0, 0, None, None, None) in profile


def test_unmatched_key_reports_smallest_normalized_match(run):
    flights = [
        *[flight(tail_number=" n1")] * 2,
        flight(carrier_code="ZZ", tail_number=""),
    ]
    assert run(
        "unmatched_keys", flights, aircraft=[make_aircraft("n1"), make_aircraft("N1 ")]
    ) == [
        ("aircraft", " n1", 2, "N1 "),
        ("airlines", "ZZ", 1, None),
    ]


def test_duplicate_lookup_key_reports_entries_variants_and_extra_join_rows(run):
    aircraft = [
        make_aircraft("N1", model=None),
        make_aircraft("N1", model=""),
        make_aircraft("N1"),
        make_aircraft(""),
        make_aircraft(""),
    ]
    airlines = [airline("BB")] * 2
    assert run(
        "repeated_register_keys", [flight()] * 2, aircraft=aircraft, airlines=airlines
    ) == [
        ("aircraft", "N1", 3, 2, 2, 4),
        ("airlines", "BB", 2, 1, 0, 0),
    ]


def test_dedupe_keeps_max_record_and_merges_keyless_rows_only_if_identical(run):
    duplicates = [
        flight(1, distance=900),
        flight(2, distance=None),
        flight(2, distance=7),
    ]
    keyless = [flight(3, origin=None), flight(3, origin=None), flight(3, origin="")]
    deduped = [
        (row[0], row[4], *row[-2:])
        for row in run("dedupe_flights", duplicates + keyless)
    ]
    assert deduped == [(2, "AAA", 7, 3), (3, None, 500, 2), (3, "", 500, 1)]


def test_flight_delay_parses_nonstandard_times_and_is_null_if_unparseable(run):
    flights = [
        flight(1, actual_departure="10:00:00 PM", actual_arrival="24:00:00"),
        flight(2, actual_departure="9:59:0", actual_arrival="12:00"),
        flight(3, actual_arrival=""),
    ]
    assert run("flight_delays", flights) == [
        (1, "Alpha Air", 0, 43_200_000, 43_200_000),
        (2, "Alpha Air", -60_000, None, None),
    ]


def test_funnel_assigns_first_matching_outcome_to_each_row(run):
    flights = [
        make_flight_in_year(2006, **CANCELLED_FIELDS),
        flight(**CANCELLED_FIELDS),
        flight(carrier_code="ZZ", actual_arrival=""),
        flight(carrier_code=None),
        flight(carrier_code="BB", actual_arrival="n/a"),
        flight(actual_arrival=" "),
        flight(),
    ]
    airlines = [
        airline(),
        airline(),
        airline(""),
        airline("BB", country="united states"),
    ]
    assert run("delay_report_funnel", flights, airlines=airlines) == [
        ("", "unknown_carrier", 1),
        ("AA", "counted", 1),
        ("AA", "not_departed", 1),
        ("AA", "other_year", 1),
        ("AA", "unreadable_clock", 1),
        ("BB", "other_country", 1),
        ("ZZ", "not_arrived", 1),
    ]


def test_twelve_hours_late_wraps_to_early_but_twelve_hours_early_is_unchanged(run):
    flights = [flight(actual_arrival="24:00:00"), flight(actual_arrival="00:00:00")]
    assert run("midnight_corrected_delay", flights) == [
        ("Alpha Air", 2, 1, 0, -43_200_000)
    ]


def test_delay_of_exactly_fifteen_minutes_is_not_on_time(run):
    flights = [
        flight(actual_arrival=text) for text in ("12:14:59", "12:15:00", "", "n/a")
    ]
    assert run(
        "punctuality_rollup",
        [*flights, flight(flight_date="2007-02-01", **CANCELLED_FIELDS)],
    ) == [
        ("all", None, None, None, 5, 1, 1, 2, 1, 0.5),
        ("carrier", "AA", None, None, 5, 1, 1, 2, 1, 0.5),
        ("month", "AA", 2007, 1, 4, 0, 1, 2, 1, 0.5),
        ("month", "AA", 2007, 2, 1, 1, 0, 0, 0, None),
        ("year", "AA", 2007, None, 5, 1, 1, 2, 1, 0.5),
    ]


def test_chronic_lateness_requires_five_flights_and_more_than_half_late(run):
    def make_flights(number, late_count, on_time_count):
        arrivals = ["12:15:00"] * late_count + ["12:14:59"] * on_time_count
        return [
            flight(flight_number=number, actual_arrival=arrival) for arrival in arrivals
        ]

    flights = (
        make_flights("7", 3, 2) + make_flights("007", 3, 3) + make_flights("8", 4, 0)
    )
    assert run("chronically_late_flights", flights) == [
        ("AA", "7", "AAA", "BBB", JANUARY_DATES[1], 5, 3, 900)
    ]


def test_sunday_departure_at_hour_24_rolls_over_to_monday(run):
    flights = [
        make_flight_on_day(
            7, scheduled_departure="24:00:00", actual_departure="00:15:00"
        ),
        make_flight_on_day(
            8, scheduled_departure="00:59:59", actual_departure="00:59:58"
        ),
    ]
    assert run("delay_by_weekday_hour", flights) == [("AAA", 1, 0, 2, 1, 449.5)]


def test_rolling_window_looks_back_exactly_27_days(run):
    flights = [
        make_flight_on_day(1, actual_departure="10:15:00"),
        make_flight_on_day(28),
        make_flight_on_day(29),
    ]
    assert run("airport_rolling_punctuality", flights) == [
        ("AAA", JANUARY_DATES[1], 1, 1, 1, 1.0),
        ("AAA", JANUARY_DATES[28], 1, 0, 2, 0.5),
        ("AAA", JANUARY_DATES[29], 1, 0, 2, 0.0),
    ]


def test_disruption_period_starts_at_20_percent_cancelled_and_ends_on_idle_day(run):
    flights = (
        [make_flight_on_day(day, **CANCELLED_FIELDS) for day in (1, 2, 4, 5)]
        + [make_flight_on_day(1)] * 4
        + [make_flight_on_day(5)] * 5
    )
    assert run("airport_disruption_spells", flights) == [
        ("AAA", JANUARY_DATES[1], JANUARY_DATES[2], 2, 6, 2),
        ("AAA", JANUARY_DATES[4], JANUARY_DATES[4], 1, 1, 1),
    ]


def test_previous_rank_is_null_after_missing_year(run):
    flights = [
        make_flight_in_year(2006),
        make_flight_in_year(2006, origin=None),
        *[make_flight_in_year(2007)] * 2,
        make_flight_in_year(2009),
    ]
    assert run("airport_ranking_by_year", flights) == [
        (2006, "", 1, 1, None, None),
        (2006, "AAA", 1, 2, None, None),
        (2007, "AAA", 2, 1, 2, 1),
        (2009, "AAA", 1, 1, None, None),
    ]


def test_concentration_sums_squared_shares_and_breaks_ties_by_carrier_code(run):
    flights = [
        flight(carrier_code=code)
        for code in ["C", "C", "C", "B", "B", "B", "A", "A", ""]
    ]
    assert run("airport_carrier_concentration", flights) == [
        ("AAA", 2007, 8, 3, "B", 3 / 8, 22 / 64)
    ]


def test_scorecard_selects_top_airports_before_filtering_airlines(run):
    flights = [
        *[flight(origin="FOREIGN", carrier_code="ZZ")] * 3,
        flight(origin="B", actual_arrival="11:59:59"),
        flight(origin="B", tail_number="N2"),
        flight(origin="C", tail_number="", actual_arrival=""),
        flight(origin="D"),
    ]
    aircraft = [make_aircraft("N1"), *[make_aircraft("N2", model="M2")] * 2]
    assert run("top_airport_scorecard", flights, aircraft=aircraft) == [
        ("B", "Alpha Air", 2, -500, "ACME M2"),
        ("C", "Alpha Air", 1, None, None),
    ]


def test_routes_are_directed_and_not_compared_across_missing_year(run):
    return_flight = make_flight_in_year(2007, origin="BBB", destination="AAA")
    assert run(
        "route_changes",
        [
            make_flight_in_year(2006),
            make_flight_in_year(2006),
            return_flight,
            make_flight_in_year(2009),
        ],
    ) == [
        (2007, "AA", "AAA", "BBB", "closed", 2),
        (2007, "AA", "BBB", "AAA", "opened", 1),
    ]


def test_competitor_mean_is_flight_weighted_and_ties_break_by_carrier_code(run):
    delayed = [flight(actual_arrival="12:01:00")] * 2
    flights = [
        *delayed,
        flight(carrier_code="CC"),
        flight(carrier_code="BB"),
        flight(origin="Z"),
    ]
    assert run("route_performance", flights) == [
        ("AAA", "BBB", "AA", 2, 60, 0, 3),
        ("AAA", "BBB", "BB", 1, 0, 40, 1),
        ("AAA", "BBB", "CC", 1, 0, 40, 2),
        ("Z", "BBB", "AA", 1, 0, None, 1),
    ]


def test_route_overlap_ignores_direction(run):
    routes_by_carrier = {
        "AA": ["XY", "YX", "XZ"],
        "BB": ["YX", "YZ", "WX"],
        "CC": ["XX", "VW"],
    }
    flights = [
        flight(carrier_code=code, origin=origin, destination=destination)
        for code, routes in routes_by_carrier.items()
        for origin, destination in routes
    ]
    assert run("carrier_route_overlap", flights) == [("AA", "BB", 2, 3, 1, 0.25)]


def test_outlier_requires_deviation_over_30_minutes_and_ten_flights_on_route(run):
    delayed = [
        flight(2, actual_arrival="12:30:00"),
        flight(3, actual_arrival="12:30:01"),
    ]
    low_volume_flights = [
        *[flight(origin="Z")] * 8,
        flight(4, origin="Z", actual_arrival="20:00:00"),
    ]
    assert run(
        "flight_time_outliers", [flight()] * 8 + delayed + low_volume_flights
    ) == [(3, "AAA", "BBB", 9001, 7200, 0)]


def test_delay_chain_breaks_below_fifteen_minutes_or_on_airport_mismatch(run):
    legs = [
        ("AB", 15),
        ("BC", 20),
        ("CD", 14),
        ("DE", 30),
        ("FG", 15),
        ("GH", 15),
        ("HA", 16),
    ]
    flights = [
        flight(
            i,
            origin=route[0],
            destination=route[1],
            scheduled_departure=clock(120 * i),
            actual_departure=clock(120 * i + delay),
        )
        for i, (route, delay) in enumerate(legs)
    ]
    assert run("knock_on_delay_chains", flights * 2) == [
        ("N1", JANUARY_DATES[1], 1, 0, "A", 2, 20 * 60),
        ("N1", JANUARY_DATES[1], 2, 4, "F", 3, 31 * 60),
    ]


def test_operator_period_spans_idle_days_and_ends_on_operator_change(run):
    flights = [
        make_flight_on_day(1),
        make_flight_on_day(9),
        make_flight_on_day(9, carrier_code="BB"),
        make_flight_on_day(10, carrier_code="BB"),
        make_flight_on_day(11),
    ]
    assert run("aircraft_operator_spells", flights) == [
        ("N1", JANUARY_DATES[1], JANUARY_DATES[9], "AA", 2),
        ("N1", JANUARY_DATES[10], JANUARY_DATES[10], "BB", 1),
        ("N1", JANUARY_DATES[11], JANUARY_DATES[11], "AA", 1),
    ]


def test_utilization_includes_overnight_time_and_only_positive_distances(run):
    overnight = make_flight_on_day(
        31, actual_departure="23:00:00", actual_arrival="01:00:00", distance=-1
    )
    flights = [
        make_flight_on_day(1),
        make_flight_on_day(1),
        overnight,
        flight(flight_date="2007-02-01", distance=None),
    ]
    assert run("aircraft_utilization", flights, aircraft=[make_aircraft("N1")] * 2) == [
        ("N1", JANUARY_DATES[1], 3, 2, 6 * 3600, 1000),
        ("N1", date(2007, 2, 1), 1, 1, 2 * 3600, 0),
    ]


def test_duplicate_tail_doubles_flight_count_but_not_fleet_size(run):
    aircraft = [
        *[make_aircraft("N1", model="M2")] * 2,
        make_aircraft("N2"),
        make_aircraft("N3"),
    ]
    flights = [flight(tail_number=tail) for tail in ("N1", "N2", "N3", "N4")]
    assert run("aircraft_type_ranking", flights, aircraft=aircraft) == [
        ("Alpha Air", "ACME", "M1", 2, 2, 0.5, 1),
        ("Alpha Air", "ACME", "M2", 2, 1, 0.5, 2),
    ]


def test_aircraft_age_is_null_for_invalid_year_built(run):
    years = ["2007", "2008", "0999", "97"]
    aircraft = [make_aircraft(year, year_built=year) for year in years]
    flights = [flight(tail_number=year, actual_departure="10:15:00") for year in years]
    flights.append(flight(tail_number="2007", actual_departure="10:14:59"))
    assert run("delay_by_aircraft_age", flights, aircraft=aircraft) == [
        ("ACME", None, 3, 3, 3, 900),
        ("ACME", 0, 2, 1, 1, 899.5),
    ]
