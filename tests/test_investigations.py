"""Tests for drift, yearly changes, rebooking and tail number recovery against hand-computed results."""

import random

import pytest

from skyledger.operators.offers import find_best_later_offers
from skyledger.plans.delays.yearly_change import decompose_yearly_delay_changes
from skyledger.plans.fleet.tail_recovery import find_candidate_tails
from skyledger.plans.quality.drift import drift_by_year
from skyledger.plans.routes.rebooking import find_best_replacements
from tests.builders import airline, clock, flight, make_df, make_aircraft, rows_of


def test_drift_ranges_from_zero_to_one_and_is_null_for_a_new_year(spark):
    archive_rows = [flight(tail_number=None)] * 3 + [
        flight(tail_number="", actual_departure=None)
    ]
    incoming_rows = [flight(tail_number="", origin="aaa"), flight(flight_date="2009")]
    incoming_rows += [flight(flight_date="2007/01/01")]
    actual = rows_of(
        drift_by_year(
            *(make_df(spark, "flights", rows) for rows in (archive_rows, incoming_rows))
        )
    )
    assert actual[::2] == [
        ("carrier_code", 2007, 4, 1, 0, 0, 0.0),
        ("origin", 2007, 4, 1, 1, 1, 1.0),
        ("status", 2007, 4, 1, 0, 1, 0.25),
        ("tail_number", 2007, 4, 1, 0, 0, 0.0),
    ]
    assert [row[1:] for row in actual[1::2]] == [(2009, 0, 1, 1, 0, None)] * 4


def test_delay_change_decomposes_into_performance_mix_and_network_effects(spark):
    delay_minutes_by_year = {
        2001: [("B", 0), (None, 8)],
        2002: [("B", 4), ("", 8), ("", 8), ("", 8)],
        2003: [("C", 10)],
        2005: [("C", 99)],
    }
    flights = [
        flight(
            flight_date=f"{year}-01-01",
            destination=destination,
            actual_arrival=clock(720 + delay),
        )
        for year, legs in delay_minutes_by_year.items()
        for destination, delay in legs
    ]
    input_dfs = make_df(spark, "flights", flights), make_df(
        spark, "airlines", [airline()]
    )
    assert rows_of(decompose_yearly_delay_changes(*input_dfs)) == [
        ("Alpha Air", 2002, 2, 180_000, 90_000, 90_000, 0),
        ("Alpha Air", 2003, 0, 180_000, 0, 0, 180_000),
    ]


def test_replacement_is_a_different_flight_that_has_not_departed(spark):
    cancelled = flight(1, actual_departure="")
    flights = [
        *[cancelled] * 2,
        flight(1, actual_arrival="11:00:00"),
        flight(2, actual_departure="09:59:59", actual_arrival="11:10:00"),
        flight(3, actual_arrival=""),
        flight(5, actual_departure="10:30:00", actual_arrival="11:50:00"),
        flight(4, actual_arrival="11:50:00"),
        flight(6, flight_date="2007-01-02", actual_departure=None),
    ]
    replacements_df = find_best_replacements(make_df(spark, "flights", flights))
    assert rows_of(replacements_df.select("flight_id", "replacement_id", "lost_s")) == [
        (1, 4, -600),
        (1, 4, -600),
        (6, None, None),
    ]


def test_best_offers_across_partitions_match_brute_force(cramped):
    randrange = random.Random(1).randrange
    offers = [(randrange(2), randrange(60), 0, None) for _ in range(200)]
    offers = [
        (key, event_time, 0, (event_time + randrange(40), randrange(3)))
        for key, event_time, _, _ in offers
    ]
    requests = [(randrange(3), randrange(62), randrange(3), None) for _ in range(200)]
    schema = "key int, at int, own int, offer struct<cost: int, id: int>"
    events_df = cramped.createDataFrame(offers + requests, schema)

    def brute_force_best_offer(key, request_time, excluded_id, _):
        candidates = [
            o
            for k, t, _, o in offers
            if k == key and t >= request_time and o[1] != excluded_id
        ]
        return key, request_time, excluded_id, min(candidates, default=None)

    actual = rows_of(find_best_later_offers(events_df, ["key"], "at", "own"))
    assert actual == sorted(brute_force_best_offer(*request) for request in requests)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_candidate_tail_matches_rotation_gap_within_one_day_at_each_end(
    request, session
):
    def make_leg(tail, route, day, departure="10:00:00", due="12:00:00", **overrides):
        times = {"scheduled_departure": departure, "scheduled_arrival": due}
        airports = {"origin": route[0], "destination": route[1]}
        return flight(
            tail_number=tail,
            flight_date=f"2007-01-0{day}",
            **times,
            **airports,
            **overrides,
        )

    flights = [make_leg("", "BC", 2, flight_id=1), make_leg("X", "BC", 2, flight_id=1)]
    flights += [
        make_leg("N1", "AB", 1, "08:00:00", "10:00:00"),
        make_leg("N1", "CA", 3, "12:00:00"),
    ] * 2
    flights += [
        make_leg("N2", "AB", 1, "08:00:00", "09:59:59"),
        make_leg("N2", "CA", 3, "11:00:00"),
    ]
    flights += [make_leg("N3", "AB", 1), make_leg("N3", "CA", 3, carrier_code="ZZ")]
    flights += [
        make_leg(None, "BC", 2, "09:00:00", flight_id=2),
        make_leg(None, "CB", 2, flight_id=3),
    ]
    zero_duration = {"day": 5, "due": "10:00:00"}
    flights += [
        make_leg("N4", "AE", 4),
        make_leg("N4", "EE", **zero_duration),
        make_leg("N4", "EF", 5),
    ]
    flights += [make_leg(None, "EE", flight_id=4, **zero_duration)]
    spark = request.getfixturevalue(session)
    aircraft_df = make_df(
        spark,
        "aircraft",
        [make_aircraft(tail) for tail in ("N1", "N2", "N3", "N4", "")],
    )
    assert rows_of(
        find_candidate_tails(make_df(spark, "flights", flights), aircraft_df)
    ) == [
        (1, 1, "N1"),
        (1, 1, "N1"),
        (2, 2, None),
        (3, 0, None),
        (4, 1, "N4"),
    ]
