"""Tests for the shuffle volume of tail number recovery with typical and duplicated flights."""

from datetime import date, timedelta

from skyledger.operators.joins import ROWS_PER_TASK_SETTING
from skyledger.plans.fleet.tail_recovery import find_candidate_tails
from skyledger.session import clone_session
from tests.builders import flight, make_df, make_aircraft, rows_of
from tests.costs import cost_of


def leg(tail, route, day, **overrides):
    fields = {
        "flight_date": str(date(2007, 1, 1) + timedelta(day)),
        "tail_number": tail,
    }
    return flight(origin=route[0], destination=route[1], **fields) | overrides


def recover_tails_with_cost(spark, flights):
    aircraft_df = make_df(
        spark,
        "aircraft",
        [make_aircraft(tail) for tail in ("N1", "N2", "N2", "", None)],
    )
    flights_df = make_df(spark, "flights", flights)
    results = []
    return results, cost_of(
        spark,
        lambda: results.extend(rows_of(find_candidate_tails(flights_df, aircraft_df))),
    )


def test_leg_with_known_tail_is_shuffled_once(spark):
    flights = [leg(tail, "AB", day) for tail in ("N1", "N2") for day in range(1000)]
    results, cost = recover_tails_with_cost(
        spark, [*flights, leg(None, "BA", 7, scheduled_departure="12:00:00")]
    )
    assert results == [(1, 2, None)]
    assert 0 < cost["shuffled"] < 1.1 * len(flights)


def test_duplicate_and_malformed_rows_do_not_change_gaps_or_inflate_shuffle(spark):
    zero_duration = {"scheduled_arrival": "10:00:00"}
    skewed = [leg("N1", "AB", 0), leg("N1", "CA", 2)] * 1500
    typical = [
        leg("N2", "DE", 0),
        leg("N2", "FD", 2),
        leg("N2", "GH", 9, **zero_duration),
    ] * 2
    # The malformed records are synthetic.
    malformed = [
        leg("N1", "XY", 1, carrier_code=None),
        leg("N2", "XY", 1, scheduled_arrival=""),
    ]
    malformed += [leg(None, "BC", 1, flight_date=None), {"flight_id": 9}]
    unknown_tail_legs = [
        leg(None, "BC", 1),
        leg("", "EF", 1),
        leg("N3", "HG", 9, flight_id=2, **zero_duration),
    ]
    session = clone_session(spark, {ROWS_PER_TASK_SETTING: 20_000})
    results, cost = recover_tails_with_cost(
        session, skewed + typical + malformed + unknown_tail_legs
    )
    assert results == [(1, 1, "N1"), (1, 1, "N2"), (2, 0, None)]
    assert cost["shuffled"] < 300
