"""Test iterative graph jobs on difficult topologies: long chains, cycles and dangling nodes."""

import heapq
import random
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from skyledger.operators import paths
from skyledger.plans.network.components import find_network_components
from skyledger.plans.network.importance import airport_pagerank
from skyledger.plans.network.journeys import (
    find_earliest_arrivals,
    find_shortest_routes,
)
from tests.builders import clock, flight, make_df, rows_of, write_tables
from tests.comparison import query


def make_flights_along_route(airports, **overrides):
    return [flight(origin=a, destination=b, **overrides) for a, b in pairwise(airports)]


def assert_pagerank_is_exact(spark, tables_dir):
    routes = query(
        tables_dir,
        "SELECT origin, destination, count(*) FROM parsed_flights"
        " WHERE on_route AND actual_departure <> '' GROUP BY ALL",
    )
    airports = sorted({airport for route in routes for airport in route[:2]})
    size = len(airports)
    index = {airport: i for i, airport in enumerate(airports)}
    weights = np.zeros((size, size))
    for origin, destination, count in routes:
        weights[index[origin], index[destination]] = count
    departures = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        departures > 0, weights / np.maximum(departures, 1), 1 / size
    )
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    actual = rows_of(airport_pagerank(spark, tables_dir))
    assert [row[:2] for row in actual] == list(zip(airports, departures[:, 0]))
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-3)
    assert sum(row[2] for row in actual) == pytest.approx(1)


def test_pagerank_on_sample_tables(spark, sample_tables):
    assert_pagerank_is_exact(spark, sample_tables)


def test_pagerank_on_edge_case_rows(spark, odd_tables):
    assert_pagerank_is_exact(spark, odd_tables)


def test_pagerank_with_directed_cycles_and_dangling_nodes(spark, tmp_path):
    flights = (
        make_flights_along_route("ABCDA")
        + make_flights_along_route("EA") * 5
        + make_flights_along_route("EFGHIJKLM")
        + make_flights_along_route("XYX")
    )
    assert_pagerank_is_exact(spark, write_tables(tmp_path, flights=flights))


def test_shortest_routes_handle_hub_split_across_tasks(cramped):
    spokes = [f"S{i:03d}" for i in range(450)]
    flights = [
        row
        for spoke in spokes
        for row in make_flights_along_route(["HUB", spoke], distance=7)
    ]
    result_df = find_shortest_routes(
        make_df(
            cramped,
            "flights",
            flights + make_flights_along_route(["S000", "FAR"], distance=1),
        )
    )
    assert rows_of(result_df) == [
        ("FAR", 2, 8),
        ("HUB", 0, 0),
        *[(spoke, 1, 7) for spoke in spokes],
    ]


def test_long_chain_is_one_connected_component(spark):
    chain = [f"A{i:03d}" for i in range(600)]
    random.Random(3).shuffle(chain)
    halves = chain[:300], chain[300:]
    flights = make_flights_along_route(chain) + [
        row
        for half in halves
        for row in make_flights_along_route(half, carrier_code="BB")
    ]
    assert rows_of(
        find_network_components(make_df(spark, "flights", flights))
    ) == sorted(
        [("AA", airport, "A000", 600) for airport in chain]
        + [("BB", airport, min(half), 300) for half in halves for airport in half]
    )


def test_legs_and_miles_are_minimized_independently(spark):
    chain = [f"A{i:02d}" for i in range(30)]
    flights = [
        *make_flights_along_route(chain, distance=1),
        *make_flights_along_route(["A00", "A28"], distance=2_000_000_000),
        *make_flights_along_route(["A29", "END", "FAR"], distance=2_000_000_000),
        *make_flights_along_route(["OUT", "A00"]),
    ]
    routes = find_shortest_routes(make_df(spark, "flights", flights))
    actual = {row.airport: row[1:] for row in routes.collect()}
    assert actual == {
        **{airport: (i, i) for i, airport in enumerate(chain)},
        **{
            "A28": (1, 28),
            "A29": (2, 29),
            "END": (3, 2_000_000_029),
            "FAR": (4, 4_000_000_029),
        },
    }


def test_shortest_routes_on_chains_and_cycles_match_dijkstra_in_few_iterations(
    spark, monkeypatch
):
    rng = random.Random(4)
    chain = [f"C{n}" for n in range(500)]
    cycle = [f"R{n}" for n in range(301)]
    routes = [
        *[("HUB", airport) for airport in ("C0", "C2", "C70", "X", "Y")],
        *pairwise(chain),
        *pairwise(reversed(chain)),
        *pairwise([chain[-1], *cycle, cycle[0]]),
    ]
    miles = {route: rng.randint(1, 50) for route in routes} | {("C200", "C300"): 9000}
    legs = dict.fromkeys(miles, 1)

    def run_dijkstra(costs):
        distances, queue = {}, [(0, "HUB")]
        while queue:
            total, airport = heapq.heappop(queue)
            if airport not in distances:
                distances[airport] = total
                queue += [
                    (total + cost, b) for (a, b), cost in costs.items() if a == airport
                ]
                heapq.heapify(queue)
        return distances

    relax_spy = Mock(wraps=paths._relax)
    monkeypatch.setattr(paths, "_relax", relax_spy)
    flights = [
        flight(origin=a, destination=b, distance=cost) for (a, b), cost in miles.items()
    ]
    actual = find_shortest_routes(make_df(spark, "flights", flights)).collect()
    assert {row.airport: row.legs for row in actual} == run_dijkstra(legs)
    assert {row.airport: row.miles for row in actual} == run_dijkstra(miles)
    assert relax_spy.call_count <= 12


def test_earliest_arrivals_require_minimum_layover_and_same_flight_date(spark):
    def make_leg(origin, destination, departure, arrival, **overrides):
        times = {
            "scheduled_departure": clock(departure),
            "scheduled_arrival": clock(arrival),
        }
        return flight(origin=origin, destination=destination, **times, **overrides)

    flights = [
        *[make_leg("HUB", "A", 0, 60)] * 5,
        make_leg("HUB", "C", 0, 600),
        make_leg("A", "B", 105, 120),
        make_leg("A", "TIGHT", 104, 120),
        make_leg("B", "C", 165, 180),
        make_leg("C", "D", 225, 240),
        make_leg("D", "NIGHT", 1430, 30),
        make_leg("D", "HUB", 300, 310),
        make_leg("A", "TOMORROW", 600, 700, flight_date="2007-01-02"),
    ]
    minutes_expr = (
        "unix_seconds(earliest_arrival) div 60 - unix_date(flight_day) * 1440"
    )
    result_df = find_earliest_arrivals(make_df(spark, "flights", flights)).selectExpr(
        "airport", minutes_expr
    )
    assert dict(result_df.collect()) == {
        "A": 60,
        "B": 120,
        "C": 180,
        "D": 240,
        "NIGHT": 1470,
    }
