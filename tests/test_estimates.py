"""Tests that estimates match exact results within their stated error bounds."""

import math

import pytest

from skyledger.plans.estimates.delay_quantiles import approx_delay_percentiles
from skyledger.plans.estimates.distinct_aircraft import (
    approx_aircraft_per_airport,
    estimate_distinct_aircraft,
    build_yearly_sketches,
)
from skyledger.plans.estimates.heavy_routes import (
    approx_busiest_routes,
    find_heavy_hitter_routes,
)
from tests.builders import rows_of
from tests.comparison import query


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_aircraft_estimates_are_within_tolerance(spark, tables):
    expected = query(
        tables,
        "SELECT origin, coalesce(year_text, 'all'), count(*), count(DISTINCT tail_number)"
        " FROM parsed_flights"
        " WHERE flight_year IS NOT NULL AND '' NOT IN (origin, tail_number, actual_departure)"
        " GROUP BY origin, ROLLUP (year_text) ORDER BY 1, 2",
    )
    actual = rows_of(approx_aircraft_per_airport(spark, tables))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    flights_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'HUB' AS origin",
        "'N' || id % 45000 AS tail_number",
        "if(id < 30000, '2006-01-01', '2007-01-01') AS flight_date",
        "'10:00:00' AS actual_departure",
    )
    sketches_df = build_yearly_sketches(flights_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    distinct_counts = [
        row[3] for row in rows_of(estimate_distinct_aircraft(sketches_df))
    ]
    assert distinct_counts == pytest.approx([30_000, 30_000, 45_000], rel=0.03)

    sketches_from_duplicates_df = build_yearly_sketches(
        flights_df.union(flights_df).repartition(7)
    )
    assert [
        row[3]
        for row in rows_of(estimate_distinct_aircraft(sketches_from_duplicates_df))
    ] == distinct_counts


def test_delay_quantiles_are_within_rank_error_bounds(spark, tables):
    expected = query(
        tables,
        "SELECT carrier_code, flight_year, list(delay_ms ORDER BY delay_ms) FROM parsed_flights"
        " WHERE carrier_code <> '' AND flight_year IS NOT NULL AND delay_ms IS NOT NULL"
        " GROUP BY 1, 2 ORDER BY 1, 2",
    )
    actual = rows_of(approx_delay_percentiles(spark, tables))
    assert [row[:3] for row in actual] == [
        (code, year, len(delays)) for code, year, delays in expected
    ]
    for (_, _, num_flights, *estimates), (*_, delays) in zip(actual, expected):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * num_flights), 1)
            max_rank = min(math.ceil((quantile + 0.01) * num_flights), num_flights)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_busiest_routes_match_exact_counts(spark, tables):
    expected = query(
        tables,
        "SELECT origin, destination, count(*) AS n, sum(count(*)) OVER () AS total"
        " FROM parsed_flights WHERE on_route AND actual_departure <> ''"
        " GROUP BY 1, 2 QUALIFY 500 * n >= total ORDER BY 1, 2",
    )
    assert expected
    assert rows_of(approx_busiest_routes(spark, tables)) == expected


def test_finds_heavy_hitters_at_threshold_among_many_rare_routes(spark):
    flights_df = spark.range(100_000, numPartitions=9).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'SPREAD' WHEN id <= 200 THEN 'EARLY'"
        " WHEN id <= 399 THEN 'SHORT' ELSE string(id) END AS origin",
        "'HUB' AS destination",
        "'10:00:00' AS actual_departure",
    )
    assert rows_of(find_heavy_hitter_routes(flights_df)) == [
        ("EARLY", "HUB", 200, 100_000),
        ("SPREAD", "HUB", 200, 100_000),
    ]
