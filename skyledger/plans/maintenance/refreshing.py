"""Incrementally refresh the three standard reports from the update feed.

Aggregates are stored by carrier code and tail number. Airline names and aircraft types are joined
at read time, so a new register snapshot requires no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skyledger.functions.aggregates import truncated_mean_millis
from skyledger.functions.text import aircraft_type_label
from skyledger.operators.parsing import with_valid_year
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.registers import (
    UNITED_STATES,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans.airports.traffic import yearly_departures
from skyledger.plans.maintenance.summaries import FlightSummary, AggregationSpec
from skyledger.plans.reports import aircraft as aircraft_report
from skyledger.plans.reports import airports as airport_report
from skyledger.plans.reports import delays as delay_report
from skyledger.session import rebind_to_session
from skyledger.sizing import build_sized_session
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import new_scratch_path


def _aggregate_yearly_delays(flights: DataFrame) -> DataFrame:
    totals = delay_report.compute_delay_totals(
        with_valid_year(flights), "carrier_code", "flight_year"
    )
    return totals.filter("flights > 0").drop("unreadable")


DEPARTURES = AggregationSpec(
    yearly_departures, airport_report.FLIGHT_COLUMNS, ["departures"]
)
DELAYS = AggregationSpec(
    _aggregate_yearly_delays, delay_report.FLIGHT_COLUMNS, ["flights", "delay_s"]
)
FLIGHTS_PER_TAIL = AggregationSpec(
    aircraft_report.flights_per_tail, aircraft_report.FLIGHT_COLUMNS, ["flights"]
)


def compare_top_airports(departures: FlightSummary, k: int = 3) -> DataFrame:
    """Return the ``k`` busiest airports per year, before and after the applied updates."""
    totals = departures.before_and_after()
    group_keys = ["stage", "flight_year"]
    top_airports = top_n_per_group(
        totals, group_keys, airport_report.airport_ranking_order(), k
    )
    return top_airports.select(*group_keys, "place", "origin", "departures")


def compare_mean_delays(
    delays: FlightSummary, airlines: DataFrame, country: str = UNITED_STATES
) -> DataFrame:
    """Return flight count and mean delay per airline and year, before and after the updates."""
    stage_measures = {
        f"{name}_{stage}": when(col("stage") == stage, col(name)).otherwise(0)
        for stage in ("before", "after")
        for name in DELAYS.measures
    }
    wide_totals = (
        delays.before_and_after()
        .withColumns(stage_measures)
        .drop("stage", *DELAYS.measures)
    )
    airline_lookup = airline_names(airlines, country)
    return aggregate_by_lookup(
        wide_totals, airline_lookup, "carrier_code", list(stage_measures)
    ).select(
        "airline",
        "flight_year",
        "flights_before",
        truncated_mean_millis("delay_s_before", "flights_before").alias(
            "avg_before_ms"
        ),
        "flights_after",
        truncated_mean_millis("delay_s_after", "flights_after").alias("avg_after_ms"),
    )


def compare_leading_types(
    tail_use: FlightSummary,
    airlines: DataFrame,
    aircraft: DataFrame,
    n: int = 5,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Return each airline's ``n`` most flown aircraft types, before and after the updates."""
    tail_counts = tail_use.before_and_after()
    group_keys = ["stage", "airline"]
    type_counts = aircraft_report.flights_per_type(
        tail_counts, airlines, aircraft, country
    )
    top_types = top_n_per_group(
        type_counts, group_keys, aircraft_report.type_ranking_order(), n
    )
    return top_types.select(
        *group_keys, "place", aircraft_type_label().alias("aircraft_type"), "flights"
    )


def _refresh_summary(
    spark: SparkSession,
    tables: str,
    spec: AggregationSpec,
    name: str,
    output: str | None,
) -> FlightSummary:
    sized_session = build_sized_session(spark, tables, "flights", "flight_updates")
    flights, updates = read_tables(sized_session, tables, "flights", "flight_updates")
    output = output or new_scratch_path(spark, "summaries")
    summary = FlightSummary(flights, spec, f"{output}/{name}")
    summary.build()
    summary.apply(updates)
    return summary


def refresh_top_airports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the three busiest airports per year."""
    summary = _refresh_summary(spark, tables, DEPARTURES, "departures", output)
    return rebind_to_session(compare_top_airports(summary), spark)


def refresh_average_delay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the yearly mean delays of US airlines."""
    summary = _refresh_summary(spark, tables, DELAYS, "delays", output)
    return rebind_to_session(
        compare_mean_delays(summary, read_table(spark, tables, "airlines")), spark
    )


def refresh_popular_aircraft(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh each US airline's five most flown aircraft types."""
    summary = _refresh_summary(spark, tables, FLIGHTS_PER_TAIL, "tail_use", output)
    airlines, aircraft = read_tables(spark, tables, "airlines", "aircraft")
    return rebind_to_session(compare_leading_types(summary, airlines, aircraft), spark)
