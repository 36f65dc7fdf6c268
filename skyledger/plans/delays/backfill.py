"""Backfill of the mean delay report for all years and countries.

Unlike the single-year report, it does not fail on unparseable times. Affected flights are excluded
from the mean, counted separately and quarantined for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import is_parseable_clock
from skyledger.functions.text import or_empty
from skyledger.operators.filters import completed
from skyledger.operators.joins import join_lookup
from skyledger.operators.parsing import with_valid_year
from skyledger.plans.reports.delays import compute_airline_means, compute_delay_totals
from skyledger.session import run_concurrently
from skyledger.sinks.tables import write_table
from skyledger.sources.schemas import TIME_COLUMNS
from skyledger.sources.tables import read_tables
from skyledger.workspace import new_scratch_path


def yearly_mean_delays(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return ``(country, airline, flight_year, flights, unreadable, avg_delay_ms)``."""
    totals = compute_delay_totals(
        with_valid_year(flights), "carrier_code", "flight_year"
    )
    airline_lookup = airlines.select(
        "carrier_code", or_empty("country"), or_empty("airline")
    )
    return compute_airline_means(totals, airline_lookup)


def unreadable_flights(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the flights that :func:`yearly_mean_delays` counts as ``unreadable``, once each."""
    unparseable = with_valid_year(
        completed(flights).filter(~is_parseable_clock(*TIME_COLUMNS))
    )
    return join_lookup(
        unparseable, airlines.select("carrier_code"), ["carrier_code"], "left_semi"
    )


def average_delay_all_years(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the mean delay for every year and country, quarantining unparseable records."""
    output = output or new_scratch_path(spark, "average_delay_all_years")
    inputs = read_tables(spark, tables, "flights", "airlines")
    means, _ = run_concurrently(
        spark,
        lambda: write_table(
            yearly_mean_delays(*inputs), f"{output}/means", ["flight_year"]
        ),
        lambda: write_table(unreadable_flights(*inputs), f"{output}/quarantine"),
    )
    return means
