"""Traffic volume, carrier concentration and peak periods by airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, timestamp_seconds

from skyledger.functions.aggregates import most_frequent
from skyledger.functions.clocks import HOUR
from skyledger.functions.text import or_empty
from skyledger.functions.timing import due_off
from skyledger.operators.filters import departed, non_empty
from skyledger.operators.intervals import with_forward_sum
from skyledger.operators.parsing import (
    with_parseable_clocks,
    with_valid_day,
    with_valid_year,
)
from skyledger.operators.ranking import count_by, number_rows
from skyledger.plans.reports.airports import airport_ranking_order
from skyledger.sources.tables import read_table


def yearly_departures(flights: DataFrame) -> DataFrame:
    """Return ``(flight_year, origin, departures)`` for a batch or streaming DataFrame."""
    departures = with_valid_year(departed(flights))
    return count_by(departures, ["flight_year", or_empty("origin")], "departures")


def yearly_ranking(flights: DataFrame) -> DataFrame:
    """Rank airports by departures per year, and add the prior year's rank and departures."""
    prior_year_window = (
        Window.partitionBy("origin").orderBy("flight_year").rangeBetween(-1, -1)
    )

    def get_prior_year_value(name: str) -> Column:
        return F.max(name).over(prior_year_window).alias(f"previous_{name}")

    ranked = number_rows(
        yearly_departures(flights), airport_ranking_order(), within=["flight_year"]
    )
    return ranked.select(
        "*", get_prior_year_value("place"), get_prior_year_value("departures")
    )


def carrier_concentration(flights: DataFrame) -> DataFrame:
    """Compute the top carrier, its market share and market concentration per airport and year.

    Concentration is the Herfindahl-Hirschman index, the sum of squared shares: 1 for a monopoly
    and 1/n for n equal carriers.
    """
    departures = with_valid_year(departed(non_empty(flights, "origin", "carrier_code")))
    return (
        count_by(departures, ["origin", "flight_year", "carrier_code"], "n")
        .groupBy("origin", "flight_year")
        .agg(
            F.sum("n").alias("departures"),
            count("*").alias("carriers"),
            most_frequent("carrier_code", "n").alias("top_carrier"),
            expr("max(n) / sum(n) AS top_share"),
            expr("sum(pow(n, 2)) / pow(sum(n), 2) AS concentration"),
        )
    )


def departure_peaks(flights: DataFrame, window_s: int = HOUR) -> DataFrame:
    """Find each airport's ``window_s``-second window with the most scheduled departures.

    A window starts at a departure, is end-exclusive and may cross midnight. Ties go to the
    earliest window.
    """
    valid_flights = with_valid_day(non_empty(flights, "origin"))
    scheduled = with_parseable_clocks(valid_flights, ["scheduled_departure"])
    departure_counts = count_by(scheduled, ["origin", due_off().alias("moment")], "n")
    return (
        with_forward_sum(
            departure_counts, ["origin"], "moment", "n", window_s - 1, "in_window"
        )
        .groupBy("origin")
        .agg(
            F.sum("n").alias("flights"),
            timestamp_seconds(most_frequent("moment", "in_window")).alias("peak_start"),
            F.max("in_window").alias("peak_departures"),
        )
    )


def airport_ranking_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all airports by departures in each year, with a year-over-year comparison."""
    return yearly_ranking(read_table(spark, tables, "flights"))


def airport_carrier_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Measure carrier market concentration per airport and year."""
    return carrier_concentration(read_table(spark, tables, "flights"))


def airport_peak_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Find each airport's busiest 60 minutes of scheduled departures, for capacity planning."""
    return departure_peaks(read_table(spark, tables, "flights"))
