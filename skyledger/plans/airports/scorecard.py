"""Scorecard combining the three standard reports for the busiest airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from skyledger.functions.aggregates import exact_sum, truncated_mean_millis
from skyledger.functions.text import or_empty, aircraft_type_label
from skyledger.functions.timing import report_delay
from skyledger.operators.filters import departed, filter_by_year
from skyledger.operators.parsing import with_clocks
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.registers import (
    UNITED_STATES,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans import DEFAULT_YEAR
from skyledger.plans.reports.aircraft import flights_per_type, type_ranking_order
from skyledger.plans.reports.airports import find_busiest_airports
from skyledger.sources.tables import read_tables
from skyledger.workspace import checkpoint


def airline_scorecard(
    flights: DataFrame,
    airlines: DataFrame,
    aircraft: DataFrame,
    year: int | str,
    k: int = 3,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Compute departures, mean delay and top aircraft type per airline at the top ``k`` airports.

    Only airlines from ``country`` are reported, but airports are ranked on flights from all
    carriers. The mean covers flights with all four time columns parseable. The mean and the
    aircraft type are null when no data is available.
    """
    top_airports = find_busiest_airports(flights, year, k).select("origin")
    top_airport_flights = (
        departed(filter_by_year(flights, year))
        .withColumn("origin", or_empty("origin"))
        .join(broadcast(top_airports), "origin")
    )
    per_tail = checkpoint(
        with_clocks(top_airport_flights)
        .groupBy("origin", "carrier_code", "tail_number")
        .agg(
            count("*").alias("flights"),
            count(report_delay()).alias("measured"),
            exact_sum(report_delay()).alias("delay_s"),
        )
    )

    measures = ["flights", "measured", "delay_s"]
    per_carrier = per_tail.groupBy("origin", "carrier_code").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    airline_lookup = airline_names(airlines, country)
    totals = aggregate_by_lookup(
        per_carrier, airline_lookup, "carrier_code", measures
    ).select(
        "origin",
        "airline",
        col("flights").alias("departures"),
        truncated_mean_millis("delay_s", "measured").alias("avg_delay_ms"),
    )

    keys = ["origin", "airline"]
    per_type = flights_per_type(
        per_tail.drop("measured", "delay_s"), airlines, aircraft, country
    )
    top_types = top_n_per_group(per_type, keys, type_ranking_order(), 1)
    return totals.join(
        top_types.select(*keys, aircraft_type_label().alias("top_type")), keys, "left"
    )


def top_airport_scorecard(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Report departures, delay and top aircraft type per US airline at the top three airports."""
    return airline_scorecard(
        *read_tables(spark, tables, "flights", "airlines", "aircraft"), year
    )
