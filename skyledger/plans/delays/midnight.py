"""Impact of midnight rollover on the mean delay report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from skyledger.functions import timing
from skyledger.functions.aggregates import exact_sum, truncated_mean_millis
from skyledger.operators.filters import filter_by_year
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.operators.registers import (
    UNITED_STATES,
    airline_names,
    aggregate_by_lookup,
)
from skyledger.plans import DEFAULT_YEAR
from skyledger.sources.tables import read_tables


def plain_and_corrected_means(
    flights: DataFrame,
    airlines: DataFrame,
    year: int | str,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Compute mean delay per airline, as reported and with both delays wrapped to +/-12 hours."""
    departure = timing.departure_delay()
    arrival = timing.arrival_delay()
    is_corrected = (departure != timing.departure_difference()) | (
        arrival != timing.arrival_difference()
    )
    totals = (
        with_parseable_clocks(filter_by_year(flights, year))
        .groupBy("carrier_code")
        .agg(
            count("*").alias("flights"),
            count_if(is_corrected).alias("corrected_flights"),
            exact_sum(timing.report_delay()).alias("plain_s"),
            exact_sum(departure + arrival).alias("corrected_s"),
        )
    )
    airline_lookup = airline_names(airlines, country)
    return aggregate_by_lookup(
        totals, airline_lookup, "carrier_code", totals.columns[1:]
    ).select(
        "airline",
        "flights",
        "corrected_flights",
        truncated_mean_millis("plain_s", "flights").alias("avg_delay_ms"),
        truncated_mean_millis("corrected_s", "flights").alias("corrected_avg_delay_ms"),
    )


def midnight_corrected_delay(
    spark: SparkSession, tables: str, year: int | str = DEFAULT_YEAR
) -> DataFrame:
    """Report each US airline's mean delay with and without midnight rollover correction."""
    return plain_and_corrected_means(
        *read_tables(spark, tables, "flights", "airlines"), year
    )
