"""Arrival punctuality by carrier and by scheduled flight. Late means 15 minutes or more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from skyledger.functions.text import all_non_empty, or_empty
from skyledger.functions.timing import LATE_THRESHOLD_SECONDS, arrival_delay
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import (
    with_clocks,
    with_parseable_clocks,
    with_valid_day,
)
from skyledger.sources.schemas import ARRIVAL_TIME_COLUMNS
from skyledger.sources.tables import read_table

SCHEDULED_FLIGHT_KEYS = ("carrier_code", "flight_number", "origin", "destination")


def punctuality_totals(flights: DataFrame) -> DataFrame:
    """Compute cancellations, diversions and on-time share per carrier and month, with subtotals.

    Flights are pre-aggregated by month, so the rollup only processes the monthly counts.
    """
    has_departed = all_non_empty("actual_departure")
    monthly = (
        with_clocks(with_valid_day(flights), ARRIVAL_TIME_COLUMNS)
        .withColumn("delay", when(has_departed, arrival_delay()))
        .groupBy(
            or_empty("carrier_code"),
            year("flight_day").alias("flight_year"),
            month("flight_day").alias("flight_month"),
        )
        .agg(
            count("*").alias("flights"),
            count_if(~has_departed).alias("cancelled"),
            count_if(has_departed & ~all_non_empty("actual_arrival")).alias("diverted"),
            count("delay").alias("measured"),
            count_if(col("delay") < LATE_THRESHOLD_SECONDS).alias("on_time"),
        )
    )
    dimensions = monthly.columns[:3]
    measures = monthly.columns[3:]
    grain = (
        when(grouping("carrier_code") == 1, "all")
        .when(grouping("flight_year") == 1, "carrier")
        .when(grouping("flight_month") == 1, "year")
        .otherwise("month")
    )
    return (
        monthly.rollup(*dimensions)
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
        .select("grain", *dimensions, *measures)
        .withColumn("on_time_share", try_divide("on_time", "measured"))
    )


def mostly_late_flights(flights: DataFrame, min_flights: int = 5) -> DataFrame:
    """Find scheduled flights with at least ``min_flights`` arrivals in a month, over 50% late."""
    scheduled = with_valid_day(non_empty(flights, *SCHEDULED_FLIGHT_KEYS))
    return (
        with_parseable_clocks(scheduled, ARRIVAL_TIME_COLUMNS)
        .withColumn("delay", arrival_delay())
        .groupBy(
            *SCHEDULED_FLIGHT_KEYS, trunc("flight_day", "month").alias("month_start")
        )
        .agg(
            count("*").alias("flights"),
            count_if(col("delay") >= LATE_THRESHOLD_SECONDS).alias("late"),
            F.max("delay").alias("worst_delay_s"),
        )
        .filter(f"flights >= {min_flights} AND 2 * late > flights")
    )


def punctuality_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Report cancellations, diversions and on-time share by carrier, year and month."""
    return punctuality_totals(read_table(spark, tables, "flights"))


def chronically_late_flights(spark: SparkSession, tables: str) -> DataFrame:
    """List the scheduled flights that arrived late more than half the time in a month."""
    return mostly_late_flights(read_table(spark, tables, "flights"))
