"""Departure delay by airport: distribution, weekly pattern and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_date, weekday

from skyledger.functions.clocks import HOUR, period_index, utc_day, wrap_to_day
from skyledger.functions.timing import LATE_THRESHOLD_SECONDS, departure_delay, due_off
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.operators.quantiles import with_percentiles
from skyledger.operators.ranking import count_by
from skyledger.sources.schemas import DEPARTURE_TIME_COLUMNS
from skyledger.sources.tables import read_table

PERCENTILES = {"p50_s": 50, "p90_s": 90, "p99_s": 99}


def _with_departure_delay(flights: DataFrame) -> DataFrame:
    parsed_flights = with_parseable_clocks(
        non_empty(flights, "origin"), DEPARTURE_TIME_COLUMNS
    )
    return parsed_flights.withColumn("delay", departure_delay())


def delay_distribution(flights: DataFrame) -> DataFrame:
    """Compute the exact percentiles and maximum of departure delay per airport, in seconds."""
    histogram = count_by(_with_departure_delay(flights), ["origin", "delay"], "n")
    return (
        with_percentiles(histogram, ["origin"], "delay", "n", PERCENTILES)
        .groupBy("origin", *PERCENTILES)
        .agg(F.sum("n").alias("flights"), F.max("delay").alias("max_s"))
        .select("origin", "flights", *PERCENTILES, "max_s")
    )


def weekly_pattern(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts and delay by airport, scheduled weekday (1 is Monday) and hour."""
    scheduled_time = due_off()
    return (
        with_valid_day(_with_departure_delay(flights))
        .groupBy(
            "origin",
            (weekday(utc_day(scheduled_time)) + 1).alias("weekday"),
            period_index(wrap_to_day(scheduled_time), HOUR)
            .cast("int")
            .alias("hour_of_day"),
        )
        .agg(
            count("*").alias("flights"),
            count_if(col("delay") >= LATE_THRESHOLD_SECONDS).alias("late"),
            expr("sum(delay) / count(*) AS mean_delay_s"),
        )
    )


def rolling_late_share(flights: DataFrame, days: int = 28) -> DataFrame:
    """Count daily total and late flights per airport, with rolling ``days``-day metrics."""
    trailing_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_day"))
        .rangeBetween(1 - days, 0)
    )
    rolling_flights = F.sum("flights").over(trailing_window)
    return (
        with_valid_day(_with_departure_delay(flights))
        .groupBy("origin", "flight_day")
        .agg(
            count("*").alias("flights"),
            count_if(col("delay") >= LATE_THRESHOLD_SECONDS).alias("late"),
        )
        .select(
            "*",
            rolling_flights.alias(f"flights_{days}d"),
            (F.sum("late").over(trailing_window) / rolling_flights).alias(
                f"late_share_{days}d"
            ),
        )
    )


def delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and tail percentiles of departure delay at each airport."""
    return delay_distribution(read_table(spark, tables, "flights"))


def delay_by_weekday_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Report each airport's departure delays by weekday and hour."""
    return weekly_pattern(read_table(spark, tables, "flights"))


def airport_rolling_punctuality(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each airport's daily late departures with its trailing 28-day window."""
    return rolling_late_share(read_table(spark, tables, "flights"))
