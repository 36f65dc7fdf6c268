"""Aircraft utilization, operator history and peak concurrent flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    timestamp_seconds,
    trunc,
)

from skyledger.functions.aggregates import most_frequent
from skyledger.functions.clocks import DAY, period_index, utc_day
from skyledger.functions.text import tidied
from skyledger.functions.timing import actual_off, block_time
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.operators.ranking import count_by
from skyledger.operators.registers import filter_registered_summaries
from skyledger.sources.schemas import ACTUAL_TIME_COLUMNS
from skyledger.sources.tables import read_table, read_tables


def compute_monthly_utilization(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Aggregate flights, active days, block time and miles per aircraft and month.

    Active days are tracked in a bitmask to avoid a distinct count.
    """
    monthly_stats = (
        with_parseable_clocks(
            with_valid_day(non_empty(flights, "tail_number")), ACTUAL_TIME_COLUMNS
        )
        .groupBy("tail_number", trunc("flight_day", "month").alias("month_start"))
        .agg(
            count("*").alias("flights"),
            expr("bit_count(bit_or(shiftleft(1L, day(flight_day)))) AS active_days"),
            F.sum(block_time()).alias("block_s"),
            expr("sum(greatest(distance, 0)) AS miles"),
        )
    )
    return filter_registered_summaries(monthly_stats, aircraft)


def find_operator_periods(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Find the periods in which one carrier operated an aircraft. Idle days do not end a period.

    Each day's operator is the carrier with the most flights for that aircraft. The window runs
    over one row per aircraft and day.
    """
    valid_flights = with_valid_day(non_empty(flights, "tail_number", "carrier_code"))
    tail_window = Window.partitionBy("tail_number").orderBy("flight_day")
    operator_periods = (
        count_by(valid_flights, ["tail_number", "flight_day", "carrier_code"], "n")
        .repartition("tail_number")
        .groupBy("tail_number", "flight_day")
        .agg(most_frequent("carrier_code", "n").alias("carrier_code"))
        .withColumn(
            "handed_over", col("carrier_code") != lag("carrier_code").over(tail_window)
        )
        .withColumn("spell", count_if("handed_over").over(tail_window))
        .groupBy("tail_number", "spell", "carrier_code")
        .agg(
            F.min("flight_day").alias("first_day"),
            F.max("flight_day").alias("last_day"),
            count("*").cast("int").alias("active_days"),
        )
        .select("tail_number", "first_day", "last_day", "carrier_code", "active_days")
    )
    return filter_registered_summaries(operator_periods, aircraft)


def compute_daily_peak_concurrency(flights: DataFrame) -> DataFrame:
    """Compute each carrier's peak concurrent flights per UTC day and when the peak first occurred.

    A flight is active over the half-open interval [actual departure, actual arrival). Intervals
    are split at midnight, so days are independent and each window partition has at most one row
    per second. Duplicate legs are counted once.
    """
    time_columns = ["scheduled_departure", *ACTUAL_TIME_COLUMNS]
    arrival_time = actual_off() + block_time()
    leg_keys = map(tidied, ("tail_number", "origin", "destination"))
    deltas = (
        with_parseable_clocks(
            with_valid_day(non_empty(flights, "carrier_code")), time_columns
        )
        .select(
            "carrier_code",
            *leg_keys,
            actual_off().alias("start"),
            arrival_time.alias("end"),
        )
        .filter("end > start")
        .distinct()
        .withColumn("midnight", period_index(col("end"), DAY) * DAY)
        .selectExpr(
            "carrier_code",
            "stack(3, start, 1, midnight, int(midnight > start), end, -1) AS (moment, change)",
        )
        .filter("change <> 0")
        .groupBy("carrier_code", "moment")
        .agg(F.sum("change").alias("change"))
    )
    running_total_window = Window.partitionBy("carrier_code", "traffic_day").orderBy(
        "moment"
    )
    return (
        deltas.withColumn("traffic_day", utc_day(col("moment")))
        .withColumn("under_way", F.sum("change").over(running_total_window))
        .filter("under_way > 0")
        .groupBy("carrier_code", "traffic_day")
        .agg(
            F.max("under_way").alias("peak_flights"),
            timestamp_seconds(most_frequent("moment", "under_way")).alias("peak_at"),
        )
    )


def aircraft_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """Report monthly utilization for each registered aircraft."""
    return compute_monthly_utilization(
        *read_tables(spark, tables, "flights", "aircraft")
    )


def aircraft_operator_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Reconstruct each aircraft's operator history from its flights."""
    return find_operator_periods(*read_tables(spark, tables, "flights", "aircraft"))


def carrier_peak_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Find each carrier's daily peak of concurrent flights, a lower bound on its fleet size."""
    return compute_daily_peak_concurrency(read_table(spark, tables, "flights"))
