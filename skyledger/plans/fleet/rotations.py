"""Daily rotations of registered aircraft: delay propagation and schedule conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, row_number, struct

from skyledger.functions import timing
from skyledger.functions.text import or_empty
from skyledger.operators.filters import departed
from skyledger.operators.intervals import overlapping_periods
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.operators.registers import filter_registered_aircraft
from skyledger.sources.schemas import DEPARTURE_TIME_COLUMNS, SCHEDULED_TIME_COLUMNS
from skyledger.sources.tables import read_tables


def find_delay_chains(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Find chains of two or more consecutive late legs per aircraft and day.

    Each leg must depart from the previous leg's destination. ``knock_on_s`` sums the delays of
    all legs after the first. Records with the same scheduled departure are first deduplicated to
    the highest ``flight_id``, so a window partition holds one day's distinct departure times.
    """
    leg_record = struct(
        "flight_id",
        timing.departure_delay().alias("delay"),
        or_empty("origin"),
        or_empty("destination"),
    )
    keys = ["tail_number", "flight_day"]
    valid_flights = with_valid_day(filter_registered_aircraft(flights, aircraft))
    legs = (
        with_parseable_clocks(valid_flights, DEPARTURE_TIME_COLUMNS)
        .groupBy(*keys, col("scheduled_departure_s").alias("due"))
        .agg(F.max(leg_record).alias("leg"))
    )

    window = Window.partitionBy(*keys).orderBy("due")
    is_chained = f"previous.delay >= {timing.LATE_THRESHOLD_SECONDS} AND previous.destination = leg.origin"
    chains = (
        legs.withColumn("previous", lag("leg").over(window))
        .filter(f"leg.delay >= {timing.LATE_THRESHOLD_SECONDS}")
        .withColumn(
            "root", expr(f"max(if({is_chained}, NULL, struct(due, leg)))").over(window)
        )
        .groupBy(*keys, "root")
        .agg(count("*").cast("int").alias("legs"), F.sum("leg.delay").alias("delay"))
        .filter("legs >= 2")
    )
    return chains.select(
        *keys,
        row_number()
        .over(Window.partitionBy(*keys).orderBy("root.due"))
        .alias("chain_no"),
        col("root.leg.flight_id").alias("root_flight_id"),
        col("root.leg.origin").alias("root_airport"),
        "legs",
        expr("delay - root.leg.delay AS knock_on_s"),
    )


def find_double_bookings(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Find pairs of departed flights whose scheduled intervals overlap on the same aircraft.

    If either flight ID has multiple records, ``overlap_s`` is the longest overlap. Among records
    with the same ID and start time, only the longest interval therefore needs to be compared.
    """
    valid_flights = with_valid_day(
        filter_registered_aircraft(departed(flights), aircraft)
    )
    intervals = (
        with_parseable_clocks(valid_flights, SCHEDULED_TIME_COLUMNS)
        .groupBy(
            "tail_number", col("flight_id").alias("id"), timing.due_off().alias("start")
        )
        .agg(F.max(timing.due_in()).alias("end"))
    )
    return (
        overlapping_periods(intervals, "tail_number")
        .groupBy("tail_number", "id_a", "id_b")
        .agg(F.max("overlap").alias("overlap_s"))
        .withColumnsRenamed({"id_a": "flight_id_a", "id_b": "flight_id_b"})
    )


def knock_on_delay_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Trace chains of late departures in each aircraft's daily rotation back to their root leg."""
    return find_delay_chains(*read_tables(spark, tables, "flights", "aircraft"))


def aircraft_double_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Find overlapping flights on one aircraft, a sign of bad tail numbers or duplicate records."""
    return find_double_bookings(*read_tables(spark, tables, "flights", "aircraft"))
