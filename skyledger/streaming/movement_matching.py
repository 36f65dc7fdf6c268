"""Stream-stream join of departures and arrivals, to find flights that never report an arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clocks import HOUR, period_index
from skyledger.streaming.feed import replay_feed, start_event_time_job
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_NUM_DELIVERIES,
    Trigger,
    read_state,
    start_parquet_append,
)
from skyledger.workspace import new_scratch_path

MATCHES_SCHEMA = (
    "flight_id long, departure_update_id long, arrival_update_id long, elapsed_s long"
)
NUM_SALT_BUCKETS = 4


def join_departures_to_arrivals(
    messages: DataFrame, longest_s: int, lanes: int
) -> DataFrame:
    """Left join each departure to its flight's arrivals issued up to ``longest_s`` seconds later.

    The join key includes a time bucket and one of ``lanes`` salt values. A departure is salted by
    its update ID, and an arrival is replicated to every salt of the time buckets it could match.
    This spreads a skewed flight across tasks, whether its messages span one hour or months.
    """

    def time_bucket(seconds_before: int) -> Column:
        return period_index(unix_seconds("issued_at") - seconds_before, 2 * longest_s)

    departures = messages.filter("kind = 'departed'").select(
        "flight_id",
        col("update_id").alias("departure_update_id"),
        col("issued_at").alias("departed_at"),
        (time_bucket(0) * lanes + pmod(F.hash("update_id"), lit(lanes))).alias("slot"),
    )
    salted_buckets = sequence(
        time_bucket(longest_s) * lanes, (time_bucket(0) + 1) * lanes - 1
    )
    arrivals = messages.filter("kind = 'arrived'").select(
        col("flight_id").alias("arrived_flight"),
        col("update_id").alias("arrival_update_id"),
        col("issued_at").alias("arrived_at"),
        explode(salted_buckets).alias("sought_slot"),
    )
    join_condition = expr(
        "flight_id = arrived_flight AND slot = sought_slot AND arrived_at >= departed_at"
        f" AND arrived_at <= departed_at + INTERVAL {longest_s} SECONDS"
    )
    return departures.join(arrivals, join_condition, "left").selectExpr(
        "flight_id",
        "departure_update_id",
        "arrival_update_id",
        "(unix_micros(arrived_at) - unix_micros(departed_at)) div 1000000 AS elapsed_s",
    )


def start_matching(
    updates: DataFrame,
    folder: str,
    longest_s: int = 12 * HOUR,
    lanes: int = NUM_SALT_BUCKETS,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append matches immediately, and unmatched departures once their join window has expired."""

    def select_movements(batch: DataFrame) -> DataFrame:
        movements = batch.filter("kind IN ('departed', 'arrived')")
        return movements.select("update_id", "issued_at", "kind", "flight_id")

    def start_join_query(messages: DataFrame) -> StreamingQuery:
        matches = join_departures_to_arrivals(messages, longest_s, lanes)
        return start_parquet_append(
            matches, f"{folder}/matches", f"{folder}/checkpoint"
        )

    return start_event_time_job(
        updates, select_movements, start_join_query, folder, trigger
    )


def read_matches(
    spark: SparkSession, folder: str, include_waiting: bool = True
) -> DataFrame:
    """Return matched and overdue departures, and optionally those still pending in join state."""
    emitted = spark.read.schema(MATCHES_SCHEMA).parquet(f"{folder}/matches")
    if not include_waiting:
        return emitted
    buffered_departures = read_state(spark, f"{folder}/checkpoint", joinSide="left")
    pending = buffered_departures.select("flight_id", "departure_update_id").join(
        emitted.select("departure_update_id").distinct(),
        "departure_update_id",
        "left_anti",
    )
    return emitted.unionByName(pending, allowMissingColumns=True)


def stream_departure_arrival_match(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Match streamed departures to their arrivals, keeping those with no reported arrival."""
    folder = output or new_scratch_path(spark, "stream_departure_arrival_match")
    replay_feed(spark, tables, folder, start_matching, deliveries)
    return read_matches(spark, folder)
