"""Sessionize each aircraft's movements by inactivity gap."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, session_window
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.registers import filter_registered_aircraft
from skyledger.sources.tables import read_table
from skyledger.streaming.feed import replay_feed, start_event_time_job
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_NUM_DELIVERIES,
    Trigger,
    read_state,
    start_parquet_append,
)
from skyledger.workspace import new_scratch_path

SESSIONS_SCHEMA = "tail_number string, first_at timestamp, last_at timestamp, messages long, departures long"


def start_sessions(
    updates: DataFrame,
    aircraft: DataFrame,
    folder: str,
    longest_gap: str = "6 hours",
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append each session of a registered aircraft once the watermark closes it.

    Open sessions remain in the state store, where a delayed message can still merge them.
    Unregistered tail numbers, such as placeholders, are dropped before any stateful operator.
    """

    def filter_movements(batch_df: DataFrame) -> DataFrame:
        movements_df = batch_df.filter("kind IN ('departed', 'arrived')")
        columns = ["update_id", "issued_at", "kind", "tail_number"]
        return filter_registered_aircraft(movements_df.select(columns), aircraft)

    def start_query(messages_df: DataFrame) -> StreamingQuery:
        sessions_df = (
            messages_df.groupBy("tail_number", session_window("issued_at", longest_gap))
            .agg(
                F.min("issued_at").alias("first_at"),
                F.max("issued_at").alias("last_at"),
                count("*").alias("messages"),
                expr("sum(int(kind = 'departed')) AS departures"),
            )
            .drop("session_window")
        )
        return start_parquet_append(
            sessions_df, f"{folder}/sessions", f"{folder}/checkpoint"
        )

    return start_event_time_job(updates, filter_movements, start_query, folder, trigger)


def read_sessions(
    spark: SparkSession, folder: str, include_open: bool = True
) -> DataFrame:
    """Read the closed sessions and, if ``include_open`` is set, the current state of open ones."""
    closed_df = spark.read.schema(SESSIONS_SCHEMA).parquet(f"{folder}/sessions")
    if not include_open:
        return closed_df
    # State store columns are named after their aggregate functions.
    open_df = read_state(spark, f"{folder}/checkpoint").selectExpr(
        "tail_number",
        "min AS first_at",
        "max AS last_at",
        "count AS messages",
        "sum AS departures",
    )
    return closed_df.unionByName(open_df)


def stream_aircraft_sessions(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Group each aircraft's movement events into sessions separated by inactivity gaps."""
    folder = output or new_scratch_path(spark, "stream_aircraft_sessions")
    aircraft_df = read_table(spark, tables, "aircraft")
    replay_feed(
        spark, tables, folder, partial(start_sessions, aircraft=aircraft_df), deliveries
    )
    return read_sessions(spark, folder)
