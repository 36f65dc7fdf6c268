"""Departure and cancellation counts per airport over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.filters import non_empty
from skyledger.sinks.tables import UpsertTable
from skyledger.streaming.feed import replay_feed, start_event_time_job
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_NUM_DELIVERIES,
    Trigger,
    start_foreach_batch,
)
from skyledger.workspace import new_scratch_path

MESSAGE_KINDS = ("departed", "cancelled")


def get_windows_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of windowed counts maintained by :func:`start_airport_windows`."""
    return UpsertTable(spark, f"{folder}/windows", ["origin", "window_start"])


def start_airport_windows(
    updates: DataFrame,
    folder: str,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Count messages per origin over sliding windows on ``issued_at``.

    A window is emitted on its first message and updated until the watermark closes it.
    """
    table = get_windows_table(updates.sparkSession, folder)

    def filter_airport_messages(batch_df: DataFrame) -> DataFrame:
        filtered_df = non_empty(batch_df, "origin").filter(
            col("kind").isin(*MESSAGE_KINDS)
        )
        return filtered_df.select("update_id", "issued_at", "kind", "origin")

    def start_query(messages_df: DataFrame) -> StreamingQuery:
        counts_df = (
            messages_df.groupBy("origin", window("issued_at", length, slide))
            .agg(*[count_if(col("kind") == kind).alias(kind) for kind in MESSAGE_KINDS])
            .select("origin", col("window.start").alias("window_start"), *MESSAGE_KINDS)
        )
        return start_foreach_batch(
            counts_df, "update", table.upsert, f"{folder}/checkpoint"
        )

    return start_event_time_job(
        updates, filter_airport_messages, start_query, folder, trigger
    )


def stream_airport_windows(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Count departures and cancellations per airport over one-hour sliding event-time windows."""
    folder = output or new_scratch_path(spark, "stream_airport_windows")
    replay_feed(spark, tables, folder, start_airport_windows, deliveries)
    return get_windows_table(spark, folder).read()
