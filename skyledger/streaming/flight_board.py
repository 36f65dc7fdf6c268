"""A live table of each flight's latest status."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.messages import IS_WITHDRAWAL, get_latest_messages
from skyledger.sinks.tables import UpsertTable
from skyledger.sources.schemas import ACTUAL_TIME_COLUMNS
from skyledger.streaming.feed import replay_feed
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_NUM_DELIVERIES,
    Trigger,
    start_foreach_batch,
)
from skyledger.workspace import new_scratch_path

COLUMNS = (
    "flight_id",
    "update_id",
    "kind",
    "issued_at",
    "origin",
    "destination",
    *ACTUAL_TIME_COLUMNS,
)


def get_board_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the flight status table maintained by :func:`start_flight_board`."""
    return UpsertTable(spark, f"{folder}/board", ["flight_id"])


def start_flight_board(
    updates: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert the flights in each batch, deleting those whose latest message is a withdrawal.

    Late messages are never dropped. The state store therefore retains each flight's latest
    message indefinitely, including withdrawals, so an older message can never overwrite it.
    """
    upsert = partial(
        get_board_table(updates.sparkSession, folder).upsert, delete_when=IS_WITHDRAWAL
    )
    latest_df = get_latest_messages(updates.select(*COLUMNS))
    return [
        start_foreach_batch(
            latest_df, "update", upsert, f"{folder}/checkpoint", trigger
        )
    ]


def stream_flight_board(
    spark: SparkSession,
    tables: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Track each flight's latest status from a feed with duplicate and out-of-order messages."""
    folder = output or new_scratch_path(spark, "stream_flight_board")
    replay_feed(spark, tables, folder, start_flight_board, deliveries)
    return get_board_table(spark, folder).read()
