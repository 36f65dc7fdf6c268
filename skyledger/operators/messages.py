"""Helpers for the change data capture (CDC) feed of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Columns that order a flight's messages from oldest to newest.
MESSAGE_ORDER = ("issued_at", "update_id")
IS_WITHDRAWAL = "kind <=> 'withdrawn'"


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each flight, from batch or streaming input.

    Uses an aggregation instead of a window so that frequently updated flights are partially
    aggregated before the shuffle.
    """
    payload_cols = [
        name for name in messages.columns if name not in ("flight_id", *MESSAGE_ORDER)
    ]
    latest_message = F.max(struct(*MESSAGE_ORDER, *payload_cols)).alias("newest")
    latest_df = (
        messages.groupBy("flight_id")
        .agg(latest_message)
        .select("flight_id", "newest.*")
    )
    return latest_df.select(*messages.columns)


def drop_withdrawals(messages: DataFrame) -> DataFrame:
    """Filter out flight withdrawal messages."""
    return messages.filter(f"NOT ({IS_WITHDRAWAL})")
