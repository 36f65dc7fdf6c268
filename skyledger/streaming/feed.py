"""Event-time processing of the flight update feed.

Event-time jobs accept a message only if it was received within six hours after it was issued, and
quarantine the rest. This check depends only on the message, not on its micro-batch, so results are
independent of batch boundaries as long as the feed arrives in ``received_at`` order. If a file
arrives out of order, any of its messages that are behind the watermark are also quarantined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clocks import HOUR
from skyledger.session import run_concurrently
from skyledger.sinks.tables import AppendTable, write_table
from skyledger.sources.tables import read_table
from skyledger.streaming.runner import (
    QueryStarter,
    Trigger,
    build_file_stream_reader,
    await_all,
    replay,
)

ALLOWED_LAG_S = 6 * HOUR
# Spark treats a row exactly at the watermark as late, hence the extra second.
WATERMARK_DELAY = f"{ALLOWED_LAG_S + 1} seconds"


def is_timely() -> Column:
    """Check that the lag from issue to receipt is between 0 and ``ALLOWED_LAG_S``, inclusive."""
    lag_expr = "unix_micros(received_at) - unix_micros(issued_at)"
    return expr(f"{lag_expr} BETWEEN 0 AND {ALLOWED_LAG_S * 1_000_000}")


def start_event_time_job(
    updates: DataFrame,
    select_messages: Callable[[DataFrame], DataFrame],
    start_query: Callable[[DataFrame], StreamingQuery],
    folder: str,
    trigger: Trigger,
) -> list[StreamingQuery]:
    """Validate each micro-batch of the feed, then run a stateful query on the accepted messages.

    ``select_messages`` selects the job's rows and columns from a batch. Duplicates within a batch
    are combined map-side before any shuffle, and only distinct selected messages reach the state
    store. ``start_query`` starts the query on a deduplicated stream of these messages, with a
    watermark on ``issued_at`` that drops none of them. Rejected messages are quarantined in the
    ``set_aside`` table with a ``reason``. Writes are keyed by batch ID, so retries are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        accepted_table = AppendTable(spark, f"{folder}/admitted")
        watermark_table = AppendTable(spark, f"{folder}/horizons", "micros long")
        watermark = (
            watermark_table.read_versions(batch_id - 1).first().micros
            if batch_id
            else None
        )
        issued_us = unix_micros("issued_at")
        reason = when(~is_timely().eqNullSafe(True), "untimely")
        flagged_df = batch_df.withColumn(
            "reason", reason.when(issued_us < lit(watermark), "landed_late")
        )
        valid_df = flagged_df.filter("reason IS NULL")
        messages_df = select_messages(valid_df).distinct()
        new_watermark = greatest(
            F.max(issued_us) - ALLOWED_LAG_S * 1_000_000, lit(watermark)
        )
        run_concurrently(
            spark,
            lambda: accepted_table.append(messages_df, batch_id),
            lambda: watermark_table.append(
                valid_df.select(new_watermark.alias("micros")), batch_id
            ),
            lambda: write_table(
                flagged_df.filter("reason IS NOT NULL"),
                f"{folder}/set_aside/batch={batch_id}",
            ),
        )
        stream_df = (
            build_file_stream_reader(spark, messages_df.schema)
            .parquet(accepted_table.path, recursiveFileLookup=True)
            .withWatermark("issued_at", WATERMARK_DELAY)
            .dropDuplicates(["update_id", "issued_at", "kind"])
        )
        await_all([start_query(stream_df)])

    writer = updates.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return [writer.option("checkpointLocation", f"{folder}/intake_checkpoint").start()]


def replay_feed(
    spark: SparkSession,
    tables: str,
    folder: str,
    start_job: QueryStarter,
    deliveries: int,
) -> None:
    """Replay the stored feed through a streaming job in ``received_at`` order."""
    replay(
        read_table(spark, tables, "flight_updates"),
        "received_at",
        folder,
        start_job,
        deliveries,
    )
