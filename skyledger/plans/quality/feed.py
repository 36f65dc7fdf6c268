"""Late, duplicate and out-of-order message metrics for the update feed, to choose a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, unix_seconds

from skyledger.functions.clocks import HOUR, utc_day
from skyledger.operators.ranking import count_by
from skyledger.operators.sequences import with_running_max
from skyledger.sources.tables import read_table


def lateness_by_day(updates: DataFrame, late_threshold_s: int = 6 * HOUR) -> DataFrame:
    """Count deliveries and distinct, late and out-of-order messages per UTC day of receipt.

    A message is out of order if one issued after it was received strictly before it, and
    ``max_behind_ms`` is the largest such gap. Messages with the same ``received_at`` are sorted by
    ``issued_at``, so they are never out of order relative to each other.
    """
    order_by = ["received_at", "issued_at", "update_id"]
    messages = count_by(updates, order_by, "deliveries")
    return (
        with_running_max(messages, order_by, "issued_at", "newest")
        .select(
            utc_day(unix_seconds("received_at")).alias("received_day"),
            "deliveries",
            expr("unix_micros(received_at) - unix_micros(issued_at) AS lag_us"),
            expr("unix_micros(newest) - unix_micros(issued_at) AS behind_us"),
        )
        .groupBy("received_day")
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("count(*) AS messages"),
            count_if(col("lag_us") > late_threshold_s * 1_000_000).alias("late"),
            expr("count_if(behind_us > 0) AS out_of_order"),
            expr("max(behind_us) div 1000 AS max_behind_ms"),
        )
    )


def feed_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Measure late, duplicate and out-of-order messages in the update feed per day."""
    return lateness_by_day(read_table(spark, tables, "flight_updates"))
