"""Schedule padding: the difference between scheduled and actual flight durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skyledger.functions.timing import block_time, scheduled_time
from skyledger.operators.filters import non_empty, filter_valid_routes
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.operators.quantiles import with_percentiles
from skyledger.sources.tables import read_table

CARRIER_ROUTE = ("carrier_code", "origin", "destination")


def padding_by_route(
    flights: DataFrame, percentile: int = 80, min_flights: int = 10
) -> DataFrame:
    """Compare scheduled and actual durations per carrier and directed route.

    ``padding_s`` is the mean scheduled duration minus the median actual duration. Padding can
    inflate on-time performance, so consider it when comparing delays. ``sufficient_s`` is the
    actual duration at the given ``percentile``.
    """
    histogram = (
        with_parseable_clocks(filter_valid_routes(non_empty(flights, "carrier_code")))
        .groupBy(*CARRIER_ROUTE, block_time().alias("duration"))
        .agg(
            count("*").alias("n"),
            F.sum(scheduled_time()).alias("scheduled"),
            count_if(block_time() > scheduled_time()).alias("overran"),
        )
    )
    percentiles = {"median_s": 50, "sufficient_s": percentile}
    return (
        with_percentiles(histogram, CARRIER_ROUTE, "duration", "n", percentiles)
        .filter(col("total") >= min_flights)
        .groupBy(*CARRIER_ROUTE, *percentiles)
        .agg(
            F.sum("n").alias("flights"),
            F.sum("overran").alias("overran"),
            (F.sum("scheduled") / F.sum("n")).alias("mean_scheduled_s"),
        )
        .select(*CARRIER_ROUTE, "flights", "overran", "mean_scheduled_s", *percentiles)
        .withColumn("padding_s", col("mean_scheduled_s") - col("median_s"))
    )


def schedule_padding(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each carrier's scheduled duration for a route with the actual duration."""
    return padding_by_route(read_table(spark, tables, "flights"))
