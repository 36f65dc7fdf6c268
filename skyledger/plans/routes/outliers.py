"""Outlier detection for reported flight durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.functions.clocks import MINUTE
from skyledger.functions.timing import block_time
from skyledger.operators.filters import filter_valid_routes
from skyledger.operators.joins import join_lookup
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.operators.quantiles import with_percentiles
from skyledger.operators.ranking import count_by
from skyledger.sources.schemas import ACTUAL_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint

ROUTE = ("origin", "destination")


def find_duration_outliers(
    flights: DataFrame,
    min_flights: int = 10,
    mad_factor: int = 5,
    min_deviation_s: int = 30 * MINUTE,
) -> DataFrame:
    """Find flights whose deviation from the route's median duration exceeds both thresholds.

    The spread is the median absolute deviation (MAD), which is robust to outliers. Both medians
    are computed from one histogram per route, and only the outlier durations are joined back to
    the flights.
    """
    valid_flights = with_parseable_clocks(
        filter_valid_routes(flights), ACTUAL_TIME_COLUMNS
    )
    durations = valid_flights.select(
        "flight_id", *ROUTE, block_time().alias("duration_s")
    )
    keys = [*ROUTE, "duration_s"]

    histogram = count_by(durations, keys, "n")
    with_median = with_percentiles(
        histogram, ROUTE, "duration_s", "n", {"median_s": 50}
    )
    deviations = with_median.withColumn("gap", expr("abs(duration_s - median_s)"))
    outliers = (
        with_percentiles(
            deviations.filter(f"total >= {min_flights}"),
            ROUTE,
            "gap",
            "n",
            {"spread_s": 50},
        )
        .filter(f"gap > {mad_factor} * spread_s AND gap > {min_deviation_s}")
        .select(*keys, "median_s", "spread_s")
    )
    return join_lookup(durations, checkpoint(outliers), keys).select(
        "flight_id", *outliers.columns
    )


def flight_time_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag flights whose reported duration is implausible for their route."""
    return find_duration_outliers(read_table(spark, tables, "flights"))
