"""Quantiles of reported delay, which are more robust to midnight outliers than the mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx

from skyledger.functions.clocks import MILLIS_PER_SECOND
from skyledger.functions.timing import report_delay
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import with_parseable_clocks, with_valid_year
from skyledger.sources.tables import read_table

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p95_ms": 0.95}


def estimate_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate delay quantiles per carrier and year (relative rank error <= ``1 / accuracy``)."""
    quantiles_s = percentile_approx(report_delay(), list(QUANTILES.values()), accuracy)
    quantiles_ms = [
        expr(f"seconds[{index}] * {MILLIS_PER_SECOND} AS {name}")
        for index, name in enumerate(QUANTILES)
    ]
    return (
        with_parseable_clocks(with_valid_year(non_empty(flights, "carrier_code")))
        .groupBy("carrier_code", "flight_year")
        .agg(count("*").alias("flights"), quantiles_s.alias("seconds"))
        .select("carrier_code", "flight_year", "flights", *quantiles_ms)
    )


def approx_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and tail percentiles of reported delay per carrier and year."""
    return estimate_delay_quantiles(read_table(spark, tables, "flights"))
