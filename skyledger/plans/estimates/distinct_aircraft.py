"""Approximate distinct aircraft counts per origin airport, using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
)

from skyledger.functions.dates import year_text
from skyledger.operators.filters import departed, non_empty
from skyledger.operators.parsing import with_valid_year
from skyledger.sinks.tables import write_table
from skyledger.sources.tables import read_table
from skyledger.workspace import new_scratch_path

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_yearly_sketches(flights: DataFrame) -> DataFrame:
    """Return ``(origin, period, departures, sketch)`` per airport and year.

    Placeholder tail numbers are counted like any other tail number.
    """
    return (
        with_valid_year(departed(non_empty(flights, "origin", "tail_number")))
        .groupBy("origin", year_text().alias("period"))
        .agg(
            count("*").alias("departures"),
            hll_sketch_agg("tail_number", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport, by year and across all years (period ``all``)."""
    merged = hll_union_agg("sketch")
    # The estimate of an unmerged sketch depends on input order.
    # Merging it with itself makes the estimate depend only on the set of tail numbers.
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("origin", "period")
        .agg(F.sum("departures").alias("departures"), estimate.alias("tails"))
    )


def approx_aircraft_per_airport(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct aircraft per airport."""
    output = output or new_scratch_path(spark, "approx_aircraft_per_airport")
    sketches = build_yearly_sketches(read_table(spark, tables, "flights"))
    return estimate_distinct_aircraft(write_table(sketches, f"{output}/sketches"))
