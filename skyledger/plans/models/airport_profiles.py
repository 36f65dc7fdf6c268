"""Cluster airports by daily departure profile, e.g. morning feeders, evening bases, all-day hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from skyledger.functions.clocks import DAY, period_index, wrap_to_day
from skyledger.operators.clustering import k_means
from skyledger.operators.filters import non_empty
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.operators.ranking import count_by
from skyledger.sinks.tables import write_table
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint, new_scratch_path

NUM_TIME_BUCKETS = 8


def build_daily_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Return ``(origin, flights, profile)``: scheduled departure shares per three-hour bucket."""
    time_bucket = period_index(
        wrap_to_day(col("scheduled_departure_s")), DAY // NUM_TIME_BUCKETS
    )
    shares_sql = ", ".join(
        f"count_if(band = {index}) / count(*)" for index in range(NUM_TIME_BUCKETS)
    )
    return (
        with_parseable_clocks(non_empty(flights, "origin"), ["scheduled_departure"])
        .withColumn("band", time_bucket)
        .groupBy("origin")
        .agg(count("*").alias("flights"), expr(f"array({shares_sql}) AS profile"))
        .filter(f"flights >= {min_flights}")
    )


def cluster_profiles(
    flights: DataFrame, k: int = 5, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the profiles with their cluster, and ``(cluster, airports, centre)``."""
    assignments, centroids = k_means(
        checkpoint(build_daily_profiles(flights)),
        "profile",
        NUM_TIME_BUCKETS,
        k,
        tolerance,
    )
    centroid = lit(centroids).cast("array<array<double>>")[col("cluster")]
    return assignments, count_by(assignments, ["cluster"], "airports").withColumn(
        "centre", centroid
    )


def airport_profile_clusters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster airports by their departure time distribution and write the centroids."""
    output = output or new_scratch_path(spark, "airport_profile_clusters")
    assignments, centroids = cluster_profiles(read_table(spark, tables, "flights"))
    write_table(centroids, f"{output}/centres")
    return assignments
