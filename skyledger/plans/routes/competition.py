"""Carrier comparisons on shared routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from skyledger.functions.timing import arrival_delay
from skyledger.operators.filters import departed, non_empty, filter_valid_routes
from skyledger.operators.joins import join_lookup, pairing_join
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.sources.schemas import ARRIVAL_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint


def compare_delay_to_competitors(flights: DataFrame) -> DataFrame:
    """Compute each carrier's mean arrival delay, rank and competitor mean per directed route.

    Competitor totals are the route totals minus the carrier's own, which avoids a self-join.
    """
    window = Window.partitionBy("origin", "destination")
    competitor_delay = F.sum("delay_s").over(window) - col("delay_s")
    competitor_flights = F.sum("flights").over(window) - col("flights")
    return (
        with_parseable_clocks(
            filter_valid_routes(non_empty(flights, "carrier_code")),
            ARRIVAL_TIME_COLUMNS,
        )
        .groupBy("origin", "destination", "carrier_code")
        .agg(count("*").alias("flights"), F.sum(arrival_delay()).alias("delay_s"))
        .withColumn("mean_delay_s", expr("delay_s / flights"))
        .withColumn(
            "rival_mean_delay_s", try_divide(competitor_delay, competitor_flights)
        )
        .withColumn(
            "place", row_number().over(window.orderBy("mean_delay_s", "carrier_code"))
        )
        .drop("delay_s")
    )


def _group_routes_by_carrier_set(flights: DataFrame) -> DataFrame:
    """Return ``(route, carrier_code, routes)`` with one representative route per carrier set.

    Carrier sets are compared by a 128-bit checksum, so they never need to be collected.
    """
    endpoints = struct(
        least("origin", "destination").alias("one_end"),
        greatest("origin", "destination").alias("other_end"),
    )
    departures = departed(filter_valid_routes(non_empty(flights, "carrier_code")))
    route_carriers = checkpoint(
        departures.select(endpoints.alias("route"), "carrier_code").distinct()
    )
    checksum = array(*[bit_xor(xxhash64(lit(salt), "carrier_code")) for salt in (0, 1)])
    representative_routes = (
        route_carriers.groupBy("route")
        .agg(checksum.alias("line_up"))
        .groupBy("line_up")
        .agg(F.min("route").alias("route"), count("*").alias("routes"))
    )
    return checkpoint(
        route_carriers.join(representative_routes, "route").drop("line_up")
    )


def compute_network_overlap(flights: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of undirected route sets for carrier pairs sharing a route.

    The self-join pairs carriers once per distinct carrier set rather than once per route, and
    only generates pairs that appear in the result.
    """
    members = _group_routes_by_carrier_set(flights)
    network_sizes = members.groupBy("carrier_code").agg(
        F.sum("routes").alias("network")
    )
    members_with_size = join_lookup(members, network_sizes, ["carrier_code"])
    return (
        pairing_join(members_with_size, members_with_size, ["route"], by="carrier_code")
        .filter("a.carrier_code < b.carrier_code")
        .groupBy("a.carrier_code", "b.carrier_code", "a.network", "b.network")
        .agg(F.sum("a.routes"))
        .toDF("carrier_a", "carrier_b", "routes_a", "routes_b", "shared_routes")
        .withColumn(
            "overlap", expr("shared_routes / (routes_a + routes_b - shared_routes)")
        )
    )


def route_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each carrier's arrival delay with that of its competitors on the same route."""
    return compare_delay_to_competitors(read_table(spark, tables, "flights"))


def carrier_route_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure competition between carriers by the overlap of their route networks."""
    return compute_network_overlap(read_table(spark, tables, "flights"))
