"""Connected components of each carrier's route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.operators.components import connected_components
from skyledger.operators.filters import departed, non_empty, filter_valid_routes
from skyledger.operators.joins import join_lookup
from skyledger.sources.tables import read_table


def find_network_components(flights: DataFrame) -> DataFrame:
    """Label each carrier's airports with their component's smallest airport code and size."""
    edges = departed(
        filter_valid_routes(non_empty(flights, "carrier_code"))
    ).selectExpr(
        "carrier_code",
        "least(origin, destination) AS a",
        "greatest(origin, destination) AS b",
    )
    airports = connected_components(edges.distinct(), ["carrier_code"])
    components = airports.groupBy("carrier_code", "label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(airports, components, ["carrier_code", "label"]).selectExpr(
        "carrier_code", "node AS airport", "component", "component_size"
    )


def carrier_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    return find_network_components(read_table(spark, tables, "flights"))
