"""Heavy-hitter routes by share of departures, without keeping a counter for every route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from skyledger.operators.filters import departed, is_one_of, filter_valid_routes
from skyledger.operators.ranking import count_by
from skyledger.sources.tables import read_table

ROUTE = ("origin", "destination")


def find_heavy_hitter_routes(
    flights: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find the directed routes with at least ``1 / inverse_support`` of all departures.

    The first pass keeps ``2 * inverse_support`` counters per task (Misra-Gries) and yields a
    superset of these routes. The second pass counts the candidates exactly and groups all other
    routes into one bucket, which removes false positives and gives the total.
    """
    legs = departed(filter_valid_routes(flights)).select(
        *ROUTE, xxhash64(*ROUTE).alias("route_hash")
    )
    candidates = legs.freqItems(
        ["route_hash"], support=1 / (2 * inverse_support)
    ).first()[0]

    counts = count_by(
        legs.withColumn("is_candidate", is_one_of("route_hash", candidates)),
        [expr(f"if(is_candidate, {name}, NULL) AS {name}") for name in ROUTE],
        "departures",
    )
    # An unpartitioned window is safe here: one row per candidate, plus one for all other routes.
    total = F.sum("departures").over(Window.partitionBy())
    return counts.withColumn("total_departures", total).filter(
        f"origin IS NOT NULL AND departures * {inverse_support} >= total_departures"
    )


def approx_busiest_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all departures, in bounded memory."""
    return find_heavy_hitter_routes(read_table(spark, tables, "flights"))
