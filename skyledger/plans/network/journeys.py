"""Shortest paths and earliest arrivals from the hub, the airport with the most departures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from skyledger.functions.clocks import MINUTE
from skyledger.functions.timing import due_in, due_off
from skyledger.operators.filters import departed, filter_valid_routes
from skyledger.operators.graphs import Graph, open_graph
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.operators.paths import shortest_paths
from skyledger.session import rebind_to_session
from skyledger.sources.schemas import SCHEDULED_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint_and_measure


def _find_hub(graph: Graph) -> Column:
    """Return the airport with the most outbound ``flights``, or null if the graph is empty.

    Ties are broken by the smallest airport code.
    """
    totals = graph.edges.groupBy("node").agg(F.sum("flights").alias("flights"))
    busiest = totals.orderBy(desc("flights"), "node").first()
    return lit(busiest and busiest.node).cast("string")


def find_shortest_routes(flights: DataFrame) -> DataFrame:
    """Find the minimum ``legs`` and minimum ``miles`` to every airport reachable from the hub.

    A route's length is the minimum distance recorded for it.
    """
    routes = (
        departed(filter_valid_routes(flights))
        .filter("distance > 0")
        .groupBy("origin", "destination")
        .agg(F.min("distance").alias("length"), count("*").alias("flights"))
    )
    with_self_loops = routes.selectExpr("""stack(3,
            origin, destination, 1, length, flights,
            origin, origin, 0, 0, 0L,
            destination, destination, 0, 0, 0L
        ) AS (node, target, hop, length, flights)""")
    with open_graph(with_self_loops.distinct()) as graph:
        distances = shortest_paths(graph, _find_hub(graph))
    return rebind_to_session(
        distances.toDF("airport", "legs", "miles"), flights.sparkSession
    )


def find_earliest_arrivals(
    flights: DataFrame, min_layover_s: int = 45 * MINUTE
) -> DataFrame:
    """Find the earliest scheduled arrival from the hub at every reachable airport, per day.

    An itinerary may use any carriers and any number of that day's flights, with at least
    ``min_layover_s`` between them. Each iteration adds one leg for all days at once, and expands
    only the frontier: the airports whose arrival time has just improved.
    """
    timetable = (
        with_parseable_clocks(
            with_valid_day(filter_valid_routes(flights)), SCHEDULED_TIME_COLUMNS
        )
        .withColumnsRenamed({"origin": "node", "destination": "target"})
        .groupBy("flight_day", "node", "target", due_off().alias("due_off"))
        .agg(F.min(due_in()).alias("due_in"), count("*").alias("flights"))
    )
    with open_graph(timetable, ["flight_day"]) as graph:
        hub = _find_hub(graph)
        active_edges = graph.edges.filter(col("node") == hub)
        previous_best = None
        while True:
            candidates = active_edges.filter(col("target") != hub).selectExpr(
                "flight_day",
                "target AS node",
                "due_in AS arrival",
                "bigint(NULL) AS was",
            )
            best, metrics = checkpoint_and_measure(
                (
                    candidates
                    if previous_best is None
                    else candidates.union(previous_best)
                )
                .groupBy(*graph.keys)
                .agg(F.min("arrival").alias("arrival"), F.min("was").alias("was")),
                improved="count_if(arrival IS DISTINCT FROM was)",
            )
            if not metrics["improved"]:
                break
            previous_best = best.withColumn("was", col("arrival"))
            frontier = best.filter("arrival IS DISTINCT FROM was")
            active_edges = graph.follow(frontier).filter(
                f"due_off >= arrival + {min_layover_s}"
            )

    arrivals = best.selectExpr(
        "flight_day",
        "node AS airport",
        "timestamp_seconds(arrival) AS earliest_arrival",
    )
    return rebind_to_session(arrivals, flights.sparkSession)


def shortest_routes_from_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Find the fewest legs and miles from the busiest airport to every reachable airport."""
    return find_shortest_routes(read_table(spark, tables, "flights"))


def earliest_arrivals_from_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Find the earliest arrival per day at each airport reachable from the busiest airport."""
    return find_earliest_arrivals(read_table(spark, tables, "flights"))
