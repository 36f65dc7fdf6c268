"""Airports ranked by weighted PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.operators.filters import departed, filter_valid_routes
from skyledger.operators.graphs import Graph, open_graph, own
from skyledger.operators.iteration import passes
from skyledger.operators.ranking import count_by
from skyledger.session import rebind_to_session
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint_and_measure

STEPS_PER_PASS = 8


def _build_route_edges(flights: DataFrame) -> DataFrame:
    """Build route edges weighted by departure count, plus a zero-weight self-loop per airport."""
    routes = count_by(
        departed(filter_valid_routes(flights)), ["origin", "destination"], "n"
    )
    with_self_loops = routes.selectExpr(
        "stack(3, origin, destination, n, origin, origin, 0L, destination, destination, 0L)"
        " AS (node, target, weight)"
    )
    return with_self_loops.distinct()


def _run_pagerank_iteration(
    graph: Graph, nodes: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Compute ``rank`` from the current estimate (``guess``), then apply momentum for the next."""
    updated_nodes = graph.gather(
        nodes,
        rank=f"1 + {damping}D * sum(guess * weight / greatest(departures, 1))",
        departures=own("departures"),
        last_guess=own("guess"),
        guess_before=own("last_guess"),
    )
    return updated_nodes.selectExpr(
        "*", f"rank + {momentum}D * (rank - guess_before) AS guess"
    )


def pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank and return ``(airport, departures, score)``.

    Scores sum to 1, and each is within ``tolerance`` of its converged value.

    The ranks solve ``rank = 1 + damping * inflow``. Normalizing them gives the PageRank, even with
    uniform teleportation from dangling nodes, so no step needs a global sum. If a step changes no
    rank by more than e, every rank is within a factor 1 +- e of its converged value, and
    normalization at most doubles that error.

    Most routes are bidirectional, and on such a graph momentum cuts the step count to a third.
    Momentum is disabled if a pass converges more slowly than is guaranteed without it.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    with open_graph(_build_route_edges(flights)) as graph:
        initial_rank = lit(1 / (1 - damping))
        nodes = (
            graph.edges.groupBy("node")
            .agg(F.sum("weight").alias("departures"))
            .withColumns({"guess": initial_rank, "last_guess": initial_rank})
        )
        previous_residual = math.inf
        for _ in passes("PageRank"):
            for _ in range(STEPS_PER_PASS):
                nodes = _run_pagerank_iteration(graph, nodes, damping, momentum)
            nodes, metrics = checkpoint_and_measure(
                nodes,
                total="coalesce(sum(rank), 1)",
                change="coalesce(sum(abs(rank - last_guess)), 0)",
                largest_change="coalesce(max(abs(rank - last_guess)), 0)",
            )
            if metrics["largest_change"] <= tolerance / (2 + tolerance):
                break
            if metrics["change"] > previous_residual * damping**STEPS_PER_PASS:
                momentum = 0.0
            previous_residual = metrics["change"]

    score = (col("rank") / metrics["total"]).alias("score")
    scores = nodes.select(col("node").alias("airport"), "departures", score)
    return rebind_to_session(scores, flights.sparkSession)


def airport_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank airports by their centrality in the flight network, beyond raw departure counts."""
    return pagerank(read_table(spark, tables, "flights"))
