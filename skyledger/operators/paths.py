"""Single-source shortest paths by hop count and by distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.operators.graphs import Graph, open_graph, own
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import count_by
from skyledger.workspace import checkpoint_and_measure

STEPS_PER_ITERATION = 6
# Shortcut edges are built only if the search has not converged after this many iterations.
ITERATIONS_WITHOUT_SHORTCUTS = 4


def _relax(graph: Graph, reached: DataFrame) -> tuple[DataFrame, bool]:
    """Run several relaxation steps; return the result and whether the last one changed nothing."""
    for _ in range(STEPS_PER_ITERATION):
        reached = graph.gather(
            reached,
            hops="min(hops + hop)",
            distance="min(distance + length)",
            hops_before=own("hops"),
            distance_before=own("distance"),
        )
    is_unchanged = "hops <=> hops_before AND distance <=> distance_before"
    reached, metrics = checkpoint_and_measure(
        reached, improved=f"count_if(NOT ({is_unchanged}))"
    )
    return reached, not metrics["improved"]


def _with_shortcuts(edges: DataFrame) -> DataFrame:
    """Add shortcut edges spanning 2, 4, 8, ... edges along the graph's chains (path doubling).

    Edges are joined only at nodes with an out-degree of at most two on the current level, so hubs
    cause no fan-out. Every shortcut represents a real path, so results are unaffected.
    """
    levels = [edges]
    level_edges = edges.filter("node <> target")
    for _ in range(level_edges.count().bit_length() - 1):
        low_degree_nodes = (
            count_by(level_edges, ["node"], "ways").filter("ways <= 2").select("node")
        )
        next_edges = join_lookup(
            level_edges, low_degree_nodes, ["node"], "left_semi"
        ).selectExpr(
            "node AS target",
            "target AS beyond",
            "hop AS next_hop",
            "length AS next_length",
        )
        shortcuts = (
            join_lookup(level_edges, next_edges, ["target"])
            .filter("node <> beyond")
            .groupBy("node", col("beyond").alias("target"))
            .agg(expr("min(hop + next_hop)"), expr("min(length + next_length)"))
        )
        level_edges, metrics = checkpoint_and_measure(
            shortcuts.toDF(*edges.columns), count="count(*)"
        )
        if not metrics["count"]:
            break
        levels.append(level_edges)
    return reduce(DataFrame.union, levels)


def shortest_paths(graph: Graph, source: Column) -> DataFrame:
    """Return ``(node, hops, distance)`` for every node reachable from ``source``.

    Edges have a ``hop`` of 1 and a ``length``, and every node has a self-loop with 0 for both.
    The two minima may come from different paths. They are relaxed together (Bellman-Ford), which
    takes one step per edge of the longest path, or a few steps per chain with shortcut edges.
    """
    reached = graph.edges.filter(
        (col("node") == source) & (col("target") == source)
    ).selectExpr("node", "0 AS hops", "0L AS distance")
    for _ in range(ITERATIONS_WITHOUT_SHORTCUTS):
        reached, converged = _relax(graph, reached)
        if converged:
            break
    else:
        edges = graph.edges.selectExpr(
            "node", "target", "hop", "bigint(length) AS length"
        )
        with open_graph(_with_shortcuts(edges)) as shortcut_graph:
            while not converged:
                reached, converged = _relax(shortcut_graph, reached)
    return reached.select("node", "hops", "distance")
