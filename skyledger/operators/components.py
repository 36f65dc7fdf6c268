"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skyledger.operators.graphs import open_graph
from skyledger.operators.joins import join_lookup
from skyledger.session import rebind_to_session
from skyledger.workspace import checkpoint_and_measure

STEPS_PER_ITERATION = 8


def _contract(
    edges: DataFrame, scope: Sequence[str], steps: int, seed: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run label propagation and return the labels and contracted edges (``None`` if converged)."""
    spark = edges.sparkSession
    directed_edges = edges.selectExpr(
        *scope, "stack(4, a, b, b, a, a, a, b, b) AS (node, target)"
    ).distinct()
    with open_graph(directed_edges, scope) as graph:
        nodes = graph.edges.filter("node = target").selectExpr(
            *graph.keys, f"struct(xxhash64(node, {seed}) AS lot, node AS label) AS best"
        )
        for _ in range(steps):
            nodes = graph.gather(nodes, best="min(best)", worst="max(best)")
        nodes, metrics = checkpoint_and_measure(
            nodes, disputed="count_if(best <> worst)"
        )
        labels = nodes.select(*graph.keys, "best.label")
        if not metrics["disputed"]:
            return rebind_to_session(labels, spark), None

        # Labels have mostly converged, so even high-degree nodes see few distinct neighbour labels.
        neighbour_labels = graph.follow(labels).selectExpr(
            *scope, "target AS node", "label AS other"
        )
        cross_edges = (
            neighbour_labels.distinct().join(labels, graph.keys).filter("label < other")
        )
        edges, metrics = checkpoint_and_measure(
            cross_edges.selectExpr(*scope, "label AS a", "other AS b"), count="count(*)"
        )
    return rebind_to_session(labels, spark), (
        rebind_to_session(edges, spark) if metrics["count"] else None
    )


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), steps: int = STEPS_PER_ITERATION
) -> DataFrame:
    """Return component labels ``(*scope, node, label)`` for undirected edges ``(*scope, a, b)``.

    Each node is labelled with the node that has the lowest seeded hash within ``steps`` hops.
    Nodes with the same label are then merged, and the process repeats on the contracted graph.
    Each iteration shrinks the graph severalfold, so the number of iterations is logarithmic
    rather than linear in the length of the longest path.
    """
    levels = []
    while edges is not None:
        labels, edges = _contract(edges, scope, steps, seed=len(levels))
        levels.append(labels)

    components = levels.pop()
    for labels in reversed(levels):
        label_mapping = components.selectExpr(
            *scope, "node AS label", "label AS merged"
        )
        components = join_lookup(
            labels, label_mapping, [*scope, "label"], "left"
        ).select(*scope, "node", coalesce("merged", "label").alias("label"))
    return components
