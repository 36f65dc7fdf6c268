"""Iterative message passing over the edges of a graph.

Edges and node values both stay distributed. Only convergence metrics reach the driver, and they
are computed while an iteration is checkpointed, at no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.joins import SALT_COLUMN, HotKeys, rows_per_task
from skyledger.session import rebind_to_session, clone_session
from skyledger.workspace import checkpoint_and_measure

# Below this size, the overhead of scheduling a partition at every step exceeds its processing time.
MIN_EDGES_PER_PARTITION = 50_000


def own(column: str) -> str:
    """Build a :meth:`Graph.gather` aggregate that reads a node's own value from its self-loop."""
    return f"max(if(node = target, {column}, NULL))"


@dataclass(frozen=True)
class Graph:
    """Directed edges from ``node`` to ``target``, pre-partitioned by source node."""

    edges: DataFrame
    keys: list[str]
    hubs: HotKeys | None

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each row of ``nodes`` to its outgoing edges without reshuffling the edges."""
        if self.hubs is None:
            return self.edges.join(nodes.hint("shuffle_hash"), self.keys)
        replicated_nodes = self.hubs.replicate(nodes).hint("shuffle_hash")
        return self.edges.join(replicated_nodes, [*self.keys, SALT_COLUMN]).drop(
            SALT_COLUMN
        )

    def gather(self, nodes: DataFrame, **aggregates: str) -> DataFrame:
        """Send each node's row along its outgoing edges and aggregate the messages per target.

        With a self-loop on every node, this is one complete superstep. It needs a single shuffle
        and reads ``nodes`` once, so steps can be chained into one query plan.
        """
        scope = self.keys[:-1]
        agg_exprs = [
            expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        return (
            self.follow(nodes).groupBy(*scope, expr("target AS node")).agg(*agg_exprs)
        )


@contextmanager
def open_graph(edges: DataFrame, scope: Sequence[str] = ()) -> Iterator[Graph]:
    """Partition and cache ``(node, target)`` edges for repeated joins, and unpersist them on exit.

    ``scope`` lists columns that identify independent graphs, such as one per carrier. Nodes with
    too many edges for one task are salted across several. DataFrames derived from the graph run
    in a cloned session, with shuffle partitions sized to the edge count and adaptive query
    execution disabled, since it would replan a long chain of steps after each one.
    Move results back to the original session with :func:`skyledger.session.rebind_to_session`.
    """
    spark = edges.sparkSession
    edges, metrics = checkpoint_and_measure(edges, count="count(*)")
    num_edges = metrics["count"]
    parallelism = min(
        num_edges // MIN_EDGES_PER_PARTITION + 1, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(parallelism, math.ceil(num_edges / rows_per_task(spark)))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.constraintPropagation.enabled": False,
        # Lets all steps reuse one compiled codegen class.
        "spark.sql.codegen.useIdInClassName": False,
    }
    keys = [*scope, "node"]
    hot_keys = HotKeys.of(edges, keys) if num_edges > rows_per_task(spark) else None
    partitioned_edges = rebind_to_session(edges, clone_session(spark, settings))
    if hot_keys is None:
        partitioned_edges = partitioned_edges.repartition(*keys)
    else:
        partitioned_edges = hot_keys.scatter(partitioned_edges).repartition(
            *keys, SALT_COLUMN
        )
    partitioned_edges.persist()
    try:
        yield Graph(partitioned_edges, keys, hot_keys)
    finally:
        partitioned_edges.unpersist()
