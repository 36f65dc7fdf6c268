"""Group linked nodes into connected components, each identified by its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from skyledger.llm.balance import skew_join, find_skewed_keys
from skyledger.operators.components import connected_components

# Duplicates cluster around an original, so most components span only a few hops. Long chains need
# more iterations.
_STEPS_PER_ITERATION = 5


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the nodes in edges ``(a, b)``. Connected nodes share a label."""
    if edges.isEmpty():
        return edges.selectExpr("a AS node", "b AS label")
    return connected_components(edges, steps=_STEPS_PER_ITERATION)


def with_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's component ``label``. Isolated nodes are labelled with their own id."""
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``, ``component_id`` and ``component_size`` to ``(node, first_id, copies)``.

    Each node represents ``copies`` rows, whose smallest id is ``first_id``.
    """
    labelled = with_label(nodes, labels)
    components = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    return skew_join(
        labelled, components, ["label"], crowded=find_skewed_keys(labels, ["label"])
    )
