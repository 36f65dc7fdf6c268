"""Decompose departure delay into carrier and origin airport effects.

Departure delay is modelled as the overall mean plus a carrier effect plus an airport effect,
fitted by least squares with a ridge penalty, which makes the solution unique and shrinks effects
estimated from few flights toward zero.

The normal equations are represented as a graph: a node per effect, a self-loop weighted by the
node's flight count plus the penalty, and an edge per carrier-airport pair weighted by its flight
count. They are solved by Jacobi-preconditioned conjugate gradients, one graph pass per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.functions.timing import departure_delay
from skyledger.operators.filters import non_empty
from skyledger.operators.graphs import Graph, open_graph, own
from skyledger.operators.iteration import passes
from skyledger.operators.parsing import with_parseable_clocks
from skyledger.session import rebind_to_session
from skyledger.sources.schemas import DEPARTURE_TIME_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import checkpoint_and_measure


def _build_carrier_airport_graph(flights: DataFrame) -> DataFrame:
    """Build edges and self-loops on ``factor:code`` nodes, with count ``n`` and total ``delay``."""
    pair_totals = (
        with_parseable_clocks(
            non_empty(flights, "carrier_code", "origin"), DEPARTURE_TIME_COLUMNS
        )
        .groupBy("carrier_code", "origin")
        .agg(count("*").alias("n"), F.sum(departure_delay()).alias("delay"))
        .selectExpr(
            "'carrier:' || carrier_code AS c", "'airport:' || origin AS a", "n", "delay"
        )
    )
    return (
        pair_totals.selectExpr(
            "stack(4, c, a, a, c, c, c, a, a) AS (node, target)", "n", "delay"
        )
        .groupBy("node", "target")
        .agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
    )


def _solve_effects(
    graph: Graph, nodes: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Iterate until every node's ``effect`` is within ``tolerance`` of the exact solution.

    The system is diagonally dominant by a margin of ``penalty``, so this is guaranteed once no
    absolute ``residual`` exceeds ``penalty * tolerance``.
    """
    diagonal = f"(flights + {penalty}D)"
    passthrough_columns = {
        name: own(name) for name in ("flights", "effect", "residual", "direction")
    }
    nodes = nodes.selectExpr("*", f"residual / {diagonal} AS direction")
    for _ in passes("delay effects"):
        matvec_sql = f"sum(n * direction) + {penalty}D * {own('direction')}"
        nodes, metrics = checkpoint_and_measure(
            graph.gather(nodes, response=matvec_sql, **passthrough_columns),
            worst="coalesce(max(abs(residual)), 0)",
            error=f"sum(residual * residual / {diagonal})",
            curvature="sum(direction * response)",
            cross=f"sum(residual * response / {diagonal})",
            square=f"sum(response * response / {diagonal})",
        )
        if metrics["worst"] <= penalty * tolerance:
            break
        # Derive the next error by expanding the squared residual, avoiding a second aggregation.
        error = metrics["error"]
        step_size = error / metrics["curvature"]
        next_error = (
            error - 2 * step_size * metrics["cross"] + step_size**2 * metrics["square"]
        )
        next_residual = f"(residual - {step_size}D * response)"
        nodes = nodes.selectExpr(
            "node",
            "flights",
            f"effect + {step_size}D * direction AS effect",
            f"{next_residual} AS residual",
            f"{next_residual} / {diagonal} + {max(next_error, 0) / error}D * direction AS direction",
        )
    return nodes


def fit_delay_effects(
    flights: DataFrame, penalty: float = 100.0, tolerance_s: float = 0.5
) -> DataFrame:
    """Fit the model and return ``(factor, code, flights, effect_s)`` for each carrier and airport."""
    if penalty <= 0 or tolerance_s <= 0:
        raise ValueError("penalty and tolerance must be positive")
    with open_graph(_build_carrier_airport_graph(flights)) as graph:
        self_loops = graph.edges.filter("node = target")
        mean_delay = self_loops.selectExpr("coalesce(sum(delay) / sum(n), 0)").first()[
            0
        ]
        initial_nodes = self_loops.selectExpr(
            "node",
            "n AS flights",
            "0D AS effect",
            f"delay - n * {mean_delay}D AS residual",
        )
        solution = _solve_effects(graph, initial_nodes, penalty, tolerance_s)
    effects = solution.selectExpr(
        "split(node, ':', 2)[0] AS factor",
        "split(node, ':', 2)[1] AS code",
        "flights",
        "effect AS effect_s",
    )
    return rebind_to_session(effects, flights.sparkSession)


def carrier_airport_delay_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the separate effects of carrier and origin airport on departure delay."""
    return fit_delay_effects(read_table(spark, tables, "flights"))
