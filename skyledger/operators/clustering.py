"""Deterministic k-means, independent of row order and partitioning.

MLlib's k-means samples its initial centroids per partition and may leave a cluster empty. This
implementation initializes deterministically, reseeds empty clusters, and sums coordinates as
decimals because floating-point sums depend on the order of addition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from skyledger.operators.iteration import passes

Point = list[float]


def _distance(vector_col: str, centroid: Point) -> str:
    literal = f"array({', '.join(f'{value!r}D' for value in centroid)})"
    squared_diffs = f"zip_with(`{vector_col}`, {literal}, (a, b) -> (a - b) * (a - b))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _distances(vector_col: str, centroids: list[Point]) -> Column:
    return expr(
        f"array({', '.join(_distance(vector_col, centroid) for centroid in centroids)})"
    )


def _assign_clusters(
    points: DataFrame, vector_col: str, centroids: list[Point]
) -> DataFrame:
    """Add the nearest ``cluster`` (lowest index on ties) and its centroid distance as ``gap``."""
    return points.withColumn("gaps", _distances(vector_col, centroids)).selectExpr(
        "*",
        "array_min(gaps) AS gap",
        "int(array_position(gaps, array_min(gaps))) - 1 AS cluster",
    )


def k_means(
    points: DataFrame, vector_col: str, dimensions: int, k: int, tolerance: float
) -> tuple[DataFrame, list[Point]]:
    """Return the points with ``cluster`` and ``centre_distance`` columns, and the centroids.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer. Each centroid
    is the mean of its cluster, and no point is closer to another centroid than to its own by more
    than ``tolerance``. Starting from a single cluster, each new one is seeded with the point
    farthest from its centroid. Each iteration scans ``points`` and collects ``k`` rows to the
    driver, so checkpoint ``points`` first.
    """
    sums_sql = ", ".join(
        f"sum(cast(`{vector_col}`[{i}] AS DECIMAL(28, 15)))" for i in range(dimensions)
    )
    centroids = [[0.0] * dimensions]
    for _ in passes("k-means"):
        assigned = _assign_clusters(points, vector_col, centroids)
        cluster_stats = sorted(
            assigned.groupBy("cluster")
            .agg(
                count("*").alias("size"),
                expr(f"array({sums_sql}) AS total"),
                expr(f"max(struct(gap, `{vector_col}` AS point)) AS worst"),
                expr(f"min(`{vector_col}`) <> max(`{vector_col}`) AS divisible"),
            )
            .collect()
        )
        means = [
            [float(value / row.size) for value in row.total] for row in cluster_stats
        ]
        farthest_points = [row.worst for row in cluster_stats if row.divisible]
        if len(means) < k and farthest_points:
            centroids = [*means, max(farthest_points).point]
        elif means and (
            len(means) < len(centroids)
            or 2 * max(map(math.dist, means, centroids)) > tolerance
        ):
            centroids = means
        else:
            break
    distance = _distances(vector_col, means or centroids)[col("cluster")]
    return (
        assigned.select(*points.columns, "cluster", distance.alias("centre_distance")),
        means,
    )
