"""2D range counting over squares, with work linear in the number of points and squares.

The plane is partitioned along x into strips one square wide. Strips with few squares use a
brute-force join of points to squares. In dense strips, each square's x range is decomposed into
dyadic intervals: aligned cells of 1, 2, 4, ... units, at most two per size. A point falls in one
cell per size, and a cumulative sum along y within each cell gives the counts for all its squares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from skyledger.functions.clocks import period_index
from skyledger.operators.joins import join_lookup
from skyledger.workspace import checkpoint, checkpoint_and_measure

MAX_BRUTE_FORCE_SQUARES = 32


def _count_by_join(
    squares: DataFrame, points: DataFrame, strip_keys: Sequence[str], side: int
) -> DataFrame:
    return (
        join_lookup(
            points.withColumnsRenamed({"x": "_x", "y": "_y"}), squares, strip_keys
        )
        .filter(expr("_x - x").between(0, side))
        .filter(expr("_y - y").between(0, side))
    )


def _count_by_sweep(
    squares: DataFrame, points: DataFrame, strip_keys: Sequence[str], side: int
) -> DataFrame:
    level = explode(lit(list(range((side + 1).bit_length()))))
    start = expr("-shiftright(-x, level)")
    stop = expr(f"shiftright(x + {side + 1}, level)")
    boundary_cells = array(when(start % 2 != 0, start), when(stop % 2 != 0, stop - 1))
    queries = squares.withColumn("level", level).filter(start < stop)
    queries = queries.withColumn("cell", explode(boundary_cells)).filter(
        "cell IS NOT NULL"
    )
    binned = points.withColumn("level", level).withColumn(
        "cell", expr("shiftright(x, level)")
    )

    cell_keys = [*strip_keys, "level", "cell"]
    y_window = Window.partitionBy(cell_keys).orderBy("y")
    upper, lower = (
        y_window.rangeBetween(Window.unboundedPreceding, end) for end in (side, -1)
    )
    range_count = F.sum("points").over(upper) - coalesce(
        F.sum("points").over(lower), lit(0)
    )
    last_example = F.last("example", ignorenulls=True).over(upper)
    cell_counts = (
        binned.unionByName(queries, allowMissingColumns=True)
        .groupBy(*cell_keys, "y")
        .agg(F.sum("points").alias("points"), F.min("example").alias("example"))
        .select(
            *cell_keys, "y", range_count.alias("points"), last_example.alias("example")
        )
    )
    return queries.join(cell_counts.filter("points > 0"), [*cell_keys, "y"])


def count_in_squares(
    corners: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    side: int,
    max_brute_force: int = MAX_BRUTE_FORCE_SQUARES,
) -> DataFrame:
    """Return ``(*keys, x, y, points, example)`` for each distinct corner with a non-empty square.

    A square extends from its corner ``(*keys, x, y)`` by ``side`` in positive x and y, bounds
    inclusive. It counts the ``points`` rows ``(*keys, x, y, name)`` with matching keys, including
    duplicates, and ``example`` is the name of one of them. Coordinates must be integers, and
    nulls are not allowed. Strips with at most ``max_brute_force`` squares use the brute-force
    join; this threshold does not affect the counts.
    """
    strip_keys = [*keys, "_strip"]
    first, last = (period_index(col("x") + offset, side + 1) for offset in (0, side))
    squares = corners.select(*keys, "x", "y").distinct()
    squares = checkpoint(squares.withColumn("_strip", explode(sequence(first, last))))
    strips, metrics = checkpoint_and_measure(
        squares.groupBy(strip_keys).agg(
            (count("*") > max_brute_force).alias("_is_crowded")
        ),
        crowded="count_if(_is_crowded)",
    )
    point_counts = checkpoint(
        join_lookup(points.withColumn("_strip", first), strips, strip_keys, sparse=True)
        .groupBy(*strip_keys, "_is_crowded", "x", "y")
        .agg(count("*").alias("points"), F.min("name").alias("example"))
    )
    if metrics["crowded"]:
        inputs = (join_lookup(squares, strips, strip_keys), point_counts)
        sparse_inputs = [
            df.filter("NOT _is_crowded").drop("_is_crowded") for df in inputs
        ]
        dense_inputs = [df.filter("_is_crowded").drop("_is_crowded") for df in inputs]
        partial_counts = _count_by_join(*sparse_inputs, strip_keys, side).unionByName(
            _count_by_sweep(*dense_inputs, strip_keys, side), allowMissingColumns=True
        )
    else:
        partial_counts = _count_by_join(squares, point_counts, strip_keys, side)
    return partial_counts.groupBy(*keys, "x", "y").agg(
        F.sum("points").alias("points"), F.min("example").alias("example")
    )
