"""Time range joins and aggregations that avoid a full self-join per key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from skyledger.functions.clocks import DAY, HOUR, period_index
from skyledger.operators.joins import HotKeys, pairing_join, rows_per_task
from skyledger.sizing import DEFAULT_ROWS_IN_MEMORY, ROWS_IN_MEMORY_SETTING
from skyledger.workspace import checkpoint, checkpoint_and_measure

# Days that exceed this fraction of the per-task row limit are pre-aggregated before the shuffle.
# The fraction is small because each row is later replicated across a dozen or more cell levels.
_HOT_DAY_FRACTION = 0.005


def _explode_day_blocks(time_col: str, range_seconds: int) -> Column:
    """Explode to the timestamp's day and each earlier day that ends within ``range_seconds``."""
    ts = col(time_col)
    return explode(
        sequence(period_index(ts - range_seconds, DAY), period_index(ts, DAY))
    )


def _cumulative_sum(value_col: str, window: WindowSpec, offset: int) -> Column:
    """Return the cumulative sum of ``value_col`` up to ``offset`` seconds from the current row.

    Spark evaluates an expanding frame incrementally but recomputes a sliding frame for every
    row, so sliding sums are computed as the difference of two cumulative sums.
    """
    frame = window.rangeBetween(Window.unboundedPreceding, offset)
    return coalesce(F.sum(value_col).over(frame), lit(0))


def with_forward_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    range_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of ``value_col`` from ``time_col`` to ``range_seconds`` later.

    Both bounds are inclusive. Each window partition holds one day of a key, plus the start of
    the next day.
    """
    window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    return (
        df.withColumn("_day", _explode_day_blocks(time_col, range_seconds))
        .withColumn(
            output_col,
            _cumulative_sum(value_col, window, range_seconds)
            - _cumulative_sum(value_col, window, -1),
        )
        .filter(col("_day") == period_index(col(time_col), DAY))
        .drop("_day")
    )


def _filter_overlapping(periods: DataFrame, key: str) -> DataFrame:
    """Keep periods that overlap at least one other, using a sweep line per key and day."""
    days = sequence(period_index(col("start"), DAY), period_index(col("end") - 1, DAY))
    window = Window.partitionBy(key, "_day").orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_previous_end > col("start")) | (
        lead("start").over(window) < col("end")
    )
    return (
        periods.filter("end > start")
        .withColumn("_day", explode(days))
        .withColumn("_touching", has_overlap)
        .filter("_touching")
        .select(*periods.columns)
        .distinct()
    )


def overlapping_periods(
    periods: DataFrame, key: str, bucket_seconds: int = HOUR
) -> DataFrame:
    """Find overlapping periods ``(key, id, start, end)`` with the same key and different ids.

    Returns ``(key, id_a, id_b, overlap)`` with ``id_a < id_b``. Periods with no overlap, usually
    the vast majority, are filtered out first. Two periods overlap if one starts during the
    other, so each remaining period is joined only to those starting in the buckets it covers.
    The cost scales with the number of overlaps instead of quadratically with the rows per key.
    """
    candidates = checkpoint(_filter_overlapping(periods, key))
    first_bucket = period_index(col("start"), bucket_seconds)
    last_bucket = period_index(col("end") - 1, bucket_seconds)
    active_periods = candidates.withColumn(
        "bucket", explode(sequence(first_bucket, last_bucket))
    )
    period_starts = candidates.withColumn("bucket", first_bucket)
    return (
        pairing_join(active_periods, period_starts, [key, "bucket"], by="id")
        .filter(
            "a.id <> b.id AND (a.start, a.id) < (b.start, b.id) AND b.start < a.end"
        )
        .selectExpr(
            key,
            "least(a.id, b.id) AS id_a",
            "greatest(a.id, b.id) AS id_b",
            "least(a.end, b.end) - b.start AS overlap",
        )
    )


def _bucket_by_day(events: DataFrame, range_seconds: int) -> DataFrame:
    """Bucket events by day, replicating points (but not probes) to earlier days within range.

    Positions become offsets from the bucket's midnight, as small values compress better in a
    shuffle.
    """
    is_event_day = col("_day") == period_index(col("x"), DAY)
    return (
        events.withColumn("_day", _explode_day_blocks("x", range_seconds))
        .withColumn("probes", when(is_event_day, col("probes")))
        .withColumns({axis: col(axis) - col("_day") * DAY for axis in ("x", "y")})
    )


def _aggregate_by_position(df: DataFrame, *position_cols: str) -> DataFrame:
    """Sum the probes and points at each position."""
    return df.groupBy(*position_cols).agg(
        *[F.sum(name).alias(name) for name in ("probes", "points")]
    )


def _repartition_for_size(
    df: DataFrame, day_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition if ``row_count`` needs more shuffle partitions than the session provides."""
    conf = df.sparkSession.conf
    num_partitions = math.ceil(
        row_count / int(conf.get(ROWS_IN_MEMORY_SETTING, str(DEFAULT_ROWS_IN_MEMORY)))
    )
    if num_partitions <= int(conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(num_partitions, *day_keys)


def _index_by_rank(
    df: DataFrame, day_keys: Sequence[str], range_seconds: int
) -> DataFrame:
    """Index each day's points by zero-based rank, so that sparse days need few cell levels."""
    window = Window.partitionBy(*day_keys).orderBy("x")
    # Any probe whose range covers a point lies within that point's [lowest, high), which bounds
    # the cell levels that the point must be replicated to.
    index_cols = {
        "number": F.sum("is_point").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - 1,
        "lowest": _cumulative_sum("is_point", window, -range_seconds - 1),
        "low": _cumulative_sum("is_point", window, -1),
        "high": _cumulative_sum("is_point", window, range_seconds),
        "last_probe": expr("max(if(probes > 0, x, NULL))").over(window),
    }
    return (
        df.withColumn("is_point", expr("int(points > 0)"))
        .withColumns(index_cols)
        .filter(
            f"(probes > 0 AND high > low) OR (points > 0 AND x - last_probe <= {range_seconds})"
        )
        .withColumn("widest", expr("high - if(points > 0, lowest, low)"))
    )


def _index_by_second(df: DataFrame, range_seconds: int) -> DataFrame:
    """Index points by second of the day, which requires no window over other rows."""
    second = col("x")
    return df.withColumns(
        {
            "number": second,
            "low": second,
            "high": second + range_seconds + 1,
            "widest": lit(range_seconds + 1),
        }
    )


def _assign_range_cells(indexed_df: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Assign probes to the cells covering [low, high), and points to those containing their index."""
    return (
        indexed_df.withColumn(
            "level", expr("explode(sequence(0, length(bin(widest)) - 1))")
        )
        .selectExpr(
            "*", "-shiftright(-low, level) AS head", "shiftright(high, level) AS tail"
        )
        .selectExpr(
            *day_keys,
            "level",
            "y",
            """stack(3,
                head, if(head < tail AND head % 2 = 1, probes, 0L), 0L,
                tail - 1, if(head < tail AND tail % 2 = 1, probes, 0L), 0L,
                shiftright(number, level), 0L, bigint(points)
            ) AS (cell, probes, points)""",
        )
        .filter("probes > 0 OR points > 0")
    )


def _with_points_in_cell(cells: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Add the cell's point count as ``in_cell``, and the count with a smaller y as ``below``."""
    window = Window.partitionBy(*day_keys, "level", "cell").orderBy("y")
    cell_total = _cumulative_sum("points", window, Window.unboundedFollowing)
    return cells.withColumns(
        {"in_cell": cell_total, "below": _cumulative_sum("points", window, -1)}
    )


def count_pairs_in_range(
    events: DataFrame, keys: Sequence[str], range_seconds: int
) -> DataFrame:
    """Count probe-point pairs per key without materializing them.

    Each row of ``events`` has a key, a position ``(x, y)`` and the counts of ``probes`` and
    ``points`` at that position. Rows with the same position are summed. For each key with at
    least one pair, the result contains:

    * ``pairs``: the number of pairs with ``probe.x <= point.x <= probe.x + range_seconds``.
    * ``pairs_below``: the number of those pairs with ``point.y < probe.y``.

    Each day's points are indexed along x, which turns a probe into an index range. As in a
    segment tree, the range decomposes into aligned cells of size 1, 2, 4, ..., at most two per
    level. Probes are assigned to those cells, and points to the one cell per level that contains
    them. Within a cell every point is in range of every probe, so a cumulative sum along y gives
    the counts. This produces O(n log n) rows regardless of key density.

    A normal day is shuffled once. A hot day is first aggregated by position. If it is still too
    large for one task, it stays distributed and its cells are aggregated to one row per y.
    """
    day_keys = [*keys, "_day"]
    bucketed_df, metrics = checkpoint_and_measure(
        _bucket_by_day(events, range_seconds), count="count(*)"
    )
    limit = math.ceil(rows_per_task(events.sparkSession) * _HOT_DAY_FRACTION)
    cell_dfs = []
    if (
        metrics["count"] > limit
        and (hot := HotKeys.of(bucketed_df, day_keys, limit=limit)).total_lanes
    ):
        hot_df, normal_df = hot.split(bucketed_df)
        hot_df = checkpoint(_aggregate_by_position(hot_df, *day_keys, "x", "y"))
        oversized_df, within_limit_df = HotKeys.of(hot_df, day_keys).split(hot_df)
        oversized_cells = _assign_range_cells(
            _index_by_second(oversized_df, range_seconds), day_keys
        )
        cell_dfs.append(
            _aggregate_by_position(oversized_cells, *day_keys, "level", "cell", "y")
        )
        bucketed_df = normal_df.unionByName(within_limit_df)
    bucketed_df = _repartition_for_size(bucketed_df, day_keys, metrics["count"])
    cell_dfs.append(
        _assign_range_cells(
            _index_by_rank(bucketed_df, day_keys, range_seconds), day_keys
        )
    )

    # Apply the window before the union to avoid shuffling the cells of normal days as well.
    return (
        reduce(
            DataFrame.unionByName,
            [_with_points_in_cell(cells, day_keys) for cells in cell_dfs],
        )
        .groupBy(*keys)
        .agg(
            expr("sum(probes * in_cell) AS pairs"),
            expr("sum(probes * below) AS pairs_below"),
        )
        .filter("pairs > 0")
    )
