"""Window calculations over ordered groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from skyledger.operators.ranking import SLICE_COLUMN, range_partition


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], block: Column | None = None
) -> DataFrame:
    """Add ``previous``: the ``order_by`` columns of the key's preceding row, or null for its first.

    ``block`` splits a key's rows into blocks, such as days, and must be non-decreasing in the
    sort order. The lag is computed within each block; only the first and last row of a block
    enter the window over the entire key. This requires a second pass, so omit ``block`` if
    every key is known to fit in one task.
    """

    def lag_struct(window: WindowSpec) -> Column:
        # Lag each field separately: a struct would be shuffled and sorted with its source columns.
        fields = [lag(name).over(window).alias(name) for name in order_by]
        return when(lag(lit(True)).over(window), struct(*fields))

    key_window = Window.partitionBy(key).orderBy(*order_by)
    if block is None:
        return df.withColumn("previous", lag_struct(key_window))
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            "previous": lag_struct(block_window),
            "_has_next": lead(lit(True)).over(block_window),
        }
    )
    within_block_df = lagged_df.filter("previous IS NOT NULL")
    cross_block_df = (
        lagged_df.filter("previous IS NULL OR _has_next IS NULL")
        .withColumn("_earlier", lag_struct(key_window))
        .filter("previous IS NULL")
    )
    return within_block_df.select(*df.columns, "previous").union(
        cross_block_df.select(*df.columns, "_earlier")
    )


def with_running_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col`` in the given order, including the current row."""
    partitioned_df = range_partition(df, order_by)
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max_df = (
        partitioned_df.groupBy(SLICE_COLUMN)
        .agg(F.max(value_col).alias("greatest"))
        .select(
            SLICE_COLUMN, F.max("greatest").over(preceding_window).alias("_carried")
        )
    )
    local_running_max = F.max(value_col).over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    # Safe to broadcast: there is only one row per partition.
    joined_df = partitioned_df.join(broadcast(preceding_max_df), SLICE_COLUMN)
    return joined_df.select(
        *df.columns, greatest(local_running_max, "_carried").alias(output_col)
    )


def build_scd2_history(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a key's ``tracked_cols`` change.

    Returns ``(key, version, *tracked_cols, valid_from, valid_to)``; ``valid_to`` is null for the
    current version. Changes are detected per range partition. One summary row per key and
    partition then determines whether the partition starts with an actual change, how many
    versions precede it and when the next version starts.
    """
    order_by = [time_col, tiebreaker_col]
    partition_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)
    changes = (
        range_partition(
            events.select(key, *order_by, struct(*tracked_cols).alias("state")),
            [key, *order_by],
        )
        .withColumn("previous", lag("state").over(partition_window))
        .filter("state IS DISTINCT FROM previous")
        .withColumns(
            {
                "nth": row_number().over(partition_window),
                "until": lead(time_col).over(partition_window),
            }
        )
    )

    asc_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    desc_window = Window.partitionBy(key).orderBy(desc(SLICE_COLUMN))
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("first.state").eqNullSafe(lag("last_state").over(asc_window))
    summaries = (
        changes.groupBy(key, SLICE_COLUMN)
        .agg(
            count("*").alias("starts"),
            min_by(struct("state", col(time_col).alias("since"), "until"), "nth").alias(
                "first"
            ),
            max_by("state", "nth").alias("last_state"),
        )
        .withColumn("continues", is_continuation)
        .select(
            key,
            SLICE_COLUMN,
            "continues",
            (
                expr("sum(starts - int(continues))").over(asc_window) - col("starts")
            ).alias("shift"),
            expr("min(if(continues, first.until, first.since))")
            .over(following_window)
            .alias("next_start"),
        )
    )
    return (
        changes.join(summaries, [key, SLICE_COLUMN])
        .filter("nth > 1 OR NOT continues")
        .selectExpr(
            key,
            "int(nth + shift) AS version",
            "state.*",
            f"`{time_col}` AS valid_from",
            "coalesce(until, next_start) AS valid_to",
        )
    )
