"""Counting, ranking and row numbering without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from skyledger.workspace import checkpoint_and_measure

Order = Sequence[Column | str]
SLICE_COLUMN = "_slice"


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Return the row count for each key as ``output_col``."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, sorted and ranked in ``place``. Each task emits at most ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Ties do not add extra rows.

    Spark limits each group to ``n`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def collect_ranked_list(
    ranked_df: DataFrame, group_cols: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    """Collect items from :func:`top_n_per_group` into one array per group, ordered by rank."""
    entries = collect_list(struct("place", item.alias("item")))
    return ranked_df.groupBy(*group_cols).agg(
        sort_array(entries)["item"].alias(output_col)
    )


def _range_partition_with_last_id(
    df: DataFrame, order_by: Order
) -> tuple[DataFrame, int]:
    """Return the :func:`range_partition` result and the ID of the last non-empty partition."""
    sorted_df = df.orderBy(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    partitioned_df, metrics = checkpoint_and_measure(
        sorted_df, last=f"coalesce(max({SLICE_COLUMN}), 0)"
    )
    return partitioned_df, metrics["last"]


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows into range partitions of similar size, with the ordered partition ID in ``_slice``.

    A cumulative calculation over a group of any size can then run per partition, carrying over
    one summary row from each. Range boundaries come from a sample, so the result is checkpointed
    to keep them consistent for every consumer.
    """
    return _range_partition_with_last_id(df, order_by)[0]


def number_rows(
    df: DataFrame,
    order_by: Order,
    output_col: str = "place",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers in the given order, restarting for each ``within`` group.

    Unlike ``row_number``, this distributes a large group across many tasks. Without ``within``
    the result is also sorted.
    """
    partitioned_df, last_partition_id = _range_partition_with_last_id(
        df, [*within, *order_by]
    )
    partitioned_df = partitioned_df.withColumns(
        {
            "_row_id": monotonically_increasing_id(),
            "_run": struct(SLICE_COLUMN, *within),
        }
    )
    if last_partition_id == 0:
        group_row_number = F.row_number().over(
            Window.partitionBy(*within).orderBy("_row_id")
        )
        row_number = group_row_number if within else expr("int(_row_id + 1)")
        return partitioned_df.select(*df.columns, row_number.alias(output_col))

    cumulative_window = Window.partitionBy(*[f"_run.{key}" for key in within]).orderBy(
        f"_run.{SLICE_COLUMN}"
    )
    offsets = (
        partitioned_df.groupBy("_run")
        .agg(count("*").alias("rows"), F.max("_row_id").alias("last_id"))
        .select(
            "_run",
            (F.sum("rows").over(cumulative_window) - col("last_id")).alias("_shift"),
        )
    )
    # Without groups there is one offset per partition, and a broadcast join preserves the order.
    joined_df = partitioned_df.join(offsets if within else broadcast(offsets), "_run")
    return joined_df.select(
        *df.columns, expr("int(_row_id + _shift)").alias(output_col)
    )
