"""Aggregate expressions that support partial aggregation before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from skyledger.functions.clocks import MILLIS_PER_SECOND

_LOW_BITS = 22


def exact_sum(seconds: Column) -> Column:
    """Sum into a wide decimal, since times with nine-digit hours can overflow a 64-bit sum.

    The high and low bits are summed separately as integers. This is much faster than summing
    decimals and handles two trillion maximum-size delays without overflow.
    """
    high_sum = F.sum(shiftright(seconds, _LOW_BITS))
    low_sum = F.sum(seconds.bitwiseAND(2**_LOW_BITS - 1))
    return high_sum.cast("decimal(19, 0)") * 2**_LOW_BITS + low_sum


def truncated_mean_millis(total_seconds_col: str, count_col: str) -> Column:
    """Return the mean in milliseconds, truncated toward zero, or null if the count is 0."""
    return expr(
        f"`{total_seconds_col}` * {MILLIS_PER_SECOND} div nullif(`{count_col}`, 0)"
    )


def most_frequent(
    value_col: str, count_col: str, over: WindowSpec | None = None
) -> Column:
    """Return the non-null value with the highest count per group or window (smallest on ties)."""
    top = expr(
        f"min(if(`{value_col}` IS NULL, NULL, struct(-`{count_col}`, `{value_col}` AS value)))"
    )
    return (top if over is None else top.over(over))["value"]
