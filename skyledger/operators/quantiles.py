"""Exact quantiles computed from histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def with_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add one column per percentile with the group's value at rank ``ceil(percent * n / 100)``.

    ``histogram`` holds values and their frequencies, so the work per group is bounded by the
    number of distinct values (86,400 for seconds within a day), not by the row count. The
    group's ``n`` is added as ``total``.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(value_col)
    cumulative_df = histogram.withColumns(
        {
            "_up_to": F.sum(count_col).over(cumulative_window),
            "total": F.sum(count_col).over(group_window),
        }
    )
    percentile_cols = {
        name: expr(
            f"min(if(_up_to * 100 >= total * {percent}, `{value_col}`, NULL))"
        ).over(group_window)
        for name, percent in percentiles.items()
    }
    return cumulative_df.withColumns(percentile_cols).drop("_up_to")
