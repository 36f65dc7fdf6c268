"""Matching of each request to its best subsequent offer without a many-to-many join.

A scan in reverse time order only needs to track the best offer and the best one with a different
id: at least one of the two does not belong to the requester.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    expr,
    lead,
    least,
    lit,
    spark_partition_id,
)

from skyledger.operators.ranking import SLICE_COLUMN, range_partition
from skyledger.workspace import checkpoint


def _with_top_two_offers(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``leaders``: the running minimum ``offer`` and the minimum with a different ``id``.

    The runner-up is the smallest offer that was either beaten by the running minimum or replaced
    as the running minimum, in both cases by an offer with a different id.
    """
    previous_best = F.min("offer").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runner_up_candidate = expr(
        "if(_ahead.id <> offer.id, greatest(_ahead, offer), NULL)"
    )
    runner_up = F.min(runner_up_candidate).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    top_two = array(least("_ahead", "offer"), runner_up)
    return (
        df.withColumn("_ahead", previous_best)
        .withColumn("leaders", top_two)
        .drop("_ahead")
    )


def find_best_later_offers(
    events: DataFrame, keys: Sequence[str], time_col: str, requester_id_col: str
) -> DataFrame:
    """Return the requests in ``events``, each with its best eligible ``offer`` or null.

    ``offer`` is a struct with an ``id`` field, and the smallest value is best. Rows with a null
    offer are requests. An offer is eligible if it has the same keys, occurs at or after the
    request's ``time_col``, and has an id other than the request's ``requester_id_col``. Keys,
    times and ids must not be null. Keys of any size are processed by range partition, and only
    two offers per partition reach the window over the entire key.
    """
    reverse_order = [desc(time_col), asc_nulls_last("offer")]
    # The input partition ID is a tie-breaker that lets duplicates span range partitions.
    tagged_events = events.withColumn("_input", spark_partition_id())
    partition_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*reverse_order)
    partial_results = checkpoint(
        _with_top_two_offers(
            range_partition(tagged_events, [*keys, *reverse_order, "_input"]),
            partition_window,
        )
        .withColumn("_is_last", lead(lit(True)).over(partition_window).isNull())
        .filter("offer IS NULL OR _is_last")
    )
    offers_and_placeholder = expr("explode(array_union(leaders, array(NULL))) AS offer")
    summaries = partial_results.filter("_is_last").select(
        *keys, SLICE_COLUMN, offers_and_placeholder
    )
    key_window = Window.partitionBy(*keys).orderBy(
        SLICE_COLUMN, asc_nulls_first("offer")
    )
    carryover_offers = (
        _with_top_two_offers(summaries, key_window)
        .filter("offer IS NULL")
        .select(*keys, SLICE_COLUMN, col("leaders").alias("carried"))
    )
    best_offer = expr(
        f"array_min(filter(leaders || carried, rival -> rival.id <> `{requester_id_col}`))"
    )
    requests = partial_results.filter("offer IS NULL").join(
        carryover_offers, [*keys, SLICE_COLUMN]
    )
    return requests.withColumn("offer", best_offer).select(*events.columns)
