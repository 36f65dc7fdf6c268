"""Same-carrier flight connections, and how many are missed because of delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from skyledger.functions.clocks import MINUTE
from skyledger.functions.timing import actual_in, actual_off, due_in, due_off
from skyledger.operators.filters import non_empty, filter_valid_routes
from skyledger.operators.intervals import count_pairs_in_range
from skyledger.operators.parsing import with_parseable_clocks, with_valid_day
from skyledger.sources.tables import read_table


def connection_counts(
    flights: DataFrame,
    min_layover_s: int = 45 * MINUTE,
    max_layover_s: int = 180 * MINUTE,
    transfer_s: int = 30 * MINUTE,
) -> DataFrame:
    """Count connecting arrival-departure pairs per airport and carrier.

    A pair connects if its scheduled layover is within the inclusive bounds. It is ``missed`` if
    the actual layover was shorter than ``transfer_s``. The number of pairs at a hub is quadratic
    in its traffic, so they are counted without being materialized: each arrival is a range query
    for departures scheduled within its layover window that left before the transfer time elapsed.
    """

    def build_event(airport: str, x: Column, y: Column, inbound: bool) -> Column:
        return struct(
            col(airport).alias("airport"),
            x.alias("x"),
            y.alias("y"),
            lit(inbound).alias("in"),
        )

    arrival = build_event(
        "destination", due_in() + min_layover_s, actual_in() + transfer_s, True
    )
    departure = build_event("origin", due_off(), actual_off(), False)
    keys = ["airport", "carrier_code"]
    events = (
        with_parseable_clocks(
            with_valid_day(filter_valid_routes(non_empty(flights, "carrier_code")))
        )
        .select("carrier_code", inline(array(arrival, departure)))
        .selectExpr(
            *keys, "x", "y", "bigint(`in`) AS probes", "bigint(NOT `in`) AS points"
        )
    )
    counts = count_pairs_in_range(events, keys, max_layover_s - min_layover_s)
    return counts.withColumnsRenamed({"pairs": "connections", "pairs_below": "missed"})


def missed_connections(spark: SparkSession, tables: str) -> DataFrame:
    """Count scheduled and missed same-carrier connections at each airport."""
    return connection_counts(read_table(spark, tables, "flights"))
