"""Merge the update feed into the archive.

The table tracks each row's source message and keeps withdrawn flights as tombstones. A
late-arriving older message therefore never overwrites a newer row, so the merge is idempotent
and batches can be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.operators.messages import get_latest_messages, drop_withdrawals
from skyledger.sinks.ranged_tables import RangePartitionedUpsertTable
from skyledger.sizing import build_sized_session
from skyledger.sources.schemas import FLIGHT_UPDATES, FLIGHTS
from skyledger.sources.tables import read_tables
from skyledger.workspace import new_scratch_path

PROVENANCE_COLUMNS = ("update_id", "issued_at", "kind")


def get_merged_table(spark: SparkSession, path: str) -> RangePartitionedUpsertTable:
    """Return the merged table. A batch reads only affected id ranges and writes only its flights."""
    return RangePartitionedUpsertTable(spark, path, "flight_id")


def initialize_from_archive(
    table: RangePartitionedUpsertTable, flights: DataFrame
) -> None:
    """Create the table as a copy of the archive if it does not already exist."""
    null_provenance = {
        name: lit(None).cast(FLIGHT_UPDATES[name].dataType)
        for name in PROVENANCE_COLUMNS
    }
    table.create(flights.withColumns(null_provenance))


def apply_updates(table: RangePartitionedUpsertTable, updates: DataFrame) -> None:
    """Upsert the latest message for each flight in ``updates``, replacing its existing rows.

    The write is atomic: readers see the previous state until it completes.
    """
    # Predicate pushdown skips the original archive rows, whose update_id is always null.
    applied_updates = table.rows_near(updates).filter("update_id IS NOT NULL")
    updated_ids = updates.select("flight_id").distinct()
    existing_rows = applied_updates.join(updated_ids, "flight_id")
    table.upsert(
        get_latest_messages(existing_rows.union(updates.select(*existing_rows.columns)))
    )
    table.compact_if_large()


def read_current_flights(table: RangePartitionedUpsertTable) -> DataFrame:
    """Return the non-withdrawn flights, each with its source ``update_id``, if any."""
    return drop_withdrawals(table.read()).select(*FLIGHTS.names, "update_id")


def merge_flight_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply new, corrected and withdrawn records from the feed to a copy of the archive.

    The result stays in the sized session because merge-on-read joins base rows to their changes.
    """
    output = output or new_scratch_path(spark, "merge_flight_updates")
    sized_session = build_sized_session(spark, tables, "flights", "flight_updates")
    flights, updates = read_tables(sized_session, tables, "flights", "flight_updates")
    table = get_merged_table(sized_session, f"{output}/merged")
    initialize_from_archive(table, flights)
    apply_updates(table, updates)
    return read_current_flights(table)
