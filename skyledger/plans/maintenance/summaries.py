"""Incrementally maintain materialized aggregates without reprocessing unchanged flights.

Counts and sums, unlike means and ranks, are additive and can be updated exactly: subtract a
changed flight's old contribution and add its new one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.operators.joins import join_lookup
from skyledger.operators.messages import (
    MESSAGE_ORDER,
    get_latest_messages,
    drop_withdrawals,
)
from skyledger.sinks.ranged_tables import RangePartitionedTable
from skyledger.sinks.tables import AppendTable, SnapshotTable
from skyledger.workspace import checkpoint


@dataclass(frozen=True)
class AggregationSpec:
    """A flight aggregation, its input columns and its additive measures (the first is a count)."""

    of: Callable[[DataFrame], DataFrame]
    reads: Sequence[str]
    measures: Sequence[str]


class FlightSummary:
    """Aggregates of ``archive`` defined by ``spec``, stored in ``folder`` with a message log.

    Version 0 covers the original archive. Version n includes log versions 1 to n. The input
    columns are stored range-partitioned by ``flight_id``, so a refresh never scans the archive.
    """

    def __init__(self, archive: DataFrame, spec: AggregationSpec, folder: str):
        self._archive = archive
        self._totals = spec
        self._by_id = RangePartitionedTable(
            archive.sparkSession, f"{folder}/flights", "flight_id"
        )
        self._stored = SnapshotTable(archive.sparkSession, f"{folder}/totals")
        self._log = AppendTable(archive.sparkSession, f"{folder}/messages")

    def build(self) -> None:
        """Build the initial summary of the archive if it does not already exist."""
        self._by_id.publish(self._archive.select("flight_id", *self._totals.reads))
        self._stored.publish(self._totals.of(self._archive), version=0)

    def apply(self, updates: DataFrame) -> None:
        """Apply ``updates`` to the totals. Duplicate and stale messages have no net effect."""
        messages = updates.select(
            "flight_id", *MESSAGE_ORDER, "kind", *self._totals.reads
        )
        log_version = max(self._log.latest_version(), 0) + 1
        self._log.append(get_latest_messages(messages), log_version)

        applied_version = self._stored.latest_version()
        retractions, additions = map(
            self._totals.of, self._changed_rows(applied_version, log_version)
        )
        measures = self._totals.measures
        updated_totals = (
            self._stored.read_versions(applied_version)
            .unionByName(additions)
            .unionByName(
                retractions.withColumns({name: -col(name) for name in measures})
            )
            .groupBy(*additions.drop(*measures).columns)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )
        self._stored.publish(updated_totals.filter(col(measures[0]) > 0), log_version)

    def before_and_after(self) -> DataFrame:
        """Return the initial and current totals, with ``stage`` set to ``before`` and ``after``."""
        before = self._stored.read_versions(0).withColumn("stage", lit("before"))
        return before.unionByName(self._stored.read().withColumn("stage", lit("after")))

    def _changed_rows(
        self, applied_version: int, log_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the flight rows to retract and the rows to add between two log versions."""
        pending = self._log.read_versions(*range(applied_version + 1, log_version + 1))
        updated_ids = pending.select("flight_id")
        input_columns = self._totals.reads
        superseded = pending.limit(0)
        first_update_ids = updated_ids
        if applied_version:
            prior_messages = self._log.read_versions(*range(1, applied_version + 1))
            prior_messages = join_lookup(
                prior_messages, updated_ids, ["flight_id"], "left_semi", sparse=True
            )
            superseded = checkpoint(get_latest_messages(prior_messages))
            first_update_ids = checkpoint(
                updated_ids.join(superseded, "flight_id", "left_anti")
            )

        archived_rows = self._by_id.rows_of(first_update_ids)
        retractions = archived_rows.select(*input_columns).union(
            drop_withdrawals(superseded).select(*input_columns)
        )
        return retractions, drop_withdrawals(
            get_latest_messages(superseded.union(pending))
        )
