"""Consolidate the archive, a delivery and the update feed into one table with reconciled counts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from skyledger.functions.dates import month_start
from skyledger.functions.text import or_empty
from skyledger.operators.joins import join_lookup
from skyledger.operators.messages import get_latest_messages, drop_withdrawals
from skyledger.plans.maintenance.appending import malformed_lines, unseen_records
from skyledger.plans.maintenance.deduplication import latest_filings
from skyledger.plans.quality.validation import split_by_validity
from skyledger.session import run_concurrently
from skyledger.sinks.publications import VersionedDataset
from skyledger.sinks.tables import write_table
from skyledger.sizing import build_sized_session
from skyledger.sources.csv_files import FLIGHTS_FILE, read_numbered_lines
from skyledger.sources.deliveries import (
    FULL_SIZE,
    LEADING_ID_PATTERN,
    unpacked_delivery,
)
from skyledger.sources.filesystem import fingerprint_files
from skyledger.sources.schemas import FLIGHTS
from skyledger.sources.tables import read_tables, table_path
from skyledger.workspace import checkpoint, new_scratch_path

BALANCE_CONDITION = (
    "closing = opening + appended - superseded + from_feed - quarantined - duplicates"
)
_INPUTS = ("flights", "flight_lines", "flight_updates")


class UnbalancedLedgerError(RuntimeError):
    """Raised when record counts do not reconcile, so the version must not be published."""


def _build_postings(df: DataFrame, **metrics: str) -> DataFrame:
    """Select each row's carrier, month and contribution to ``metrics``, given as SQL expressions."""
    amounts = [
        expr(f"bigint({expression}) AS {metric}")
        for metric, expression in metrics.items()
    ]
    return df.select(or_empty("carrier_code"), month_start(), *amounts)


def _aggregate_ledger(*postings: DataFrame) -> DataFrame:
    """Sum each metric by carrier and month, keeping the metric columns in input order."""
    group_keys = ["carrier_code", "month_start"]
    all_postings = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), postings
    )
    metrics = all_postings.drop(*group_keys).columns
    totals = [expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics]
    return all_postings.groupBy(group_keys).agg(*totals)


def write_consolidated_version(
    archive: DataFrame, lines: DataFrame, updates: DataFrame, folder: str
) -> None:
    """Append new records, apply the update feed, validate, deduplicate, and reconcile counts.

    Writes ``flights`` (with a ``copies`` count), ``ledger``, ``rejected_lines`` and
    ``failed_records`` to ``folder``. Valid and quarantined records are counted from the written
    tables, so a faulty write raises :class:`UnbalancedLedgerError`.
    """
    new_records, latest_updates = run_concurrently(
        archive.sparkSession,
        lambda: checkpoint(unseen_records(lines, archive)),
        lambda: checkpoint(get_latest_messages(updates)),
    )
    updated_ids = latest_updates.select("flight_id", lit(True).alias("mentioned"))
    records = archive.withColumn("is_new", lit(False)).unionByName(
        new_records.withColumn("is_new", lit(True))
    )
    flagged_records = join_lookup(
        records, updated_ids, ["flight_id"], "left", sparse=True, reused=True
    )
    feed_records = drop_withdrawals(latest_updates).select(FLIGHTS.names)
    unchanged_records = flagged_records.filter("mentioned IS NULL").select(
        FLIGHTS.names
    )
    valid_records, invalid_records = split_by_validity(
        unchanged_records.union(feed_records)
    )
    reason = when(col("line").rlike(LEADING_ID_PATTERN), "too_few_fields").otherwise(
        "no_flight_id"
    )
    rejected_lines = malformed_lines(lines).select("line", reason.alias("reason"))
    deduplicated, quarantined, _ = run_concurrently(
        archive.sparkSession,
        lambda: write_table(latest_filings(valid_records), f"{folder}/flights"),
        lambda: write_table(invalid_records, f"{folder}/failed_records"),
        lambda: write_table(rejected_lines, f"{folder}/rejected_lines"),
    )
    ledger = _aggregate_ledger(
        _build_postings(
            flagged_records,
            opening="NOT is_new",
            appended="is_new",
            superseded="mentioned",
        ),
        _build_postings(feed_records, from_feed="1"),
        _build_postings(quarantined, quarantined="1"),
        _build_postings(deduplicated, duplicates="copies - 1", closing="1"),
    )
    if (
        unbalanced_row := write_table(ledger, f"{folder}/ledger")
        .filter(f"NOT ({BALANCE_CONDITION})")
        .first()
    ):
        raise UnbalancedLedgerError(
            f"the ledger in {folder} does not balance, as in {unbalanced_row}"
        )


def consolidate_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the consolidated archive, delivery and feed, and return the reconciliation ledger.

    Skips the write if the input file names, sizes and timestamps match the current version's.
    """
    output = output or new_scratch_path(spark, "consolidate_archive")
    dataset = VersionedDataset(spark, f"{output}/editions")
    fingerprint = fingerprint_files(
        spark, *(table_path(tables, name) for name in _INPUTS)
    )
    if not dataset.is_made_from(fingerprint):
        sized_session = build_sized_session(spark, tables, *_INPUTS)
        archive, updates = read_tables(
            sized_session, tables, "flights", "flight_updates"
        )
        with unpacked_delivery(sized_session, tables, "flight_lines") as prefix:
            lines = read_numbered_lines(
                sized_session, prefix + FLIGHTS_FILE.format(size=FULL_SIZE)
            )
            with dataset.new_edition(fingerprint) as folder:
                write_consolidated_version(archive, lines, updates, folder)
    return dataset.read("ledger")[0]
